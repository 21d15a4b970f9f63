"""The change feed in one go, in steps, and applied to an empty table."""

import datetime as dt

import pytest

from regiograph.operators import changes
from regiograph.plans import reporting


def test_steps_and_stops_give_the_same_feed(spark, data_root, scratch_dir, monkeypatch):
    data_dir = f"{data_root}/sf0.001"
    whole = sorted(map(tuple, reporting.national_change_feed(spark, data_dir).collect()))
    path = scratch_dir + "/feed"
    for until in (dt.datetime(2022, 3, 1), dt.datetime(2022, 3, 1), dt.datetime(2024, 1, 1)):
        reporting.national_change_feed(spark, data_dir, path, until)
    with monkeypatch.context() as m:  # a publish that stops before it has written anything
        m.setattr(changes, "latest_per_key", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            reporting.national_change_feed(spark, data_dir, path)
    assert sorted(map(tuple, reporting.national_change_feed(spark, data_dir, path).collect())) == whole

    table, seen = {}, set()
    for r in sorted(reporting.national_change_feed(spark, data_dir, path).collect(), key=lambda r: r.poll_at):
        key = (r.date, r.fips)
        assert (r.change == "update") == (key in table) and (r.poll_at, key) not in seen
        seen.add((r.poll_at, key))
        table[key] = (r.county, r.state, r.cases, r.deaths)
    national = reporting.national_table_upsert(spark, data_dir).collect()
    assert table == {(r.date, r.fips): (r.county, r.state, r.cases, r.deaths) for r in national}
