"""Comparisons of case curves against plain loops over dates."""

import datetime as dt

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import types as T

from regiograph.operators import links as L
from regiograph.operators.curves import best_lag, between_blocks, county_curves, packed_curves, unsqueeze

REPORTS = "fips STRING, date DATE, cases BIGINT"
START = dt.date(2024, 2, 20)


def by_hand(a, b, max_lag, min_days):
    """a and b: cases by day number."""
    fresh = [{d: c[d] - c[d - 1] for d in c if c[d] is not None and c.get(d - 1) is not None} for c in (a, b)]
    found = []
    for lag in range(-max_lag, max_lag + 1):
        pairs = [(x, fresh[1][d + lag]) for d, x in fresh[0].items() if d + lag in fresh[1]]
        if len(pairs) >= min_days and all(len(set(side)) > 1 for side in zip(*pairs, strict=True)):
            found.append((lag, len(pairs), float(np.corrcoef(np.array(pairs, float).T)[0, 1])))
    if not found:
        return None
    best = max(f[2] for f in found)
    return min((f for f in found if f[2] >= best - 1e-9), key=lambda f: (abs(f[0]), f[0]))


def random_curve(random, days):
    cases = np.cumsum(random.integers(-3, 30, days)) + 1000
    return {int(d): None if random.random() < 0.05 else int(c) for d, c in zip(range(random.integers(0, 40), 99999), cases) if random.random() > 0.05}


def test_surge_lags_match_a_plain_loop(spark):
    random = np.random.default_rng(5)
    curves = {f"{i:02d}": random_curve(random, int(random.integers(5, 120))) for i in range(14)}
    curves["20"] = {d: 5 * d for d in range(60)}  # always the same number of new cases
    curves["21"] = {d + 6: c for d, c in curves["00"].items()}  # follows by six days
    curves["22"] = {d: int(10 * (d % 2)) for d in range(60)}  # every second lag ties
    curves["23"] = {d: int(10 * (d % 2)) + 7 for d in range(60)}
    curves["24"] = {d: None for d in range(60)}
    rows = [(f, START + dt.timedelta(days=d), c) for f, own in curves.items() for d, c in own.items()]
    pairs = [(a, b) for a in curves for b in curves if a < b] + [("00", "99")]
    got = L.surge_lags(spark.createDataFrame(pairs, "fips_a STRING, fips_b STRING"), spark.createDataFrame(rows, REPORTS), 9, 12).collect()
    expected = {(a, b): e for a, b in pairs if b in curves and (e := by_hand(curves[a], curves[b], 9, 12))}
    assert len(got) == len(expected) > 60
    for r in got:
        assert (r.lag, r.days) == expected[r.fips_a, r.fips_b][:2] and r.correlation == pytest.approx(expected[r.fips_a, r.fips_b][2], abs=1e-9)
    assert expected["00", "21"][0] == 6 and expected["22", "23"][0] == 0


def test_of_two_equal_lags_the_negative_one_wins():
    days = np.arange(80)
    wave = np.cumsum(np.where(days % 6 == 0, 12.0, 0.0))
    lag, _, correlation = best_lag((days, wave), (days + 3, wave), 5, 10)
    assert lag == -3 and correlation == pytest.approx(1)


def test_dates_far_apart(spark):
    rows = [("01", dt.date(1, 1, 1), 1), ("01", START, 5), ("02", START, 7)]
    links = spark.createDataFrame([("01", "02")], "fips_a STRING, fips_b STRING")
    national = spark.createDataFrame(rows, REPORTS)
    assert L.surge_lags(links, national).collect() == []
    counties = spark.createDataFrame([("01", 100), ("02", 100)], "county_fips STRING, population INT")
    assert [(r.dates, r.sos) for r in L.curve_distances(links, national, counties).collect()] == [(1, 2.0)]


def test_curve_distances_without_population_or_cases(spark):
    day = [START + dt.timedelta(days=i) for i in range(3)]
    national = spark.createDataFrame([("01", day[0], 1), ("01", day[1], None), ("02", day[0], 3), ("02", day[1], 4), ("03", day[0], 9), ("04", day[2], 1), ("05", day[1], 2)], REPORTS)
    counties = spark.createDataFrame([("01", 100), ("02", 200), ("03", 0), ("05", 10)], "county_fips STRING, population INT")
    links = spark.createDataFrame([("01", "02"), ("01", "03"), ("01", "04"), ("01", "05"), ("02", "06")], "fips_a STRING, fips_b STRING")
    got = {(r.fips_a, r.fips_b): (r.dates, r.sos) for r in L.curve_distances(links, national, counties).collect()}
    assert got == {("01", "02"): (1, 0.5), ("01", "03"): (1, None), ("01", "05"): (0, None)}


def two_sided(spark):
    """Links of each county of one side with each of the other, and their reports."""
    random = np.random.default_rng(3)
    sides = [[f"{s}{i:02d}" for i in range(20)] for s in "12"]
    curves = {f: random_curve(random, 15) for side in sides for f in side[1:]}  # the first of a side never reports
    rows = [(f, START + dt.timedelta(days=d), c) for f, own in curves.items() for d, c in own.items()]
    pairs = [(a, b) for a in sides[0] for b in sides[1]]
    return pairs, curves, spark.createDataFrame(pairs, "fips_a STRING, fips_b STRING"), spark.createDataFrame(rows, REPORTS)


def test_a_curve_goes_to_a_block_of_partners_once(spark):
    pairs, curves, links, national = two_sided(spark)
    schema = T._parse_datatype_string("curves INT, links INT")
    sent = between_blocks(links, county_curves(national), lambda own, a, b: pa.table(
        [pa.array([own.num_rows], pa.int32()), pa.array([len(a)], pa.int32())], names=["curves", "links"]), schema).collect()
    assert sum(r.links for r in sent) == 19 * 19 and sum(r.curves for r in sent) == len(curves)


def test_packed_curves_are_small_and_whole(spark):
    random = np.random.default_rng(8)
    curve = random_curve(random, 1500) | {99999: 2**40, 100001: None, 100002: -7}
    rows = [("01", START + dt.timedelta(days=d), c) for d, c in curve.items()] + [("02", START, None)]
    packed = {r.fips: r for r in packed_curves(county_curves(spark.createDataFrame(rows, REPORTS))).collect()}
    first = START.toordinal() - dt.date(1970, 1, 1).toordinal()
    assert unsqueeze(packed["01"].days, "i4").tolist() == [first + d for d in curve]
    np.testing.assert_array_equal(unsqueeze(packed["01"].cases, "f8"), [np.nan if c is None else c for c in curve.values()])
    assert np.isnan(unsqueeze(packed["02"].cases, "f8")).tolist() == [True]
    assert len(packed["01"].days) + len(packed["01"].cases) < len(curve) * 12 / 2


def test_aligned_reports_keep_every_shared_day(spark):
    pairs, curves, links, national = two_sided(spark)
    got = [(r.fips_a, r.fips_b, (r.date - START).days, r.cases_a, r.cases_b) for r in L.aligned_reports(links, national).collect()]
    expected = [(a, b, d, c, curves[b][d]) for a, b in pairs if a in curves and b in curves for d, c in curves[a].items() if d in curves[b]]
    assert sorted(got, key=str) == sorted(expected, key=str) and any(None in r for r in got)


def test_linked_gap_of_each_day(spark):
    pairs, curves, links, national = two_sided(spark)
    counties = spark.createDataFrame([(f, 0 if f == "105" else 1000 + int(f)) for f in curves], "county_fips STRING, population INT")
    value = {f: {d: 100 * c / (1000 + int(f)) for d, c in own.items() if c is not None} for f, own in curves.items() if f != "105"}
    gaps = {}
    for a, b in pairs:
        for d in value.get(a, {}).keys() & value.get(b, {}).keys():
            gaps.setdefault(d, []).append((value[a][d] - value[b][d]) ** 2)
    got = {(r.date - START).days: (r.links, r.linked_gap) for r in L.linked_curve_gap(links, national, counties).collect() if r.links}
    assert got == {d: (len(g), pytest.approx(np.sqrt(np.mean(g)))) for d, g in gaps.items()}
