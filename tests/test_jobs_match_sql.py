"""Every job with a stated SQL result matches DuckDB over the same tables.

The small tables and the 'odd' copy (NULLs, repeated rows, repeated keys)
are both checked; ordered outputs are compared in order.
"""

from __future__ import annotations

import pytest

from regiograph.plans import graph, logs, network, reporting
from tests.oracle import assert_same_rows, duck

ORDERED = {"state_shares", "state_timeline", "report_preview", "county_series_page",
           "compare_two_counties", "county_ranking", "top_peers", "correlated_peers",
           "peer_curves", "edge_sample", "name_suggestions", "file_manifest"}

CASES = sorted(
    (mod.__name__.rsplit(".", 1)[1], name[:-4].lower())
    for mod in (reporting, network, graph, logs)
    for name in dir(mod) if name.endswith("_SQL") and hasattr(mod, name[:-4].lower()))

MODULES = {"reporting": reporting, "network": network, "graph": graph, "logs": logs}


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,job", CASES)
def test_job_matches_sql(spark, data_root, size, module, job):
    data_dir = f"{data_root}/{size}"
    mod = MODULES[module]
    df = getattr(mod, job)(spark, data_dir)
    sql = getattr(mod, job.upper() + "_SQL")
    assert_same_rows(df, duck(data_dir), sql, ordered=job in ORDERED)
