"""Hand-made cases for the rules that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from regiograph.operators import communities as C
from regiograph.operators import graph as G
from regiograph.operators import links as L
from regiograph.operators import peers as P
from regiograph.operators import proximity as X
from regiograph.operators import reports as R
from regiograph.operators import routes as RT
from regiograph.schemas import AIRPORT_DDL, COUNTY_DDL, REPORT_FILE_DDL, ROUTE_DDL


def counties_df(spark, rows):
    """rows: (fips, lat, lng, population, state_name)."""
    full = [(f, f"C{f}", f"C{f}", f"C{f} County", "QC", st, lat, lng, pop) for f, lat, lng, pop, st in rows]
    return spark.createDataFrame(full, COUNTY_DDL)


def airports_df(spark, rows):
    """rows: (ident, iata, lat, lng, country)."""
    full = [(i, "NA", lng, lat, "10", None, code, cc, "US-QC", None, "Town", f"{i} Field", "small_airport")
            for i, code, lat, lng, cc in rows]
    return spark.createDataFrame(full, AIRPORT_DDL)


def routes_df(spark, rows):
    """rows: (airport_1, airport_2, passengers, line_no)."""
    full = [(2024, 1, "A, QC", "B, QC", "1", "2", a, b, 100.0, p, 200.0, "routes_2024Q1_000.csv", n)
            for a, b, p, n in rows]
    return spark.createDataFrame(full, ROUTE_DDL)


def reports_df(spark, rows):
    """rows: (date, fips, cases, deaths, batch_file, line_no)."""
    full = [(d, "Name", "Calveria", f, c, de, b, n, dt.datetime(2024, 1, 1)) for d, f, c, de, b, n in rows]
    return spark.createDataFrame(full, REPORT_FILE_DDL)


# Q1 -------------------------------------------------------------------------

def test_radius_join_equals_filtered_matrix_at_poles_and_date_line(spark):
    pts = []
    for i, (lat, lng) in enumerate([(89.9, 0.0), (89.7, 120.0), (89.8, -60.0), (10.0, 179.9),
                                    (10.0, -179.9), (10.3, 179.7), (-89.9, 45.0), (-89.6, -135.0),
                                    (45.0, 7.0), (45.5, 7.4), (45.0, 7.9)]):
        pts.append((f"{i:05d}", lat, lng))
    counties = counties_df(spark, [(f, lat, lng, 1000, "S") for f, lat, lng in pts])
    airports = airports_df(spark, [(f"K{f}", f"A{f}", lat + 0.2, lng - 0.3, "US") for f, lat, lng in pts]
                           + [(f"P{f}", f"B{f}", -lat, lng + 0.4, "US") for f, lat, lng in pts])
    grid = {(r.fips, r.ident) for r in X.radius_join(counties, airports).collect()}
    brute = {(r.fips, r.ident) for r in X.distance_matrix(counties, airports)
             .where(F.col("distance") < 64000).collect()}
    assert grid == brute and len(grid) > len(pts)


def test_radius_is_strict_and_every_airport_in_range_is_kept(spark):
    # Along a meridian: 64,000 m is 64000 / 6371000 radians of latitude.
    step = math.degrees(64000 / 6371000)
    counties = counties_df(spark, [("00001", 0.0, 0.0, 10, "S")])
    airports = airports_df(spark, [("IN", "AIN", step * 0.99998, 0.0, "US"),
                                   ("OUT", "AOU", step * 1.00002, 0.0, "US"),
                                   ("NEAR", "ANE", 0.1, 0.0, "US"),
                                   ("FOREIGN", "AFO", 0.1, 0.0, "CA"),
                                   ("BLANK", " ", 0.1, 0.0, "US")])
    got = sorted(r.ident for r in X.radius_join(counties, airports).collect())
    assert got == ["IN", "NEAR"]


def test_haversine_reproduces_a_published_distance(spark):
    df = spark.createDataFrame([(25.6149, -80.5623, 25.3254, -80.2748)],
                               "lat1 float, lng1 float, lat2 float, lng2 float")
    from regiograph.functions.geo import haversine_m
    d = df.select(haversine_m("lat1", "lng1", "lat2", "lng2")).first()[0]
    assert abs(d - 43234.69311607899) < 1e-6


# Q2 -------------------------------------------------------------------------

def test_route_average_counts_null_measures_in_the_divisor(spark):
    airports = airports_df(spark, [("X", "XXX", 0.0, 0.0, "US"), ("Y", "YYY", 1.0, 1.0, "US")])
    routes = routes_df(spark, [("XXX", "YYY", 10.0, 2), ("YYY", "XXX", 20.0, 3), ("XXX", "YYY", None, 4),
                               ("XXX", "XXX", 99.0, 5), ("XXX", "YYY", 10.0, 2)])  # line 2 replayed
    avg = RT.route_averages(RT.route_edges(routes, airports)).collect()
    assert [(r.ident_a, r.ident_b, r.routes, r.passengers) for r in avg] == [("X", "Y", 3, 10.0)]


# Q3, Q11 --------------------------------------------------------------------

def _two_counties_two_airports(spark):
    counties = counties_df(spark, [("00001", 0.0, 0.0, 1000, "S"), ("00002", 0.0, 0.1, 1000, "S")])
    airports = airports_df(spark, [("X", "XXX", 0.0, 0.05, "US"), ("Y", "YYY", 0.0, 0.06, "US")])
    return counties, airports


def test_link_counts_every_path_and_traffic_is_forward(spark):
    counties, airports = _two_counties_two_airports(spark)
    prox = X.radius_join(counties, airports)
    avg = RT.route_averages(RT.route_edges(routes_df(spark, [("XXX", "YYY", 10.0, 2)]), airports))
    links = L.county_links(prox, avg)
    assert [(r.fips_a, r.fips_b, r.passengers, r.paths) for r in links.collect()] == [("00001", "00002", 20.0, 2)]
    traffic = dict(L.county_traffic(links, counties).collect())
    assert traffic == {"00001": 20.0, "00002": None}
    both = dict(L.county_traffic(links, counties, "both").collect())
    assert both == {"00001": 20.0, "00002": 20.0}


def test_paths_may_return_to_the_origin_but_links_never_do(spark):
    counties = counties_df(spark, [("00001", 0.0, 0.0, 1000, "S")])
    airports = airports_df(spark, [("X", "XXX", 0.0, 0.05, "US"), ("Y", "YYY", 0.0, -0.05, "US")])
    prox = X.radius_join(counties, airports)
    edges = RT.route_edges(routes_df(spark, [("XXX", "YYY", 10.0, 2), ("XXX", "XXX", 5.0, 3)]), airports)
    avg = RT.route_averages(edges)
    paths = P.air_paths(prox, avg, "00001").collect()
    assert sorted((r.a1, r.a2, r.target) for r in paths) == [("X", "Y", "00001"), ("Y", "X", "00001")]
    assert L.county_links(prox, avg).count() == 0
    raw = P.air_paths_raw(prox, edges, "00001").collect()
    # The self-loop record X-X cannot start and end on the same proximity edge.
    assert sorted((r.a1, r.a2, r.line_no) for r in raw) == [("X", "Y", 2), ("Y", "X", 2)]


# Q4, Q7 ---------------------------------------------------------------------

def test_sos_is_root_mean_square_and_only_close_scores_are_stored(spark):
    counties = counties_df(spark, [("00001", 0.0, 0.0, 1000, "S"), ("00002", 0.0, 0.1, 1000, "S"),
                                   ("00003", 0.0, 0.2, 1000, "S")])
    links = spark.createDataFrame([("00001", "00002", 5.0, 1), ("00001", "00003", 7.0, 1)],
                                  "fips_a string, fips_b string, passengers double, paths bigint")
    national = R.national_table(reports_df(spark, [
        ("2024-01-01", "00001", 10, 0, "f1", 2), ("2024-01-02", "00001", 20, 0, "f2", 2),
        ("2024-01-01", "00002", 11, 0, "f1", 3), ("2024-01-02", "00002", 21, 0, "f2", 3),
        ("2024-01-01", "00003", 13, 0, "f1", 4), ("2024-01-02", "00003", 23, 0, "f2", 4)]))
    dist = {(r.fips_a, r.fips_b): (r.dates, r.sos) for r in L.curve_distances(links, national, counties).collect()}
    assert dist[("00001", "00002")][0] == 2 and abs(dist[("00001", "00002")][1] - 0.1) < 1e-12
    assert abs(dist[("00001", "00003")][1] - 0.3) < 1e-12
    scored = {(r.fips_a, r.fips_b): r.sos for r in L.score_links(links, L.curve_distances(links, national, counties)).collect()}
    assert abs(scored[("00001", "00002")] - 0.1) < 1e-12 and scored[("00001", "00003")] is None


def test_top_peers_put_unscored_links_last(spark):
    scored = spark.createDataFrame([("00001", "00002", 1.0, 0.1), ("00001", "00003", 1.0, None),
                                    ("00000", "00001", 1.0, 0.05)],
                                   "fips_a string, fips_b string, passengers double, sos double")
    top = [(r["rank"], r.peer, r.sos) for r in P.top_peers(scored, "00001").collect()]
    assert top == [(1, "00000", 0.05), (2, "00002", 0.1), (3, "00003", None)]
    every = P.all_top_peers(scored).where(F.col("fips") == "00001").orderBy("rank").collect()
    assert [r.peer for r in every] == ["00000", "00002", "00003"]


# Q5 -------------------------------------------------------------------------

def _planted(spark):
    v = spark.createDataFrame([(str(i),) for i in range(1, 8)], "fips string")
    e = spark.createDataFrame([("1", "2"), ("1", "3"), ("2", "3"), ("4", "5"), ("4", "6"), ("5", "6"),
                               ("3", "4")], "src string, dst string")
    return v, e


def test_louvain_finds_planted_communities_deterministically(spark):
    v, e = _planted(spark)
    first = sorted(C.louvain(v, e).collect())
    second = sorted(C.louvain(v, e).collect())
    assert first == second
    assert dict(first) == {"1": "1", "2": "1", "3": "1", "4": "4", "5": "4", "6": "4", "7": "7"}
    links = e.select(F.col("src").alias("fips_a"), F.col("dst").alias("fips_b"))
    stats = C.community_stats(v.withColumnRenamed("fips", "county_fips"), links,
                              C.louvain(v, e)).first()
    assert (stats.vertices, stats.edges, stats.communities) == (7, 7, 3)
    assert abs(stats.modularity - 5 / 14) < 1e-12


def test_louvain_keeps_components_apart_and_beats_singletons(spark):
    # Two separate stars and a path, plus two isolated vertices.
    edges = [("a0", f"a{i}") for i in range(1, 6)] + [("b0", f"b{i}") for i in range(1, 4)] + \
            [("c1", "c2"), ("c2", "c3"), ("c3", "c4")]
    names = sorted({x for pair in edges for x in pair} | {"z1", "z2"})
    v = spark.createDataFrame([(n,) for n in names], "fips string")
    e = spark.createDataFrame(edges, "src string, dst string")
    assign = dict(C.louvain(v, e).collect())
    assert set(assign) == set(names)
    assert assign["z1"] == "z1" and assign["z2"] == "z2"
    for x in names:
        for y in names:
            if x[0] != y[0]:
                assert assign[x] != assign[y] or x == y
    for x, label in assign.items():
        assert label == min(y for y, lab in assign.items() if lab == label)
    links = e.select(F.col("src").alias("fips_a"), F.col("dst").alias("fips_b"))
    q = C.community_stats(v.withColumnRenamed("fips", "county_fips"), links,
                          spark.createDataFrame(list(assign.items()), "fips string, community string")).first()
    single = C.community_stats(v.withColumnRenamed("fips", "county_fips"), links,
                               v.withColumn("community", F.col("fips"))).first()
    assert q.modularity > single.modularity


def test_modularity_is_null_without_edges(spark):
    v = spark.createDataFrame([("1",), ("2",)], "fips string")
    links = spark.createDataFrame([], "fips_a string, fips_b string")
    e = spark.createDataFrame([], "src string, dst string")
    assign = C.louvain(v, e)
    assert sorted(assign.collect()) == [("1", "1"), ("2", "2")]
    stats = C.community_stats(v.withColumnRenamed("fips", "county_fips"), links, assign).first()
    assert stats.edges == 0 and stats.modularity is None and stats.communities == 2


# Q6 -------------------------------------------------------------------------

def test_state_share_is_truncated(spark):
    national = R.national_table(reports_df(spark, [("2025-06-30", "00001", 2, 0, "f", 2),
                                                   ("2025-06-30", "00002", 1, 0, "f", 3)]))
    national = national.withColumn("state", F.when(F.col("fips") == "00001", "A").otherwise("B"))
    got = [(r.state, r.cases, r.percent) for r in R.state_shares(national).collect()]
    assert got == [("A", 2, 66), ("B", 1, 33)]


# Q8 -------------------------------------------------------------------------

def test_unknown_route_airports_drop_and_proximity_creates_stubs(spark):
    airports = airports_df(spark, [("X", "XXX", 0.0, 0.0, "US")])
    edges = RT.route_edges(routes_df(spark, [("XXX", "QQQ", 10.0, 2)]), airports)
    assert edges.count() == 0
    pairs = spark.createDataFrame([("00001", None, "ZZZ", 1000.0), ("00001", "X", "XXX", 2000.0)],
                                  "fips string, ident string, iata string, distance double")
    stubs = G.airport_stubs(pairs, airports).collect()
    assert [(s.stub_id, s.ident, s.iata_code) for s in stubs] == [("iata:ZZZ", None, "ZZZ")]


# Q9, Q10 --------------------------------------------------------------------

def test_validation_and_last_arrival_wins_with_nulls(spark):
    rows = [("2024-03-05", "06037", 1, 5, "daily_20240306_000.csv", 2),
            (" 2024-03-05 ", "06037", 2, None, "daily_20240306_000_fix.csv", 2),
            ("2024-03-05", "06037", 1, 5, "daily_20240306_000.csv", 2),  # replayed line
            ("2024/03/05", "06037", 9, 9, "daily_20240306_000.csv", 3),
            ("2024-02-30", "06037", 9, 9, "daily_20240306_000.csv", 4),
            ("2024-03-05", "  ", 9, 9, "daily_20240306_000.csv", 5),
            ("2024-03-05", "6037", 7, 7, "daily_20240306_000.csv", 6)]
    raw = reports_df(spark, rows)
    national = R.national_table(raw).orderBy("fips").collect()
    assert [(str(r.date), r.fips, r.cases, r.deaths) for r in national] == [
        ("2024-03-05", "06037", 2, None), ("2024-03-05", "6037", 7, 7)]
    reasons = sorted((r.line_no, r.reason) for r in R.report_rejects(raw).collect())
    assert reasons == [(3, "bad_date"), (4, "bad_date"), (5, "missing_fips")]


def test_keyed_table_merge_is_idempotent_and_order_free(spark, scratch_dir):
    from regiograph.operators.tables import KeyedTable
    raw = reports_df(spark, [("2024-03-05", "06037", 1, 5, "a.csv", 2),
                             ("2024-03-06", "06037", 3, 5, "a.csv", 3),
                             ("2024-03-05", "06037", 2, None, "b.csv", 2)])
    typed = R.typed_reports(raw)
    table = KeyedTable(spark, scratch_dir + "/t", ["date", "fips"], ["batch_file", "line_no"],
                       {"month": (F.year("date") * 100 + F.month("date")).cast("int")})
    table.upsert(typed.where(F.col("batch_file") == "b.csv"))   # later file first
    table.upsert(typed.where(F.col("batch_file") == "a.csv"))
    table.upsert(typed)                                         # replay of everything
    got = sorted((str(r.date), r.cases, r.deaths) for r in table.read().collect())
    assert got == [("2024-03-05", 2, None), ("2024-03-06", 3, 5)]


def test_vertex_merge_keeps_unlisted_properties(spark):
    counties = counties_df(spark, [("00001", 1.0, 2.0, 10, "S"), ("00002", 1.0, 2.0, None, "S")])
    batch = spark.createDataFrame([("00001", None), ("00003", 7)], "county_fips string, population int")
    merged = {r.county_fips: r for r in G.merge_vertices(counties, batch, "county_fips").collect()}
    assert merged["00001"].population is None and merged["00001"].lat == 1.0
    assert merged["00002"].population is None and merged["00002"].county == "C00002"
    assert merged["00003"].population == 7 and merged["00003"].county is None


def test_evolving_table_adds_columns_and_rejects_type_changes(spark, scratch_dir):
    from regiograph.operators.tables import EvolvingTable, SchemaChangeError
    t = EvolvingTable(spark, scratch_dir + "/evolve")
    t.append(spark.createDataFrame([("a", 1)], "k string, cases bigint"))
    t.append(spark.createDataFrame([("b", 2, 3)], "k string, cases bigint, deaths bigint"))
    with pytest.raises(SchemaChangeError):
        t.append(spark.createDataFrame([("c", "x")], "k string, cases string"))
    assert sorted(tuple(r) for r in t.read().select("k", "cases", "deaths").collect()) == [
        ("a", 1, None), ("b", 2, 3)]


def test_numbering_matches_row_number_without_one_task_window(spark):
    from pyspark.sql import Window
    from regiograph.operators.ordering import number_rows
    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 1000).alias("x"), (F.col("id") % 3).alias("g"))
    mine = number_rows(df, [F.asc("x")], "n", group=["g"])
    counts = mine.groupBy("g").agg(F.min("n"), F.max("n"), F.count("*"), F.countDistinct("n")).collect()
    for r in counts:
        assert r[1] == 1 and r[2] == r[3] == r[4]
    w = Window.partitionBy("g").orderBy("n")
    unsorted = mine.withColumn("prev", F.lag("x").over(w)).where(F.col("prev") > F.col("x"))
    assert unsorted.count() == 0


def test_log_offsets_are_contiguous_and_republishing_adds_nothing(spark, scratch_dir):
    from regiograph.streaming.topics import RecordLog, topic_progress, topic_tail
    raw = reports_df(spark, [("2024-03-05", "00001", 1, 0, "a.csv", 2), ("2024-03-05", "00002", 1, 0, "a.csv", 3),
                             ("2024-03-05", "00002", 1, 0, "a.csv", 3), ("2024-03-06", "00001", 2, 0, "b.csv", 2)])
    log = RecordLog(spark, scratch_dir + "/log", ["date", "fips"])
    log.publish(raw.where(F.col("batch_file") == "a.csv"), ["batch_file", "line_no"], F.col("loaded_at"), 0)
    log.publish(raw, ["batch_file", "line_no"], F.col("loaded_at"), 1)   # a.csv arrives once more
    files = sorted(log.read().inputFiles())
    log.publish(raw, ["batch_file", "line_no"], F.col("loaded_at"), 1)   # the same publish again
    log.publish(raw.limit(0), ["batch_file", "line_no"], F.col("loaded_at"), 2)
    assert [f for f in sorted(log.read().inputFiles()) if "_publish=2" not in f] == files
    rows = sorted((r._offset, r.batch_file, r.line_no) for r in log.read().collect())
    assert rows == [(0, "a.csv", 2), (1, "a.csv", 3), (2, "a.csv", 3),
                    (3, "a.csv", 2), (4, "a.csv", 3), (5, "a.csv", 3), (6, "b.csv", 2)]
    prog = topic_progress(log.read(), "2030-01-01").first()
    assert (prog.end_offset, prog.consumed_offset, prog.lag) == (7, 7, 0)
    tail = topic_tail(log.read(), ["date", "fips"], ["date", "fips", "cases"]).first()
    assert tail._offset == 6 and '"fips":"00001"' in tail.key_json


def test_reports_read_the_kept_table_with_month_pruning(spark, data_root):
    from regiograph.plans import reporting
    from regiograph.session import RunFolder
    data_dir = f"{data_root}/sf0.001"
    path = RunFolder(spark, "kept").path("national")
    reporting.national_table_upsert(spark, data_dir, table_path=path)
    kept = sorted(tuple(r) for r in reporting.state_shares(spark, data_dir, table_path=path).collect())
    fresh = sorted(tuple(r) for r in reporting.state_shares(spark, data_dir).collect())
    assert kept == fresh
    plan = reporting.national(spark, data_dir, path, "2025-06-30")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "202506" in plan


def test_field_operators(spark):
    from regiograph.operators import fields as FX
    df = spark.createDataFrame([("1", "x", "2024-01-01"), ("2", "3", "2024-01-05")], "a string, b string, d string")
    typed = FX.cast_fields(df, "a:int,b:int")
    assert [tuple(r) for r in typed.select("a", "b").collect()] == [(1, None), (2, 3)]
    dated = df.withColumn("d", F.col("d").cast("date"))
    assert FX.date_range(dated, "d", "2024-01-01", "2024-01-05", "neither").count() == 0
    assert FX.date_range(dated, "d", "2024-01-01", "2024-01-05", "left").count() == 1
    assert FX.date_range(dated, "d", "2024-01-01").count() == 2


def test_prefix_sums_match_a_running_window(spark):
    from pyspark.sql import Window
    from regiograph.operators.ordering import prefix_sums
    # One hot group holds most rows, so it spans several tasks.
    df = spark.range(0, 3000, 1, 6).select(
        F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise((F.col("id") % 7).cast("string")).alias("g"),
        (F.col("id") * 37 % 101).alias("p"), (F.col("id") % 5 + 1).alias("k"), F.col("id").alias("v"))
    got = prefix_sums(df, "k", [F.desc("p"), F.asc("v")], ["g"], "before")
    w = Window.partitionBy("g").orderBy(F.desc("p"), F.asc("v")).rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("before", F.coalesce(F.sum("k").over(w), F.lit(0)))
    expected = sorted(tuple(r) for r in want.select("v", "before").collect())
    assert sorted(tuple(r) for r in got.select("v", "before").collect()) == expected


def test_radius_join_plan_is_an_equi_join_with_pushed_filters(spark, data_root):
    from regiograph.plans.inputs import load
    data_dir = f"{data_root}/sf0.001"
    plan = X.radius_join(load(spark, data_dir, "counties"), load(spark, data_dir, "airports")) \
        ._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan
    assert "EqualTo(iso_country,US)" in plan


def test_results_do_not_depend_on_partition_count(spark, data_root):
    from regiograph.plans import logs, network
    data_dir = f"{data_root}/odd"
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            links = sorted(tuple(r) for r in network.scored_county_links(spark, data_dir).collect())
            log = sorted((r._offset, r.batch_file, r.line_no)
                         for r in logs.report_topic_publish(spark, data_dir).collect())
            results.append((links, log))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    (links_a, log_a), (links_b, log_b) = results
    # Sums may differ in the last bits with the summation order.
    assert log_a == log_b and len(links_a) == len(links_b)
    for x, y in zip(links_a, links_b):
        assert x[:2] == y[:2] and math.isclose(x[2], y[2], rel_tol=1e-12)
        assert (x[3] is None) == (y[3] is None)
        assert x[3] is None or math.isclose(x[3], y[3], rel_tol=1e-9)


def test_stream_keeps_every_row_and_quarantines_the_rest(spark, scratch_dir):
    """A file in several parts, a replay in a later batch, an unreadable count, a bad row."""
    from regiograph.streaming import reports as S
    row = lambda fips, cases, line: f"2024-03-05,C,S,{fips},{cases},0,a.csv,{line},2024-03-05T10:00:00.000000Z"
    head = "date,county,state,fips,cases,deaths,batch_file,line_no,loaded_at"
    os.makedirs(scratch_dir + "/in")
    drops = [[row("", 1, 2)], [row("00001", 1, 3), row("00002", "12x", 4)], [row("00003", 1, 5)], [row("00001", 1, 3)]]
    for i, lines in enumerate(drops):
        with open(f"{scratch_dir}/in/part{i}.csv", "w") as f:
            f.write("\n".join([head, *lines]) + "\n")
        os.utime(f"{scratch_dir}/in/part{i}.csv", (1e9 + i, 1e9 + i))
    args = [scratch_dir + "/" + x for x in ("in", "log", "bad", "done")]
    for _ in range(2):  # the second run finds nothing new
        log = S.ingest_reports(spark, *args, max_files_per_trigger=1)
    rows = sorted((r._offset, r.fips) for r in log.read().collect())
    assert rows == [(0, "00001"), (1, "00003"), (2, "00001")]
    assert spark.read.parquet(args[2] + "/rows").count() == 1
    assert "12x" in spark.read.parquet(args[2] + "/lines").first().line
    table = S.national_stream(spark, args[0], scratch_dir + "/t", scratch_dir + "/bad2", scratch_dir + "/done2", 1)
    assert sorted(r.fips for r in table.read().collect()) == ["00001", "00003"]


def test_keyed_table_survives_empty_batches_and_stops(spark, scratch_dir):
    from regiograph.operators.tables import KeyedTable
    typed = R.typed_reports(reports_df(spark, [("2024-03-05", "00001", 1, 5, "a.csv", 2), ("2024-04-05", "00001", 2, 5, "a.csv", 3)]))
    month = {"month": F.month("date")}
    table = KeyedTable(spark, scratch_dir + "/t", ["date", "fips"], ["batch_file", "line_no"], month)
    table.upsert(typed.limit(0))
    assert table.read().count() == 0 and "fips" in table.read().columns
    table.upsert(typed)
    typed.limit(1).withColumn("month", F.lit(3)).write.partitionBy("month").parquet(scratch_dir + "/t/version=2")
    os.remove(scratch_dir + "/t/version=2/_SUCCESS")  # a write that stopped before its end
    assert table.read().count() == 2
    table.upsert(typed.where("month(date) = 4").withColumn("cases", F.lit(9).cast("bigint")).withColumn("batch_file", F.lit("b.csv")))
    assert sorted((r.date.month, r.cases) for r in table.read().collect()) == [(3, 1), (4, 9)]
    table.upsert(typed.limit(0))
    assert table.read().count() == 2 and sorted(os.listdir(scratch_dir + "/t")) == [f"version={n}" for n in range(4)]


def test_two_merges_keep_both_changes(spark, scratch_dir):
    from regiograph.plans.graph import merge_county_properties
    counties = counties_df(spark, [("00001", 1.0, 2.0, 10, "S")])
    merge_county_properties(spark, counties, spark.createDataFrame([("00001", 99)], "county_fips string, population int"), scratch_dir + "/c")
    row = merge_county_properties(spark, counties, spark.createDataFrame([("00001", "New")], "county_fips string, county string"), scratch_dir + "/c").first()
    assert (row.population, row.county) == (99, "New")


def test_unknown_airports_near_one_county_keep_their_edges(spark, scratch_dir):
    from regiograph.plans.network import merge_proximity_edges
    pairs = spark.createDataFrame([("00001", None, "XXX", 1000.0), ("00001", None, "YYY", 2000.0)], "fips string, ident string, iata string, distance double")
    counties, airports = counties_df(spark, [("00001", 1.0, 2.0, 10, "S")]), airports_df(spark, [("A", "AAA", 0.0, 0.0, "US")])
    for _ in range(2):
        edges = merge_proximity_edges(spark, pairs, counties, airports, scratch_dir + "/e")
    assert sorted(r.iata for r in edges.collect()) == ["XXX", "YYY"]


def test_blank_route_codes_match_no_airport(spark):
    from regiograph.operators.routes import unmatched_codes
    routes = spark.createDataFrame([("a", 1, "", "AAA", 2.0), ("a", 2, " ", "AAA", 3.0), ("a", 3, None, "XXX", None)],
                                   "batch_file STRING, line_no INT, airport_1 STRING, airport_2 STRING, passengers FLOAT")
    airports = spark.createDataFrame([("1", ""), ("2", " "), ("3", "AAA"), ("4", None)], "ident STRING, iata_code STRING")
    assert sorted(map(tuple, unmatched_codes(routes, airports).collect())) == [("", 1, 2.0), (" ", 1, 3.0), ("XXX", 1, 0.0)]


def test_whole_rows_are_aggregated_only_where_their_keys_meet(spark):
    rows = spark.createDataFrame([("a", "f", 1)], "value STRING, batch_file STRING, line_no INT")
    for result in (R.latest_per_key(rows, ["value"], ["line_no"]), R.distinct_lines(rows)):
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert "Aggregate" in plan and "Aggregate" not in plan[plan.index("Exchange"):]


def test_national_cases_are_those_of_the_national_table(spark):
    raw = reports_df(spark, [("2025-06-30", "00001", 2, 0, "f", 2), ("2025-06-30", "00001", None, 1, "g", 2), ("no date", "00001", 5, 0, "h", 2)])
    assert R.national_cases(raw).collect() == R.national_table(raw).select("date", "fips", "cases").collect() == [(dt.date(2025, 6, 30), "00001", None)]


def test_rows_dealt_for_a_later_step_move_once(spark):
    rows = spark.createDataFrame([("a", 1, 1), ("a", 1, 2), ("a", 2, 1)], "name STRING, part INT, line_no INT")
    latest = R.latest_per_key(rows, ["name", "part"], ["line_no"], ["name"])
    numbered = latest.withColumn("place", F.row_number().over(Window.partitionBy("name").orderBy("part")))
    assert numbered._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert [tuple(r) for r in numbered.collect()] == [("a", 1, 2, 1), ("a", 2, 1, 2)]
