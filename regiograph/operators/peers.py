"""Exploring the scored county link graph: neighbours, closest peers, air paths.

Links are stored once per unordered pair (fips_a < fips_b); queries that
start from one county read them from either end.  The origin is filtered
before any join, so one county's exploration touches only its own edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiograph.functions.values import per_capita
from regiograph.operators.links import MAX_SOS, both_directions


def neighbour_links(scored: DataFrame) -> DataFrame:
    """(fips, peer, passengers, sos) for every link, from both ends."""
    fwd = scored.select(F.col("fips_a").alias("fips"), F.col("fips_b").alias("peer"),
                        "passengers", "sos")
    rev = scored.select(F.col("fips_b").alias("fips"), F.col("fips_a").alias("peer"),
                        "passengers", "sos")
    return fwd.unionByName(rev)


def _of(scored: DataFrame, fips: str) -> DataFrame:
    return neighbour_links(scored).where(F.col("fips") == F.lit(fips))


def neighbours(scored: DataFrame, counties: DataFrame, fips: str) -> DataFrame:
    """Counties linked to one county, with names, link passengers and scores."""
    names = counties.select(F.col("county_fips").alias("peer"), "county_full", "state_name")
    return (_of(scored, fips).join(names, "peer", "left")
            .select(F.col("peer").alias("fips"), "county_full", "state_name", "passengers", "sos"))


def same_community_neighbours(scored: DataFrame, counties: DataFrame, communities: DataFrame,
                              fips: str) -> DataFrame:
    """Neighbours of one county that share its community label."""
    own = communities.where(F.col("fips") == F.lit(fips)).select("community")
    peers = communities.join(own, "community", "left_semi").select("fips")
    return (neighbours(scored, counties, fips).join(peers, "fips", "left_semi")
            .select("fips", "county_full", "passengers", "sos"))


def top_peers(scored: DataFrame, fips: str, k: int = 4) -> DataFrame:
    """The k peers with the lowest sos (unscored last), ties by peer fips."""
    chosen = (_of(scored, fips).select("peer", "sos")
              .orderBy(F.asc_nulls_last("sos"), F.asc("peer")).limit(k))
    # At most k rows reach this window.
    w = Window.orderBy(F.asc_nulls_last("sos"), F.asc("peer"))
    return chosen.select(F.row_number().over(w).cast("int").alias("rank"), "peer", "sos")


def all_top_peers(scored: DataFrame, k: int = 4) -> DataFrame:
    """Ranks 1..k of every county's peers at once.

    ``row_number`` with a ``rank <= k`` filter lets Spark insert a partial
    group limit before the shuffle, so a hub county ships at most k rows per
    map partition instead of all of its links."""
    w = Window.partitionBy("fips").orderBy(F.asc_nulls_last("sos"), F.asc("peer"))
    return (neighbour_links(scored)
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("fips", F.col("rank").cast("int").alias("rank"), "peer", "sos"))


def correlated_peers(scored: DataFrame, counties: DataFrame, fips: str,
                     max_sos: float = MAX_SOS) -> DataFrame:
    """Scored neighbours within the threshold, closest first."""
    names = counties.select(F.col("county_fips").alias("peer"), "county_full")
    return (_of(scored, fips).where(F.col("sos") <= F.lit(max_sos))
            .join(names, "peer", "left")
            .select("peer", "county_full", "sos")
            .orderBy("sos", "peer"))


def peer_curves(scored: DataFrame, national: DataFrame, counties: DataFrame, fips: str,
                start: str = "2021-01-01", n: int = 250, k: int = 4) -> DataFrame:
    """Per-capita curves of a county and its k closest peers on the n earliest
    dates (from start) on which all of them report; one column per rank."""
    ranked = top_peers(scored, fips, k).select("rank", "peer")
    members = (ranked.unionByName(
        scored.sparkSession.range(1).select(F.lit(0).alias("rank"), F.lit(fips).alias("peer")))
        .withColumnRenamed("peer", "fips"))
    pops = counties.select(F.col("county_fips").alias("fips"), "population")
    rows = (national.where(F.col("date") >= F.lit(start).cast("date"))
            .select("fips", "date", "cases")
            .join(members, "fips", "inner")
            .join(pops, "fips", "left")
            .select("date", "rank", per_capita("cases", "population").alias("pct")))
    dates = (rows.groupBy("date").agg(F.count(F.lit(1)).alias("_n"))
             .where(F.col("_n") == k + 1).select("date").orderBy("date").limit(n))
    wide = (rows.join(dates, "date", "left_semi")
            .groupBy("date").pivot("rank", list(range(k + 1))).agg(F.first("pct")))
    cols = [F.col("0").alias("self")] + [F.col(str(i)).alias(f"cty{i}") for i in range(1, k + 1)]
    return wide.select("date", *cols).orderBy("date")


def air_paths(proximity: DataFrame, averaged: DataFrame, fips: str) -> DataFrame:
    """Three-hop paths from one county over averaged routes (either direction)
    to the counties near the far airport, the origin itself included."""
    start = proximity.where(F.col("fips") == F.lit(fips)).select(F.col("ident").alias("a1"))
    fwd = averaged.select(F.col("ident_a").alias("a1"), F.col("ident_b").alias("a2"), "passengers")
    rev = averaged.select(F.col("ident_b").alias("a1"), F.col("ident_a").alias("a2"), "passengers")
    legs = fwd.unionByName(rev).where(F.col("a1") != F.col("a2"))
    ends = proximity.select(F.col("ident").alias("a2"), F.col("fips").alias("target"))
    return (start.join(legs, "a1", "inner").join(ends, "a2", "inner")
            .select("a1", "a2", "target", "passengers"))


def air_paths_raw(proximity: DataFrame, edges: DataFrame, fips: str) -> DataFrame:
    """Paths from one county over raw route records (either direction), one per
    record; the first and last proximity hops differ, so a self-loop record
    gives no path back to the origin through the same airport."""
    start = proximity.where(F.col("fips") == F.lit(fips)).select(F.col("ident").alias("a1"))
    keep = ["batch_file", "line_no", "passengers"]
    fwd = edges.select(F.col("src_ident").alias("a1"), F.col("dst_ident").alias("a2"), *keep)
    rev = (edges.where(F.col("src_ident") != F.col("dst_ident"))
           .select(F.col("dst_ident").alias("a1"), F.col("src_ident").alias("a2"), *keep))
    ends = proximity.select(F.col("ident").alias("a2"), F.col("fips").alias("target"))
    paths = start.join(fwd.unionByName(rev), "a1", "inner").join(ends, "a2", "inner")
    same_hop = (F.col("a1") == F.col("a2")) & (F.col("target") == F.lit(fips))
    return (paths.where(~same_hop)
            .select("a1", "a2", "target", "batch_file", "line_no", "passengers"))


def pair_air_paths(proximity: DataFrame, averaged: DataFrame, fips: str, target: str) -> DataFrame:
    """Every path between two counties over an averaged route, in either direction,
    with the way from each county to its airport."""
    measures = ("passengers", "nsmiles", "fare")
    legs = both_directions(averaged.where("ident_a <> ident_b"), keep=measures)
    near, far = (proximity.where(F.col("fips") == F.lit(county))
                 .select(F.col("ident").alias(end), F.col("distance").alias(distance))
                 for county, end, distance in ((fips, "src", "distance_1"), (target, "dst", "distance_2")))
    return legs.join(near, "src").join(far, "dst").select(
        F.col("src").alias("a1"), F.col("dst").alias("a2"), "distance_1", "distance_2", *measures)


def community_air_paths(proximity: DataFrame, averaged: DataFrame, communities: DataFrame) -> DataFrame:
    """Paths whose two end counties belong to one community, from either end; the
    target may be the origin."""
    near = proximity.select("fips", "ident").join(communities, "fips")
    legs = both_directions(averaged.where("ident_a <> ident_b"))
    start = near.select("community", "fips", F.col("ident").alias("src"))
    ends = near.select("community", F.col("fips").alias("target"), F.col("ident").alias("dst"))
    return start.join(legs, "src").join(ends, ["community", "dst"]).select(
        "community", "fips", F.col("src").alias("a1"), F.col("dst").alias("a2"), "target", "passengers")
