"""County links through nearby airports and the comparison of their case curves.

A path runs county c1 -> airport a1 near c1 -> averaged route a1-a2 (either
direction) -> airport a2 near c2 -> county c2, with a1 != a2 and c1 != c2.  A
link sums the route passengers over all paths between two counties, so a
route counts twice for two counties that are both near both of its airports.

The path expansion is pre-aggregated: routes are first summed per
(origin county, far airport) before the far airport fans out to its counties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiograph.functions.dates import earlier, later
from regiograph.functions.values import per_capita
from regiograph.operators.curves import best_lag, compare_curves, county_curves, daily_gaps, gap, shared_reports

MAX_SOS = 0.2


def both_directions(routes: DataFrame, a: str = "ident_a", b: str = "ident_b",
                    keep=("passengers",)) -> DataFrame:
    """An undirected edge table as directed rows from either end (a self-loop once)."""
    fwd = routes.select(F.col(a).alias("src"), F.col(b).alias("dst"), *keep)
    rev = routes.where(F.col(a) != F.col(b)).select(F.col(b).alias("src"), F.col(a).alias("dst"), *keep)
    return fwd.unionByName(rev)


def county_arrivals(proximity: DataFrame, averaged: DataFrame) -> DataFrame:
    """Per origin county ``c1``, far airport ``ident`` and county ``c2`` near it: the
    number of paths and their passengers."""
    near = proximity.select("fips", "ident")
    directed = both_directions(averaged.where(F.col("ident_a") != F.col("ident_b")))
    # All routes leaving any airport near c1 towards the far airport, summed first.
    from_county = (near.withColumnRenamed("ident", "src")
                   .join(directed, "src", "inner")
                   .groupBy(F.col("fips").alias("c1"), F.col("dst").alias("ident"))
                   .agg(F.sum("passengers").alias("passengers"), F.count(F.lit(1)).alias("paths")))
    return from_county.join(near.withColumnRenamed("fips", "c2"), "ident", "inner")


def county_links(proximity: DataFrame, averaged: DataFrame) -> DataFrame:
    """Per unordered county pair (fips_a < fips_b): passengers summed over all
    paths and the number of paths; pairs without a path are absent."""
    return (county_arrivals(proximity, averaged).where(F.col("c1") < F.col("c2"))
            .groupBy(F.col("c1").alias("fips_a"), F.col("c2").alias("fips_b"))
            .agg(F.sum("passengers").cast("double").alias("passengers"),
                 F.sum("paths").cast("bigint").alias("paths")))


def county_traffic(links: DataFrame, counties: DataFrame, mode: str = "forward") -> DataFrame:
    """Link passengers per county.  'forward' sums links where the county is the
    lower code only (NULL without such links); 'both' sums all of its links."""
    if mode == "forward":
        per = links.groupBy(F.col("fips_a").alias("fips")).agg(F.sum("passengers").alias("passengers"))
    elif mode == "both":
        per = (both_directions(links, "fips_a", "fips_b")
               .groupBy(F.col("src").alias("fips")).agg(F.sum("passengers").alias("passengers")))
    else:
        raise ValueError("mode must be 'forward' or 'both'")
    return (counties.select(F.col("county_fips").alias("fips"))
            .join(per, "fips", "left")
            .select("fips", F.col("passengers").cast("double").alias("passengers")))


def aligned_reports(links: DataFrame, national: DataFrame) -> DataFrame:
    """Both counties' national rows on every date both have one, per link."""
    return shared_reports(links, national)


def curve_distances(links: DataFrame, national: DataFrame, counties: DataFrame) -> DataFrame:
    """Root-mean-square gap of the per-capita case curves of each linked pair.

    dates counts shared dates with both cases present; sos is NULL when there
    are none or a population is NULL or zero.  Links whose counties never
    report on the same date are absent."""
    pops = counties.select(F.col("county_fips").alias("fips"), F.when(F.col("population") != 0, F.col("population")).alias("population"))
    # Without a population the dates still count, but their gap does not.
    curves = (county_curves(national).join(pops, "fips", "left")
              .select("fips", "days", "cases", F.coalesce("population", F.lit(1)).alias("population")))
    known = pops.where(F.col("population").isNotNull()).select("fips")
    known_a, known_b = (known.select(F.col("fips").alias(f"fips_{s}"), F.lit(True).alias(f"known_{s}")) for s in "ab")
    return (compare_curves(links, curves, gap, "dates BIGINT, sos DOUBLE")
            .join(known_a, "fips_a", "left").join(known_b, "fips_b", "left")
            .select("fips_a", "fips_b", "dates", F.when(F.col("known_a") & F.col("known_b"), F.col("sos")).alias("sos")))


def surge_lags(links: DataFrame, national: DataFrame, max_lag: int = 14, min_days: int = 30) -> DataFrame:
    """Per link, by how many days the new cases of one county follow the other's.

    ``lag`` has the highest correlation of fips_a's new cases with those of fips_b so
    many days later, among whole lags up to ``max_lag`` either way; a positive one
    means that fips_b follows.  Links without a defined correlation are absent."""
    return compare_curves(links, county_curves(national), lambda a, b: best_lag(a, b, max_lag, min_days), "lag INT, days BIGINT, correlation DOUBLE")


def score_links(links: DataFrame, distances: DataFrame, max_sos: float = MAX_SOS) -> DataFrame:
    """Every link with sos stored only when it is at most the threshold."""
    scores = distances.select("fips_a", "fips_b", "sos")
    return (links.select("fips_a", "fips_b", "passengers")
            .join(scores, ["fips_a", "fips_b"], "left")
            .select("fips_a", "fips_b", "passengers",
                    F.when(F.col("sos") <= F.lit(max_sos), F.col("sos")).alias("sos")))


def span_overlaps(links: DataFrame, spans: DataFrame) -> DataFrame:
    """Intersection of the two counties' reporting periods, CASE-style on NULLs."""
    sa = spans.select(F.col("fips").alias("fips_a"), F.col("min_date").alias("a1"),
                      F.col("max_date").alias("a2"))
    sb = spans.select(F.col("fips").alias("fips_b"), F.col("min_date").alias("b1"),
                      F.col("max_date").alias("b2"))
    return (links.select("fips_a", "fips_b")
            .join(sa, "fips_a", "left").join(sb, "fips_b", "left")
            .select("fips_a", "fips_b", later("a1", "b1").alias("start_date"),
                    earlier("a2", "b2").alias("end_date")))


def state_links(scored: DataFrame, counties: DataFrame) -> DataFrame:
    """County links rolled up to unordered state pairs (state_a <= state_b):
    number of links, how many carry a score, and their summed passengers.
    Links between two counties of one state give a pair with itself."""
    states = counties.select(F.col("county_fips").alias("fips"), "state_name")
    sa = states.select(F.col("fips").alias("fips_a"), F.col("state_name").alias("s1"))
    sb = states.select(F.col("fips").alias("fips_b"), F.col("state_name").alias("s2"))
    return (scored.join(sa, "fips_a", "left").join(sb, "fips_b", "left")
            .select(F.least("s1", "s2").alias("state_a"), F.greatest("s1", "s2").alias("state_b"),
                    "passengers", "sos")
            .groupBy("state_a", "state_b")
            .agg(F.count(F.lit(1)).alias("links"), F.count("sos").alias("scored_links"),
                 F.sum("passengers").alias("passengers")))


def closure_impact(proximity: DataFrame, averaged: DataFrame, links: DataFrame, airports: DataFrame) -> DataFrame:
    """Per airport on a path: the county links over it, those that have no other
    path, and the route passengers of all paths over it.

    A path that starts at an airport is, seen from its other end, one that arrives
    there, so arrivals from both ends cover every use."""
    over = (county_arrivals(proximity, averaged).where(F.col("c1") != F.col("c2"))
            .groupBy(F.least("c1", "c2").alias("fips_a"), F.greatest("c1", "c2").alias("fips_b"), "ident")
            .agg(F.sum("paths").alias("used"), F.sum("passengers").alias("over")))
    per_airport = (over.join(links.select("fips_a", "fips_b", "paths"), ["fips_a", "fips_b"])
                   .groupBy("ident").agg(F.count(F.lit(1)).alias("links"), F.count_if(F.col("used") == F.col("paths")).alias("cut_links"),
                                         F.sum("over").cast("double").alias("passengers")))
    return (per_airport.join(airports.select("ident", F.col("iata_code").alias("iata")), "ident")
            .select("ident", "iata", "links", "cut_links", "passengers"))


def linked_curve_gap(links: DataFrame, national: DataFrame, counties: DataFrame) -> DataFrame:
    """Per date: how far apart the per-capita cases of linked counties are, and
    those of all pairs of counties.

    The mean squared difference over all pairs is twice the sample variance, so
    no pairs are formed for it."""
    pops = counties.select(F.col("county_fips").alias("fips"), "population")
    values = (national.join(pops, "fips").select("date", "fips", per_capita("cases", "population").alias("cases"))
              .where(F.col("cases").isNotNull()))
    of_all = (values.groupBy("date").agg(F.count(F.lit(1)).alias("counties"), F.sqrt(2 * F.var_samp("cases")).alias("all_gap"))
              .where("counties >= 2"))
    of_links = daily_gaps(links, values).withColumnRenamed("gap", "linked_gap")
    return of_all.join(of_links, "date", "left").select(
        "date", "counties", F.coalesce("links", F.lit(0)).cast("bigint").alias("links"), "linked_gap", "all_gap")
