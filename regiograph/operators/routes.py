"""Route records to airport edges, averaged routes and unmatched codes.

A route record names its ends by IATA code.  Each end is every airport whose
code equals the text exactly (shared codes fan out, unknown codes drop the
record).  A record is identified by (batch_file, line_no): replays of a line
are identical rows, so they collapse to one edge set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiograph.operators.reports import distinct_lines


def _codes(airports: DataFrame) -> DataFrame:
    # Blank codes match nothing; NULL never equals anything anyway.
    return (airports.where(F.col("iata_code").isNotNull() & (F.trim("iata_code") != ""))
            .select("ident", "iata_code"))


def route_edges(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """One directed airport edge per record and matching airport pair."""
    codes = _codes(airports)
    src = codes.select(F.col("ident").alias("src_ident"), F.col("iata_code").alias("airport_1"))
    dst = codes.select(F.col("ident").alias("dst_ident"), F.col("iata_code").alias("airport_2"))
    records = distinct_lines(routes.select("airport_1", "airport_2", "year", "quarter", "nsmiles",
                                             "passengers", "fare", "batch_file", "line_no"))
    return (records.join(src, "airport_1", "inner").join(dst, "airport_2", "inner")
            .select("src_ident", "dst_ident", "year", "quarter", "nsmiles", "passengers",
                    "fare", "batch_file", "line_no"))


def route_averages(edges: DataFrame) -> DataFrame:
    """All-time mean traffic per unordered airport pair (ident_a < ident_b).

    Both directions pool; self-loops drop; the divisor counts every edge, so a
    NULL measure adds 0 to the sum but 1 to the count."""
    def mean(c):
        return (F.coalesce(F.sum(c), F.lit(0.0)) / F.count(F.lit(1))).cast("double").alias(c)
    return (edges.where(F.col("src_ident") != F.col("dst_ident"))
            .select(F.least("src_ident", "dst_ident").alias("ident_a"),
                    F.greatest("src_ident", "dst_ident").alias("ident_b"),
                    F.col("passengers").cast("double").alias("passengers"),
                    F.col("nsmiles").cast("double").alias("nsmiles"),
                    F.col("fare").cast("double").alias("fare"))
            .groupBy("ident_a", "ident_b")
            .agg(F.count(F.lit(1)).alias("routes"), mean("passengers"), mean("nsmiles"),
                 mean("fare")))


def unmatched_codes(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Codes in route records that match no airport, with the records they lose."""
    records = distinct_lines(routes.select("batch_file", "line_no", "airport_1", "airport_2",
                                             "passengers"))
    ends = (records.select("batch_file", "line_no", "passengers",
                           F.explode(F.array_distinct(F.array("airport_1", "airport_2"))).alias("code"))
            .where(F.col("code").isNotNull()))
    known = _codes(airports).select(F.col("iata_code").alias("code")).distinct()
    return (ends.join(known, "code", "left_anti")
            .groupBy("code")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.coalesce(F.sum(F.col("passengers").cast("double")), F.lit(0.0)).alias("passengers")))
