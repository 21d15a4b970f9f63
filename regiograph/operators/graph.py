"""The county-airport property graph as DataFrames: inspection and merges.

Vertices: County (key county_fips), Airport (key ident) and DailyReport (the
national table).  Edge types: A2A (one per route record), C2A (county near
airport), A2A_PT (averaged route) and C2C_PT (county link).  Undirected types
are stored once per pair.  All results are aggregates or bounded samples; no
table passes through the Spark driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiograph.functions.values import contains_ci

# Label of each end of every edge type: (type, source label, target label).
EDGE_LABELS = [
    ("A2A", "Airport", "Airport"),
    ("C2A", "County", "Airport"),
    ("A2A_PT", "Airport", "Airport"),
    ("C2C_PT", "County", "County"),
]

# Source and target columns of each edge table.
EDGE_ENDS = {
    "A2A": ("src_ident", "dst_ident"),
    "C2A": ("fips", "ident"),
    "A2A_PT": ("ident_a", "ident_b"),
    "C2C_PT": ("fips_a", "fips_b"),
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def graph_counts(counties: DataFrame, airports: DataFrame, stub_airports: DataFrame,
                 national: DataFrame, edges: dict[str, DataFrame]) -> DataFrame:
    """Vertices per label, their sum, and edges per type (element, total)."""
    def count_of(name, df):
        return df.agg(F.count(F.lit(1)).alias("total")).select(F.lit(name).alias("element"), "total")
    vertices = [count_of("County", counties),
                count_of("Airport", airports.select("ident").unionByName(stub_airports.select("ident"))),
                count_of("DailyReport", national)]
    vertex_rows = _union(vertices)
    total = vertex_rows.agg(F.sum("total").alias("total")).select(F.lit("vertices").alias("element"), "total")
    edge_rows = [count_of(t, edges[t]) for t, _, _ in EDGE_LABELS]
    return _union([vertex_rows, total, *edge_rows]).select("element", F.col("total").cast("bigint"))


def graph_meta(edges: dict[str, DataFrame]) -> DataFrame:
    """Which labels each edge type connects, with its edge count."""
    rows = [edges[t].agg(F.count(F.lit(1)).alias("edges"))
            .select(F.lit(t).alias("rel_type"), F.lit(s).alias("src_label"),
                    F.lit(d).alias("dst_label"), F.col("edges").cast("bigint"))
            for t, s, d in EDGE_LABELS]
    return _union(rows)


def graph_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per label and column: rows where it is present and its distinct values.

    Columns are unpivoted to text, pre-aggregated per distinct value (partial
    aggregation collapses repeats map-side), then counted per property."""
    def long_form(label, df):
        return df.select(
            F.lit(label).alias("label"),
            F.explode(F.array(*[F.struct(F.lit(c).alias("property"),
                                         F.col(c).cast("string").alias("value"))
                                for c in df.columns])).alias("_p")
        ).select("label", "_p.property", "_p.value")
    long = _union([long_form(label, df) for label, df in tables.items()])
    per_value = long.groupBy("label", "property", "value").agg(F.count(F.lit(1)).alias("_n"))
    return (per_value.groupBy("label", "property")
            .agg(F.sum(F.when(F.col("value").isNotNull(), F.col("_n")).otherwise(0))
                 .cast("bigint").alias("present"),
                 F.count("value").cast("bigint").alias("distinct_values")))


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def graph_search(vertices: dict[str, tuple[DataFrame, str]], text: str) -> DataFrame:
    """Vertices with a text property containing the text, case-insensitively."""
    if not text:
        raise ValueError("search text must not be empty")
    frames = []
    for label, (df, id_col) in vertices.items():
        cols = _string_columns(df)
        frames.append(df.select(
            F.lit(label).alias("label"), F.col(id_col).alias("id"),
            F.explode(F.array(*[F.struct(F.lit(c).alias("property"), F.col(c).alias("value"))
                                for c in cols])).alias("_p"))
            .select("label", "id", "_p.property", "_p.value"))
    return (_union(frames)
            .where(F.col("value").isNotNull() & contains_ci("value", text)))


def edge_sample(edges: dict[str, DataFrame], n: int = 100) -> DataFrame:
    """The first n directed edges by (rel_type, src, dst); a distributed top-n."""
    rows = [edges[t].select(F.lit(t).alias("rel_type"), F.col(s).alias("src"), F.col(d).alias("dst"))
            for t, (s, d) in EDGE_ENDS.items()]
    return _union(rows).orderBy("rel_type", "src", "dst").limit(n)


def key_violations(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Key values that occur more than once, and the count of NULL keys."""
    frames = [df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
              .where(F.col("key_value").isNull() | (F.col("rows") > 1))
              .select(F.lit(label).alias("label"), "key_value", F.col("rows").cast("bigint"))
              for label, (df, key) in tables.items()]
    return _union(frames)


def merge_vertices(existing: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Upsert vertex properties: a property listed in the batch takes the batch
    value (NULL included), unlisted properties keep their old values, and new
    keys are inserted.  The batch must hold one row per key."""
    listed = [c for c in batch.columns if c != key]
    b = batch.select(F.col(key), F.lit(True).alias("_in_batch"),
                     *[F.col(c).alias("_new_" + c) for c in listed])
    merged = existing.join(b, key, "full_outer")
    out = []
    for f in existing.schema.fields:
        if f.name == key:
            out.append(F.col(key))
        elif f.name in listed:
            out.append(F.when(F.col("_in_batch"), F.col("_new_" + f.name).cast(f.dataType))
                       .otherwise(F.col(f.name)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return merged.select(*out)


def airport_stubs(pairs: DataFrame, airports: DataFrame) -> DataFrame:
    """Airport vertices an edge needs but the airport table lacks.

    A proximity record names its airport by code; a code no airport carries
    gets a stub vertex with a surrogate id and a NULL ident."""
    known = airports.select(F.col("iata_code").alias("iata")).where(F.col("iata").isNotNull())
    missing = pairs.select("iata").where(F.col("iata").isNotNull()).distinct().join(known, "iata", "left_anti")
    return missing.select(F.concat(F.lit("iata:"), F.col("iata")).alias("stub_id"),
                          F.lit(None).cast("string").alias("ident"),
                          F.col("iata").alias("iata_code"))


def county_stubs(pairs: DataFrame, counties: DataFrame) -> DataFrame:
    """County vertices an edge needs but the county table lacks (key only)."""
    known = counties.select(F.col("county_fips").alias("fips"))
    return (pairs.select("fips").distinct().join(known, "fips", "left_anti")
            .select(F.col("fips").alias("county_fips")))


def find_vertices(vertices: DataFrame, **props) -> DataFrame:
    """Vertices whose properties equal the given values (a list means any of them)."""
    out = vertices
    for name, value in props.items():
        cond = F.col(name).isin(list(value)) if isinstance(value, (list, tuple, set)) else (F.col(name) == F.lit(value))
        out = out.where(cond)
    return out


def suggest(vertices: DataFrame, column: str, text: str, n: int = 5) -> DataFrame:
    """Distinct non-NULL values containing the text case-insensitively (Unicode
    lower-casing; accents and white space kept), shortest first, then by value;
    the first n with rank 1..n.  A distributed top-n: at most n rows meet in
    the final ranking."""
    from pyspark.sql import Window
    values = (vertices.select(F.col(column).alias("value")).where(F.col("value").isNotNull())
              .where(contains_ci("value", text)).distinct())
    order = [F.char_length("value").asc(), F.col("value").asc()]
    top = values.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "value")
