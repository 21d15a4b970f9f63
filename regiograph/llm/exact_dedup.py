"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  New data is reduced to one
row per digest, compared with the index by a sort-merge anti-join that reads the
index in place, and the digests that are new are appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiograph.session import Stager

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with A to Z in lower case; a missing text is empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), 256)


class DigestIndex:
    """Digests seen so far, each with the key of the row that was kept.

    ``table`` is a table of the session's catalog and is made by the first
    append.  ``buckets`` is fixed from then on."""

    def __init__(self, spark: SparkSession, table: str, buckets: int):
        self.spark, self.table, self.buckets = spark, table, buckets

    def rows(self) -> DataFrame:
        """The index: ``digest`` and ``keep_id``."""
        return self.spark.table(self.table)

    def append_new(self, batch: DataFrame) -> None:
        """Add the digests of a batch (``digest``, ``id``) that the index lacks.

        Of equal digests in the batch, the largest id is kept; an id already in
        the index stays.  An empty batch changes nothing but creates the table."""
        new = batch.groupBy("digest").agg(F.max("id").alias("keep_id"))
        if self.spark.catalog.tableExists(self.table):
            new = new.join(self.rows().select("digest").hint("merge"), "digest", "left_anti")
        (new.repartition(self.buckets, "digest").write.mode("append").format("parquet")
         .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table))


def deduplicate(docs: DataFrame, index: DigestIndex, key: str = "doc_id", text: str = "text", arrivals: int = 2) -> DataFrame:
    """Which row of equal texts stays: one row per document with ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they agree after lower-casing A to Z; a missing text
    counts as empty.  The row with the largest key stays, unless the index
    already knew the text.  The documents reach the index in ``arrivals``
    portions, newest keys first.  Keys must be numbers.  Rows without a key come last:
    they stay only if no other row has their text, with a NULL ``keep_id``.  Rows that
    repeat a key and text are all returned, and the group counts each."""
    stage = Stager(docs.sparkSession, "exact-dedup")
    digests = stage(docs.select(F.col(key).alias("id"), text_digest(F.col(text)).alias("digest")), "digests")
    cuts = digests.agg(F.percentile_approx("id", [i / arrivals for i in range(1, arrivals)])).first()[0] if arrivals > 1 else []
    edges = [None, *sorted(set(cuts or []), reverse=True), None]
    for high, low in zip(edges, edges[1:]):
        within = F.lit(True) if high is None else F.col("id") <= high
        index.append_new(digests.filter(within | F.col("id").isNull() if low is None else within & (F.col("id") > low)))
    sizes = digests.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"))
    # Written first, so that the join below shuffles both sides as they are and
    # Spark can split the partition of a text with very many copies.
    groups = stage(sizes.join(index.rows(), "digest"), "groups")
    return digests.join(groups, "digest").select(
        F.col("id").alias(key), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the equal document that stays, through a new index."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    index = DigestIndex(spark, f"text_digests_{uuid.uuid4().hex[:12]}", int(spark.conf.get("spark.sql.shuffle.partitions")))
    return deduplicate(docs, index)
