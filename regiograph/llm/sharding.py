"""Contiguous shards of equal size from global prefix sums of bytes.

The documents are put in order once, as small rows of key, size and checksum.
Each task sums the sizes of its rows as they pass; one total per partition then
gives the place of every document in the whole table, in rows and in bytes, and
the table is cut at equal targets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiograph.llm.batches import free_name
from regiograph.session import Stager

SHARDS = 16


def _sums(schema: T.StructType, size: str):
    """Within a partition: its number, and the rows and bytes before each row."""
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held, part = 0, 0, TaskContext.get().partitionId()
        for batch in batches:
            sizes = batch.column(size).to_numpy(zero_copy_only=False)
            after = held + np.cumsum(sizes)
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays([
                *batch.columns, pa.array(np.full(n, part, np.int64)),
                pa.array(np.arange(rows, rows + n, dtype=np.int64)), pa.array(after - sizes)], names=names)
            rows, held = rows + n, int(after[-1]) if n else held

    return run


def cut_shards(rows: DataFrame, size: str, order: list[str], shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (place in the shard, from 0).

    The rows are taken in the given order and cut where the running total of
    ``size``, a BIGINT column of positive values without NULLs, passes equal
    shares; a row goes to the shard in which its middle byte falls.  So shards
    differ by less than one row's size from their share.  Rows equal in every
    order column follow each other in any order.  A shard stays empty only when
    single rows are larger than a share.  Columns named ``shard`` or ``slot``
    are replaced; all others are kept."""
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot")
    part, row, before = (free_name(rows, c) for c in ("_part", "_row", "_before"))
    placed = T.StructType([*rows.schema.fields, *(T.StructField(c, T.LongType()) for c in (part, row, before))])
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    stage = Stager(spark, "shards")
    staged = stage(ordered.mapInArrow(_sums(placed, size), placed), "ordered")

    # One row for each partition: small however large the table is.
    totals = staged.groupBy(part).agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("bytes"))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    so_far = free_name(rows, "_so_far")
    totals = totals.select(part, F.struct(
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows"), F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes"),
        F.sum("bytes").over(everything).alias("all")).alias(so_far))
    middle = 2 * (F.col(f"{so_far}.bytes") + F.col(before)) + F.col(size)
    cut = staged.join(F.broadcast(totals), part).select(
        *rows.columns, (F.col(f"{so_far}.rows") + F.col(row)).alias(row),
        F.floor(middle.cast("decimal(38,0)") * shards / (2 * F.col(f"{so_far}.all"))).cast("int").alias("shard"))
    first = cut.groupBy("shard").agg(F.min(row).alias(so_far))  # one row for each shard
    return (cut.join(F.broadcast(first), "shard")
            .select(*rows.columns, "shard", (F.col(row) - F.col(so_far)).alias("slot")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, in order of their ids, in 16 shards of near equal bytes.

    A document weighs its UTF-8 bytes and one more for the end of the record;
    a missing text has no bytes and the checksum of an empty one."""
    text = F.coalesce("text", F.lit(""))
    sizes = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return cut_shards(sizes, "size", ["doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
