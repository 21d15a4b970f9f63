"""A filter of fixed size in front of joins with few partners.

The keys of the smaller side set bits in a table of four megabytes.  Rows of the
larger side whose bit is not set have no partner and need not be shuffled.  Rows
that pass may still have none, so the join itself follows.  Once the keys fill the
table, all rows pass and the join works as it would without.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiograph.llm.batches import free_name

BITS = 1 << 25
ROW_BITS = 1 << 15  # of one bitmap that Spark builds


def mark_likely(rows: DataFrame, value: Column, keys: DataFrame, name: str) -> DataFrame:
    """Add ``name``: false where ``value`` is surely not in the one column of ``keys``.

    NULL is never among them."""
    def place(c: Column) -> Column:
        return F.pmod(F.xxhash64(c), F.lit(BITS))

    part, bits, own = (free_name(rows, c) for c in ("bit_part", "bit_map", "bit_place"))
    table = (keys.select(place(F.col(keys.columns[0])).alias(own)).groupBy((F.col(own) / ROW_BITS).cast("int").alias(part))
             .agg(F.bitmap_construct_agg(F.col(own) % ROW_BITS).alias(bits)))
    # At most BITS / ROW_BITS rows of 4 kB.
    marked = rows.withColumn(own, place(value)).withColumn(part, (F.col(own) / ROW_BITS).cast("int")).join(F.broadcast(table), part, "left")
    byte = F.substring(F.col(bits), (F.col(own) % ROW_BITS / 8).cast("int") + 1, F.lit(1))
    there = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (F.col(own) % 8).cast("int")) == 1
    return marked.withColumn(name, F.coalesce(there & value.isNotNull(), F.lit(False))).select(*rows.columns, name)


def likely_in(rows: DataFrame, value: Column, keys: DataFrame) -> DataFrame:
    """The rows whose ``value`` may be in the one column of ``keys``."""
    name = free_name(rows, "likely")
    return mark_likely(rows, value, keys, name).filter(name).drop(name)
