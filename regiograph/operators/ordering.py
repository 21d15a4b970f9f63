"""Positions (1, 2, 3, ...) in a total order without a one-task window.

``row_number()`` over an unpartitioned window pulls every row into one task.
Here the rows are range-partitioned and sorted by (group, order); each row
takes its index inside its Spark partition; a small summary (one row per
Spark partition and group) gives each partition's starting position within
the group; the position is that start plus the index.  Nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiograph.session import Stager


def number_rows(df: DataFrame, order: list[Column], name: str = "position",
                start: int = 1, group: list[str] | None = None) -> DataFrame:
    """Add ``name`` = position of each row in the order, counted from ``start``
    (within each group when ``group`` is given; group values must not be NULL).

    Rows equal in every order column get distinct positions among themselves,
    as ``row_number`` would.  The sorted rows are written to the shared folder
    so the summary and the numbering see the same partitions, even if an
    executor is lost in between."""
    group = list(group or [])
    keys = [F.col(g).asc_nulls_first() for g in group] + list(order)
    stage = Stager(df.sparkSession, "numbering")
    pid = F.spark_partition_id()
    staged = stage(df.repartitionByRange(*keys)
                   .sortWithinPartitions(*keys)
                   .withColumn("_pid", pid)
                   .withColumn("_idx", F.monotonically_increasing_id()
                               - F.shiftleft(pid.cast("long"), 33)), "sorted")
    summary = (staged.groupBy("_pid", *group)
               .agg(F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first")))
    before = F.sum("_n").over(Window.partitionBy(*group).orderBy("_pid")
                              .rowsBetween(Window.unboundedPreceding, -1))
    summary = summary.withColumn("_before", F.coalesce(before, F.lit(0)))
    joined = staged.join(summary, ["_pid", *group], "inner")
    return (joined
            .withColumn(name, F.col("_before") + F.col("_idx") - F.col("_first") + F.lit(start))
            .drop("_pid", "_idx", "_n", "_first", "_before"))


def prefix_sums(df: DataFrame, value: str, order: list[Column], group: list[str],
                name: str = "before", stage: Stager | None = None) -> DataFrame:
    """Add ``name`` = sum of ``value`` over the rows that come before each row
    in ``order`` within its group (0 for the first).

    Rows are range-partitioned and sorted by (group, order), so a large group
    spans several tasks; each task sums within its own slice of a group, and a
    summary with one row per (Spark partition, group) adds the totals of the
    earlier slices.  Group values must not be NULL."""
    stage = stage or Stager(df.sparkSession, "prefix")
    keys = [F.col(g).asc_nulls_first() for g in group] + list(order)
    pid = F.spark_partition_id()
    staged = stage(df.repartitionByRange(*keys)
                   .sortWithinPartitions(*keys)
                   .withColumn("_pid", pid)
                   .withColumn("_idx", F.monotonically_increasing_id()
                               - F.shiftleft(pid.cast("long"), 33)), "prefix-sorted")
    slice_w = (Window.partitionBy("_pid", *group).orderBy("_idx")
               .rowsBetween(Window.unboundedPreceding, -1))
    local = staged.withColumn("_in_slice", F.coalesce(F.sum(value).over(slice_w), F.lit(0)))
    slices = staged.groupBy("_pid", *group).agg(F.sum(value).alias("_slice"))
    earlier = F.sum("_slice").over(Window.partitionBy(*group).orderBy("_pid")
                                   .rowsBetween(Window.unboundedPreceding, -1))
    slices = slices.withColumn("_earlier", F.coalesce(earlier, F.lit(0))).drop("_slice")
    return (local.join(slices, ["_pid", *group], "inner")
            .withColumn(name, F.col("_earlier") + F.col("_in_slice"))
            .drop("_pid", "_idx", "_in_slice", "_earlier"))
