"""A feed of what changed in a keyed table, published poll by poll.

The feed is all that a downstream system needs: applied in order, it yields the table.
It also serves as its own memory, since it holds the last published version of every
key.  A publish writes one folder, named by the time up to which it covers the input;
the newest finished folder is the cursor, so a publish that breaks off is done again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiograph.operators.reports import latest_per_key
from regiograph.operators.tables import finished_numbers


class ChangeFeed:
    """Changes of the row that is last in ``order`` for each key, under ``path``.

    Times are whole seconds."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], order: list[str]):
        self.spark, self.path, self.keys, self.order = spark, path, keys, order

    def cursor(self) -> int | None:
        """Seconds since 1970 up to which all input was published."""
        return max(finished_numbers(self.spark, self.path), default=None)

    def read(self) -> DataFrame:
        """All changes: ``poll_at``, the new row and whether it is an insert or an update."""
        return self.spark.read.parquet(*[f"{self.path}/{n}" for n in finished_numbers(self.spark, self.path)])

    def publish(self, rows: DataFrame, arrived: str, poll_at: Column, until: dt.datetime) -> None:
        """Publish the changes of all polls after the cursor, up to the one at ``until``.

        ``poll_at`` is the first poll that sees a row, a time after its ``arrived``.  Only
        rows that arrived since the cursor are read.  Of several changes of a key between
        two polls the last shows; rows that do not win show never."""
        since, end = self.cursor(), int(until.timestamp())
        if since is not None and since >= end:
            return
        new = rows.where(F.col(arrived) < F.timestamp_seconds(F.lit(end)))
        if since is not None:
            new = new.where(F.col(arrived) >= F.timestamp_seconds(F.lit(since)))
        winners = latest_per_key(new.withColumn("poll_at", poll_at).drop(arrived), [*self.keys, "poll_at"], self.order, self.keys)
        if since is not None:
            # Only keys that turn up again can have changed.
            known = latest_per_key(self.read().select(*self.keys, *self.order), self.keys, self.order)
            winners = winners.unionByName(known.join(winners.select(*self.keys).distinct(), self.keys, "left_semi"), allowMissingColumns=True)
        before = Window.partitionBy(*self.keys).orderBy(F.asc_nulls_first("poll_at")).rowsBetween(Window.unboundedPreceding, -1)
        order = F.struct(*self.order)
        changed = winners.withColumn("_last", F.max(order).over(before)).where(F.col("poll_at").isNotNull() & (F.col("_last").isNull() | (order > F.col("_last"))))
        (changed.withColumn("change", F.when(F.col("_last").isNull(), "insert").otherwise("update")).drop("_last")
         .write.mode("overwrite").parquet(f"{self.path}/{end}"))
