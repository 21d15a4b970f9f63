"""Keyed Parquet tables kept current by upserts, and tables whose schema grows.

A keyed table holds one row per key: the row last in the arrival order.  Each
stored row keeps its arrival-order columns, so merging a batch is "latest
across old and new rows", which makes replays, repeated micro-batches and
batches in any order harmless.

An upsert reads only the partitions that the batch touches and writes them as a new
numbered version.  Readers take the newest finished version of every partition, so a
job that stops half-way leaves the table as it was.  Older versions stay until the
table's owner removes them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiograph.operators.reports import latest_per_key


def _folder(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _folder(spark, path)
    return fs.exists(hpath)


def is_finished(spark: SparkSession, path: str) -> bool:
    """Whether Spark completed a write to this folder."""
    return _exists(spark, path + "/_SUCCESS")


def finished_numbers(spark: SparkSession, path: str) -> list[int]:
    """Rising numbers of the sub-folders of ``path``, ``7`` or ``name=7``, to which Spark
    completed a write."""
    fs, marks = _folder(spark, path + "/*/_SUCCESS")
    names = [f.getPath().getParent().getName().rpartition("=")[2] for f in fs.globStatus(marks) or []]
    return sorted(int(n) for n in names if n.isdigit())


#: Slices of a table partition, by key, that different tasks may merge and write.
SLICES = 32


class KeyedTable:
    """Upsert-by-key table stored as Parquet under ``path``.

    ``order`` lists the arrival-order columns (the greatest wins); with no
    order, a batch row replaces the stored row of its key.  ``partitions``
    maps partition column names to expressions over key columns.  One job writes
    at a time; any number may read.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str],
                 order: list[str] | None = None, partitions: dict[str, Column] | None = None):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.order = list(order or [])
        self.partitions = dict(partitions or {})

    def _newest(self) -> list[str]:
        """The newest finished folder of every partition; of a table without
        partitions, or without rows, that of the newest version."""
        finished = finished_numbers(self.spark, self.path)
        fs, pattern = _folder(self.spark, self.path + "/version=*" + "".join(f"/{name}=*" for name in self.partitions))
        newest = {}
        for found in fs.globStatus(pattern) or []:
            version, _, partition = found.getPath().toString().rpartition("/version=")[2].partition("/")
            if int(version) in finished and int(version) >= newest.get(partition, (0, ""))[0]:
                newest[partition] = int(version), found.getPath().toString()
        return [folder for _, folder in newest.values()] or [f"{self.path}/version={n}" for n in finished[-1:]]

    def exists(self) -> bool:
        return bool(finished_numbers(self.spark, self.path))

    def stored(self) -> DataFrame:
        """All rows with their partition columns."""
        if not (folders := self._newest()):
            raise FileNotFoundError(f"no table at {self.path}")
        # Columns that later batches brought are in their own partitions only.
        return self.spark.read.options(basePath=self.path, mergeSchema=True).parquet(*folders).drop("version")

    def read(self) -> DataFrame:
        return self.stored().drop(*self.partitions)

    def _write(self, rows: DataFrame) -> None:
        fs, pattern = _folder(self.spark, self.path + "/version=*")
        taken = [int(f.getPath().getName().partition("=")[2]) for f in fs.globStatus(pattern) or []]  # finished or not
        out = rows.write.partitionBy(*self.partitions) if self.partitions else rows.write
        out.parquet(f"{self.path}/version={max(taken, default=-1) + 1}")

    def replace(self, rows: DataFrame) -> None:
        """Make these rows the whole of a table without partitions; they may be read from it."""
        if self.partitions:
            raise ValueError("a table with partitions is changed by upserts only")
        self._write(rows)

    def upsert(self, batch: DataFrame) -> None:
        """Merge a batch: per key keep the latest row across stored and new rows.

        An empty batch creates an empty table, or changes nothing."""
        exists, names = self.exists(), list(self.partitions)
        if batch.isEmpty():
            if not exists:
                batch.limit(0).write.parquet(f"{self.path}/version=0")
            return
        order = self.order or ["_rank"]
        new = batch if self.order else batch.withColumn("_rank", F.lit(1))
        if exists:
            old = self.stored()
            if names and set(names) <= set(old.columns):
                # Bounded by the partition scheme (months, for instance), not by the rows.
                touched = batch.select(*[c.alias(k) for k, c in self.partitions.items()]).distinct().collect()
                old = old.where(reduce(Column.__or__, [reduce(Column.__and__, [F.col(k).eqNullSafe(F.lit(r[k])) for k in names]) for r in touched]))
            old = old.drop(*names)
            new = (old if self.order else old.withColumn("_rank", F.lit(0))).unionByName(new, allowMissingColumns=True)
        if names:
            # Rows are merged where they are written, so they move once.
            dealt = [*names, "_slice"]
            new = new.withColumns(self.partitions).withColumn("_slice", F.pmod(F.xxhash64(*self.keys), F.lit(SLICES)))
            merged = latest_per_key(new, [*dealt, *self.keys], order, dealt).drop("_slice")
        else:
            merged = latest_per_key(new, self.keys, order)
        self._write(merged if self.order else merged.drop("_rank"))


class SchemaChangeError(ValueError):
    """A batch changes the type of an existing column."""


class EvolvingTable:
    """Append-only Parquet table created on first write that gains new columns.

    New columns appear in later files; reads merge the file schemas, so older
    rows show NULL for them.  A batch that changes an existing column's type is
    rejected before anything is written."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        return _exists(self.spark, self.path)

    def read(self) -> DataFrame:
        return self.spark.read.option("mergeSchema", "true").parquet(self.path)

    def append(self, batch: DataFrame) -> None:
        if self.exists():
            current = {f.name: f.dataType for f in self.read().schema.fields}
            changed = [f.name for f in batch.schema.fields
                       if f.name in current and current[f.name] != f.dataType]
            if changed:
                raise SchemaChangeError(f"type change rejected for columns {changed}")
        batch.write.mode("append").parquet(self.path)
