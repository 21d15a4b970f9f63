"""An append-only, partitioned, offset-numbered log of records on Parquet.

Each record keeps its payload columns plus ``_partition`` (hash of the record
key modulo the partition count), ``_offset`` (contiguous from 0 within its
partition, in arrival order) and ``_timestamp``.  Each publish has a number and writes its own
folder: one that broke off is done again under its number, and a finished one is not
repeated.  ``publish_files`` also remembers from which files records came, so the same
files add nothing when they are published again.

``LogConsumer`` reads a log into a table of its own, each record once, however often
it stops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiograph.functions.values import encode_json
from regiograph.operators.fields import cast_fields
from regiograph.operators.ordering import number_rows
from regiograph.operators.tables import _exists, finished_numbers, is_finished


class RecordLog:
    """A log under ``path`` with ``partitions`` partitions keyed by ``key``."""

    def __init__(self, spark: SparkSession, path: str, key: list[str], partitions: int = 1):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.partitions = partitions

    @property
    def data_path(self) -> str:
        return self.path + "/data"

    def exists(self) -> bool:
        return _exists(self.spark, self.data_path)

    def read(self) -> DataFrame:
        """All records; ``_publish`` is the folder of the publish that wrote them."""
        return self.spark.read.parquet(self.data_path)

    def subscribe(self, from_offset: int = 0) -> DataFrame:
        """Records at or after an offset (every partition), as a batch read."""
        return self.read().where(F.col("_offset") >= F.lit(from_offset))

    def partition_of(self) -> Column:
        if self.partitions == 1:
            return F.lit(0)
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.key]), F.lit(self.partitions)).cast("int")

    @property
    def manifest_path(self) -> str:
        return self.path + "/manifest"

    @property
    def ends_path(self) -> str:
        return self.manifest_path + "/ends"

    def end_offsets(self, before_publish: int | None = None) -> DataFrame:
        """(_partition, _end): one past the highest offset per partition, from
        the publish manifest (one small row per publish and partition)."""
        if not _exists(self.spark, self.ends_path):
            return self.spark.createDataFrame([], "_partition INT, _end BIGINT")
        ends = self.spark.read.schema("_partition int, _end bigint, _publish int").parquet(self.ends_path)
        if before_publish is not None:
            ends = ends.where(F.col("_publish") < F.lit(before_publish))
        return ends.groupBy("_partition").agg(F.max("_end").alias("_end"))

    def publish(self, records: DataFrame, order: list[str], timestamp: Column,
                publish_id: int) -> None:
        """Append records in ``order``, unless this publish was finished before.

        Offsets continue from the publishes with smaller ids.  A small manifest
        per publish records its end offsets, so a publish never scans the log."""
        folder = f"{self.data_path}/_publish={publish_id}"
        if not is_finished(self.spark, folder):
            ends = self.end_offsets(before_publish=publish_id)
            numbered = number_rows(
                records.withColumn("_partition", self.partition_of()).withColumn("_timestamp", timestamp),
                [F.col(c).asc_nulls_first() for c in order], name="_pos", start=0, group=["_partition"])
            out = (numbered.join(F.broadcast(ends), "_partition", "left")  # one row per log partition
                   .withColumn("_offset", (F.coalesce("_end", F.lit(0)) + F.col("_pos")).cast("bigint")))
            out.select("_partition", "_offset", "_timestamp", *records.columns).write.mode("overwrite").parquet(folder)
        self._enter(publish_id)

    def _enter(self, publish_id: int) -> None:
        """Name a publish whose records are written in the manifest."""
        ends_path = f"{self.ends_path}/_publish={publish_id}"
        if not is_finished(self.spark, ends_path):
            written = self.spark.read.schema("_partition int, _offset bigint").parquet(f"{self.data_path}/_publish={publish_id}")
            written.groupBy("_partition").agg((F.max("_offset") + 1).alias("_end")).write.mode("overwrite").parquet(ends_path)

    def publish_files(self, records: DataFrame, order: list[str], timestamp: Column) -> None:
        """Append the records of files that were not published yet, told apart by path
        and time of change.  ``records`` comes straight from a file reader."""
        for number in set(finished_numbers(self.spark, self.data_path)) - set(finished_numbers(self.spark, self.ends_path)):
            self._enter(number)  # it stopped just before that
        finished = finished_numbers(self.spark, self.ends_path)
        sources = f"{self.manifest_path}/sources"
        files = records.select(F.col("_metadata.file_path").alias("_source"), F.col("_metadata.file_modification_time").alias("_changed"))
        new = files.distinct()
        if finished:
            known = self.spark.read.parquet(*[f"{sources}/{n}" for n in finished])
            new = new.join(known, ["_source", "_changed"], "left_anti")
        if new.isEmpty():
            return
        number = max(finished, default=-1) + 1
        new.write.mode("overwrite").parquet(f"{sources}/{number}")  # counts once the publish is finished
        taken = self.spark.read.parquet(f"{sources}/{number}").select("_source")
        rows = records.withColumn("_source", F.col("_metadata.file_path")).join(taken, "_source", "left_semi").drop("_source")
        self.publish(rows, order, timestamp, number)


def topic_progress(log: DataFrame, consumed_until) -> DataFrame:
    """Per partition: end offset, the consumer's position and its lag, for a
    consumer that has read every record stamped at or before ``consumed_until``."""
    until = F.lit(consumed_until).cast("timestamp")
    return (log.groupBy("_partition")
            .agg((F.max("_offset") + 1).alias("end_offset"),
                 F.coalesce(F.max(F.when(F.col("_timestamp") <= until, F.col("_offset"))) + 1,
                            F.lit(0)).alias("consumed_offset"))
            .select(F.col("_partition").cast("int"), F.col("end_offset").cast("bigint"),
                    F.col("consumed_offset").cast("bigint"),
                    (F.col("end_offset") - F.col("consumed_offset")).cast("bigint").alias("lag")))


def topic_tail(log: DataFrame, key: list[str], value: list[str]) -> DataFrame:
    """The last record of each partition as key and payload JSON."""
    last = log.groupBy("_partition").agg(F.max("_offset").alias("_offset"))
    return (log.join(last, ["_partition", "_offset"], "left_semi")
            .select(F.col("_partition").cast("int"), F.col("_offset").cast("bigint"),
                    encode_json(*key).alias("key_json"),
                    encode_json(*value).alias("value_json")))


class LogConsumer:
    """A reader of a log with progress and a table of its own under ``path``.

    It follows the manifest, which names a publish once all of its records are there.
    The stream's checkpoint holds the progress; the records of a publish go to a folder
    named by it, which is written once.  ``casts`` gives columns another type."""

    def __init__(self, log: RecordLog, path: str, casts: dict[str, str] | None = None, from_offset: int = 0):
        self.log, self.path, self.casts, self.from_offset = log, path, casts or {}, from_offset

    def _take(self, publish: int) -> None:
        folder = f"{self.path}/records/{publish}"
        if not is_finished(self.log.spark, folder):  # else a manifest entry came twice
            records = self.log.subscribe(self.from_offset).where(F.col("_publish") == publish).drop("_publish")
            cast_fields(records, self.casts).withColumn("read_at", F.current_timestamp()).write.mode("overwrite").parquet(folder)

    def run(self) -> None:
        """Read all that was published since the last run, then stop."""
        if not _exists(self.log.spark, self.log.ends_path):
            return

        def each(batch: DataFrame, _: int) -> None:
            for r in batch.select("_publish").distinct().orderBy("_publish").toLocalIterator():
                self._take(r["_publish"])

        (self.log.spark.readStream.schema("_partition INT, _end BIGINT, _publish INT").parquet(self.log.ends_path)
         .writeStream.option("checkpointLocation", f"{self.path}/progress").foreachBatch(each).trigger(availableNow=True).start().awaitTermination())

    def read(self) -> DataFrame:
        """The consumed records; ``read_at`` is when this consumer read each of them."""
        folders = [f"{self.path}/records/{n}" for n in finished_numbers(self.log.spark, f"{self.path}/records")]
        if not folders:
            raise FileNotFoundError(f"nothing was consumed to {self.path} yet")
        return self.log.spark.read.parquet(*folders)
