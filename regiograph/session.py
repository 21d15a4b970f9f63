"""Spark session settings and the shared working folder for written tables.

Jobs that write tables (keyed report tables, link tables, the report log,
stream checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``: a shared file system every executor can reach, so a
lost executor never loses a written table.  Each run takes its own sub-folder,
so concurrent runs never overwrite each other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings a job of this package expects; AQE re-plans joins at run time
# (broadcast only when the measured side is under the threshold, skew splits,
# partition coalescing, and a hash join instead of sorting the big side when
# every post-shuffle partition of the other side is under 64 MB).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "regiograph",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's checkpoint folder."""
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at a shared folder "
                           "(HDFS, object store) that all executors can reach")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``Dataset.checkpoint()`` use the configured shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(spark) + "/rdd-checkpoints")


class RunFolder:
    """A fresh folder under the shared root for the tables of one job run."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.base = f"{shared_root(spark)}/regiograph/{job}-{uuid.uuid4().hex[:12]}"

    def path(self, name: str) -> str:
        return f"{self.base}/{name}"


class Stager:
    """Writes intermediate DataFrames as Parquet under one fresh shared folder
    and reads them back.

    Reading back cuts the lineage like ``checkpoint()``, and the optimizer
    sees the real file sizes (a checkpoint keeps the estimates of the plan it
    replaced, which can compound across iterations)."""

    def __init__(self, spark: SparkSession, job: str):
        self.folder = RunFolder(spark, job)
        self.spark = spark
        self._n = 0
        self._written: dict[str, list[str]] = {}

    def __call__(self, df, name: str = "stage"):
        self._n += 1
        path = self.folder.path(f"{self._n:05d}-{name}")
        df.write.mode("overwrite").parquet(path)
        self._written.setdefault(name, []).append(path)
        return self.spark.read.parquet(path)

    def forget(self, *names: str) -> None:
        """Remove the tables that this object wrote under these names, to free their space.

        Only for tables that no DataFrame still to be computed reads.  The shuffle
        files of finished steps go too: Spark removes them once its driver has
        collected the plans that made them, which a driver with free memory puts off."""
        for path in [p for name in names for p in self._written.pop(name, [])]:
            folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        self.spark.sparkContext._jvm.System.gc()
