"""Report log jobs: publish valid report rows with offsets, consumer progress,
the tail record of each partition, and the listing of dropped files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiograph.operators import reports as R
from regiograph.operators.ordering import number_rows
from regiograph.plans.inputs import load
from regiograph.schemas import ARRIVAL_ORDER, REPORT_KEY
from regiograph.session import RunFolder
from regiograph.streaming import topics as T

LOG_COLUMNS = ["_partition", "_offset", "_timestamp", "date", "fips", "county", "state", "cases",
               "deaths", "batch_file", "line_no"]
DEFAULT_CONSUMED_UNTIL = "2025-06-30 00:00:00Z"
DEFAULT_MANIFEST_AS_OF = "2025-07-01 00:00:00Z"


def publish_reports(spark: SparkSession, data_dir: str, job: str = "report-log", log_path: str | None = None) -> T.RecordLog:
    """Publish the valid rows of daily_reports to the single-partition log at
    ``log_path``, or to a fresh one.  Files that are in the log already add nothing."""
    raw = load(spark, data_dir, "daily_reports")
    log = T.RecordLog(spark, log_path or RunFolder(spark, job).path("report_log"), REPORT_KEY, partitions=1)
    log.publish_files(raw.where(R.reject_reason().isNull()), ARRIVAL_ORDER, F.col("loaded_at"))
    return log


def report_topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written log: offsets 0..n-1 in arrival order, _timestamp = loaded_at."""
    return publish_reports(spark, data_dir).read().select(*LOG_COLUMNS)


REPORT_TOPIC_PUBLISH_SQL = """
WITH valid AS (
  SELECT * FROM daily_reports
  WHERE fips IS NOT NULL AND trim(fips) <> ''
    AND regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(trim(date), '%Y-%m-%d') IS NOT NULL)
SELECT CAST(0 AS INTEGER) AS _partition,
       row_number() OVER (ORDER BY batch_file, line_no) - 1 AS _offset,
       CAST(loaded_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS _timestamp,
       date, fips, county, state, cases, deaths, batch_file, line_no
FROM valid"""


def report_log_consumer(spark: SparkSession, data_dir: str, from_offset: int = 0) -> DataFrame:
    """Every record of the report log from an offset on, read once by an independent consumer."""
    log = publish_reports(spark, data_dir, "log-consumer")
    consumer = T.LogConsumer(log, RunFolder(spark, "log-consumer").path("consumer"), {"cases": "bigint", "deaths": "bigint"}, from_offset)
    consumer.run()
    return consumer.read().select("_offset", "_timestamp", "date", "county", "state", "fips", "cases", "deaths", "read_at")


def topic_progress(spark: SparkSession, data_dir: str,
                   consumed_until: str = DEFAULT_CONSUMED_UNTIL) -> DataFrame:
    """End offset and lag of a consumer that has read up to a time."""
    return T.topic_progress(publish_reports(spark, data_dir, "topic-progress").read(), consumed_until)


TOPIC_PROGRESS_SQL = """
WITH valid AS (
  SELECT * FROM daily_reports
  WHERE fips IS NOT NULL AND trim(fips) <> ''
    AND regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(trim(date), '%Y-%m-%d') IS NOT NULL)
SELECT CAST(0 AS INTEGER) AS _partition, count(*) AS end_offset,
       count(*) FILTER (WHERE loaded_at <= TIMESTAMPTZ '2025-06-30 00:00:00+00') AS consumed_offset,
       count(*) - count(*) FILTER (WHERE loaded_at <= TIMESTAMPTZ '2025-06-30 00:00:00+00') AS lag
FROM valid"""


def topic_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last record of each log partition as key and payload JSON."""
    log = publish_reports(spark, data_dir, "topic-tail").read()
    return T.topic_tail(log, ["date", "fips"], ["date", "county", "state", "fips", "cases", "deaths"])


def file_manifest(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_MANIFEST_AS_OF,
                  min_age: int = 0, order: str = "name") -> DataFrame:
    """Dropped report files old enough to ingest, numbered in pick order."""
    raw = load(spark, data_dir, "daily_reports")
    listing = (raw.groupBy("batch_file")
               .agg(F.max("loaded_at").alias("loaded_at"),
                    F.countDistinct("line_no").alias("lines")))
    return pick_files(listing, as_of, min_age, order)


def pick_files(listing: DataFrame, as_of, min_age: int = 0, order: str = "name") -> DataFrame:
    """Files with arrival time at or before as_of - min_age seconds, with
    pick = position by name, or by arrival time then name."""
    cutoff = F.lit(as_of).cast("timestamp") - F.make_dt_interval(secs=F.lit(min_age))
    if order == "name":
        keys = [F.asc("batch_file")]
    elif order == "time":
        keys = [F.asc("loaded_at"), F.asc("batch_file")]
    else:
        raise ValueError("order must be 'name' or 'time'")
    kept = listing.where(F.col("loaded_at") <= cutoff)
    return (number_rows(kept, keys, "pick")
            .select("batch_file", "loaded_at", F.col("lines").cast("bigint"),
                    F.col("pick").cast("int"))
            .orderBy("pick"))


FILE_MANIFEST_SQL = """
WITH files AS (SELECT batch_file, max(loaded_at) AS loaded_at, count(DISTINCT line_no) AS lines
               FROM daily_reports GROUP BY batch_file)
SELECT batch_file, CAST(loaded_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS loaded_at, lines,
       CAST(row_number() OVER (ORDER BY batch_file) AS INTEGER) AS pick
FROM files WHERE loaded_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00' ORDER BY pick"""
