"""Structured Streaming jobs over dropped daily report files.

* ``ingest_reports``   - typed read of new files, valid rows appended to the
  report log (offsets in arrival order), invalid rows to the quarantine.
* ``national_stream``  - every micro-batch upserted into the keyed national
  table (last arrival per date and fips).
* ``regional_stream``  - valid rows of one state appended to a regional log,
  keeping the record key and dropping the state column.

Progress lives in the checkpoint folder, so a stopped job resumes with the
next unprocessed file.  Every sink is idempotent per micro-batch (outputs are
written to a folder named by the batch id, and the upsert keeps the latest
arrival), so a batch replayed after a failure changes nothing.  No watermark
is used: a correction replaces its report however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiograph.operators import reports as R
from regiograph.operators.tables import KeyedTable
from regiograph.schemas import ARRIVAL_ORDER, REPORT_FILE_DDL, REPORT_KEY, struct_of
from regiograph.streaming.topics import RecordLog

#: Column with the whole line where a value does not fit its type.
UNREADABLE = "_unreadable"
#: Column with the name of the dropped file.
SOURCE_FILE = "_source_file"

# CSV dialect of dropped report files: white space and microseconds are kept.
REPORT_CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "mode": "PERMISSIVE",
    "enforceSchema": "false",  # a file with other columns, or in another order, stops the job
    "columnNameOfCorruptRecord": UNREADABLE,
}

LOG_PAYLOAD = ["date", "fips", "county", "state", "cases", "deaths", "batch_file", "line_no"]


def report_file_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None,
                       glob: str | None = None, name_pattern: str | None = None) -> DataFrame:
    """A stream of report file rows with the declared schema.

    ``glob`` filters file names; ``name_pattern`` keeps only files whose whole
    name matches the regular expression.  Processed files are remembered in
    the checkpoint and left where they are: moving or deleting the drops is
    the owner's decision, not this job's."""
    reader = spark.readStream.schema(struct_of(f"{REPORT_FILE_DDL}, {UNREADABLE} STRING")).options(**REPORT_CSV_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    stream = reader.csv(source_dir).withColumn(SOURCE_FILE, F.col("_metadata.file_name"))
    return stream.where(F.col(SOURCE_FILE).rlike("^(?:" + name_pattern + ")$")) if name_pattern else stream


def write_report_files(df: DataFrame, path: str, files: int | None = None, compression: str = "none") -> None:
    """Write report rows as headered CSV files in the dialect the stream reads, which
    also reads compressed ones."""
    out = df.repartition(files, "batch_file") if files else df
    out.write.mode("append").options(**REPORT_CSV_OPTIONS, compression=compression).csv(path)


def _readable(batch: DataFrame, quarantine_path: str, batch_id: int) -> DataFrame:
    """The rows that fit their types.  Into the quarantine go the others, as whole
    lines with their file under ``lines``, and those that break a rule, under ``rows``."""
    (batch.where(F.col(UNREADABLE).isNotNull())
     .select(F.col(SOURCE_FILE).alias("file"), F.col(UNREADABLE).alias("line"), F.lit("a value does not fit its type").alias("reason"))
     .write.mode("overwrite").parquet(f"{quarantine_path}/lines/_batch={batch_id}"))
    good = batch.where(F.col(UNREADABLE).isNull()).drop(UNREADABLE, SOURCE_FILE)
    R.report_rejects(good).write.mode("overwrite").parquet(f"{quarantine_path}/rows/_batch={batch_id}")
    return good


def _run(query_builder, checkpoint: str, fn) -> None:
    q = (query_builder.writeStream
         .option("checkpointLocation", checkpoint)
         .foreachBatch(fn)
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()


def ingest_reports(spark: SparkSession, source_dir: str, log_path: str, quarantine_path: str,
                   checkpoint: str, max_files_per_trigger: int | None = None, **files) -> RecordLog:
    """Process every file not yet seen: valid rows to the report log (raw
    payload, offsets in arrival order, _timestamp = loaded_at), invalid rows
    to the quarantine with their reason.  Returns the log.  ``files`` may hold the
    ``glob`` and ``name_pattern`` of ``report_file_stream``, as in the jobs below."""
    log = RecordLog(spark, log_path, REPORT_KEY)

    def each(batch: DataFrame, batch_id: int) -> None:
        # Two sinks read the micro-batch: parse the files once.
        batch.persist()
        try:
            valid = _readable(batch, quarantine_path, batch_id).where(R.reject_reason().isNull())
            log.publish(valid.select(*LOG_PAYLOAD, "loaded_at"), ARRIVAL_ORDER, F.col("loaded_at"), batch_id)
        finally:
            batch.unpersist()

    _run(report_file_stream(spark, source_dir, max_files_per_trigger, **files), checkpoint, each)
    return log


def national_stream(spark: SparkSession, source_dir: str, table_path: str, quarantine_path: str,
                    checkpoint: str, max_files_per_trigger: int | None = None, **files) -> KeyedTable:
    """Upsert every micro-batch of valid rows into the keyed national table."""
    table = KeyedTable(spark, table_path, REPORT_KEY, ARRIVAL_ORDER,
                       {"month": (F.year("date") * 100 + F.month("date")).cast("int")})

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            table.upsert(R.typed_reports(_readable(batch, quarantine_path, batch_id)))
        finally:
            batch.unpersist()

    _run(report_file_stream(spark, source_dir, max_files_per_trigger, **files), checkpoint, each)
    return table


def regional_stream(spark: SparkSession, source_dir: str, log_path: str, quarantine_path: str, checkpoint: str,
                    state: str = R.DEFAULT_STATE, max_files_per_trigger: int | None = None, **files) -> RecordLog:
    """Append the valid rows of one state (exact match) to a regional log:
    date as text, counts widened to BIGINT, no state column."""
    log = RecordLog(spark, log_path, REPORT_KEY)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            rows = (_readable(batch, quarantine_path, batch_id).where(R.reject_reason().isNull() & (F.col("state") == F.lit(state)))
                    .select("date", "fips", "county",
                            F.col("cases").cast("bigint").alias("cases"),
                            F.col("deaths").cast("bigint").alias("deaths"),
                            "batch_file", "line_no", "loaded_at"))
            log.publish(rows, ARRIVAL_ORDER, F.col("loaded_at"), batch_id)
        finally:
            batch.unpersist()

    _run(report_file_stream(spark, source_dir, max_files_per_trigger, **files), checkpoint, each)
    return log
