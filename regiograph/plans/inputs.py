"""Loading the input tables and materializing derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regiograph.schemas import AIRPORT_DDL, COUNTY_DDL, REPORT_FILE_DDL, ROUTE_DDL, struct_of

TABLE_SCHEMAS = {
    "counties": COUNTY_DDL,
    "airports": AIRPORT_DDL,
    "air_routes": ROUTE_DDL,
    "daily_reports": REPORT_FILE_DDL,
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table read with its declared schema (codes stay text, counts
    32-bit, coordinates FLOAT); columns bind by name.  Column pruning still
    narrows the read to what a job uses."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if name in TABLE_SCHEMAS:
        return spark.read.schema(struct_of(TABLE_SCHEMAS[name])).parquet(path)
    return spark.read.parquet(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a derived table as Parquet and return a DataFrame reading it back.

    Reading back cuts the lineage, so later stages start from stored files."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
