"""Declared schemas of the input files and of the tables the jobs write.

Codes such as FIPS and IATA stay text: type inference would turn ``06037``
into ``6037``.  Counts are 32-bit in the files and widen to BIGINT in tables.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Daily county report file, columns in file order, plus file name and line.
REPORT_FILE_DDL = (
    "date STRING, county STRING, state STRING, fips STRING, cases INT, deaths INT, "
    "batch_file STRING, line_no INT, loaded_at TIMESTAMP")

# Daily county report file as dropped: the six data columns only.
REPORT_CSV_DDL = "date STRING, county STRING, state STRING, fips STRING, cases INT, deaths INT"

COUNTY_DDL = (
    "county_fips STRING, county STRING, county_ascii STRING, county_full STRING, "
    "state_id STRING, state_name STRING, lat FLOAT, lng FLOAT, population INT")

AIRPORT_DDL = (
    "ident STRING, continent STRING, lng FLOAT, lat FLOAT, elevation_ft STRING, "
    "gps_code STRING, iata_code STRING, iso_country STRING, iso_region STRING, "
    "local_code STRING, municipality STRING, name STRING, type STRING")

ROUTE_DDL = (
    "year INT, quarter INT, city1 STRING, city2 STRING, airportid_1 STRING, "
    "airportid_2 STRING, airport_1 STRING, airport_2 STRING, nsmiles FLOAT, "
    "passengers FLOAT, fare FLOAT, batch_file STRING, line_no INT")

# Keyed national report table: last arrival per (date, fips).
NATIONAL_COLUMNS = ["date", "fips", "county", "state", "cases", "deaths", "batch_file", "line_no"]

# Record key and arrival order of a report.
REPORT_KEY = ["date", "fips"]
ARRIVAL_ORDER = ["batch_file", "line_no"]


def column_names(ddl: str) -> list[str]:
    """Column names of a flat DDL column list, in order (no session needed)."""
    return [part.strip().split()[0] for part in ddl.split(",")]


def struct_of(ddl: str) -> T.StructType:
    """Parse a DDL column list into a StructType."""
    return T._parse_datatype_string(ddl)
