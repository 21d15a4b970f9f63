"""Validation, keyed report tables and the monitoring reports built on them.

Report rows arrive in files; a row is valid when its fips is present and not
blank and its trimmed date is a real calendar date written YYYY-MM-DD.  The
arrival order is (batch_file, line_no); rows equal in both are replays of the
same line.  The national table keeps, per (date, fips), the last valid arrival,
taken whole with its NULLs: a correction replaces the row however late it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiograph.functions.dates import iso_date_or_null, query_time
from regiograph.functions.values import per_capita
from regiograph.operators.fields import date_range
from regiograph.operators.ordering import number_rows
from regiograph.schemas import ARRIVAL_ORDER, REPORT_KEY

DEFAULT_DAY = "2025-06-30"
DEFAULT_STATE = "Calveria"


# ---------------------------------------------------------------- validation

def _missing_fips(fips_col: str = "fips") -> Column:
    fips = F.col(fips_col)
    return fips.isNull() | (F.trim(fips) == "")


def reject_reason(date_col: str = "date", fips_col: str = "fips") -> Column:
    """The first rule a report row breaks, or NULL for a valid row."""
    return (F.when(_missing_fips(fips_col), F.lit("missing_fips"))
            .when(iso_date_or_null(date_col).isNull(), F.lit("bad_date")))


def typed_reports(raw: DataFrame) -> DataFrame:
    """Valid rows, typed: DATE from the trimmed text, counts widened to BIGINT.

    The date is parsed once and the validity test reuses it.  Extra columns
    (``loaded_at``) pass through."""
    extra = [c for c in raw.columns if c not in
             {"date", "fips", "county", "state", "cases", "deaths", "batch_file", "line_no"}]
    parsed = raw.select(iso_date_or_null("date").alias("_date"), *raw.columns)
    return (parsed.where(F.col("_date").isNotNull() & ~_missing_fips())
            .select(F.col("_date").alias("date"), "fips", "county", "state",
                    F.col("cases").cast("bigint").alias("cases"),
                    F.col("deaths").cast("bigint").alias("deaths"),
                    "batch_file", "line_no", *extra))


def report_rejects(raw: DataFrame) -> DataFrame:
    """Invalid rows, copied as given, with the first rule each breaks."""
    cols = ["date", "county", "state", "fips", "cases", "deaths", "batch_file", "line_no"]
    return (raw.withColumn("reason", reject_reason())
            .where(F.col("reason").isNotNull())
            .select(*cols, "reason"))


# ---------------------------------------------------------------- keyed tables

def distinct_lines(rows: DataFrame) -> DataFrame:
    """One row per (batch_file, line_no); copies of a line are identical.

    Dealt by line first, for the reason given in ``latest_per_key``."""
    return rows.repartition(*ARRIVAL_ORDER).dropDuplicates(ARRIVAL_ORDER)


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], deal: list[str] | None = None) -> DataFrame:
    """Per key, the whole row that comes last in ``order`` (NULLs included).

    Rows are dealt by key before they are aggregated.  Whole rows are aggregated by
    sorting, which would otherwise happen in the tasks that read the input too, for all
    rows of a file part at a time, and keys seldom repeat there.  ``deal`` names some of
    the keys if a later step needs rows together that agree in these."""
    values = [c for c in df.columns if c not in keys]
    picked = (df.repartition(*(deal or keys)).groupBy(*keys)
              .agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_row")))
    return picked.select(*keys, *[F.col("_row." + c).alias(c) for c in values])


def national_table(raw: DataFrame) -> DataFrame:
    """Last-arrived valid report per (date, fips); keeps ``loaded_at`` if present."""
    return latest_per_key(typed_reports(raw), REPORT_KEY, ARRIVAL_ORDER)


def national_cases(raw: DataFrame) -> DataFrame:
    """(date, fips, cases) of the national table, without moving its other columns."""
    reports = typed_reports(raw).select(*REPORT_KEY, "cases", *ARRIVAL_ORDER)
    return latest_per_key(reports, REPORT_KEY, ARRIVAL_ORDER).select(*REPORT_KEY, "cases")


def regional_table(raw: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    """Last-arrived valid report of one state (exact match) per (date, fips)."""
    valid = typed_reports(raw).where(F.col("state") == F.lit(state))
    return (latest_per_key(valid, REPORT_KEY, ARRIVAL_ORDER)
            .select("date", "fips", "county", "cases", "deaths"))


# ---------------------------------------------------------------- national reports

def _day(day) -> Column:
    return F.lit(day).cast("date")


def state_totals(national: DataFrame, day: str = DEFAULT_DAY) -> DataFrame:
    """Cases per state value (exact text) on one day; NULL when all are NULL."""
    return (national.where(F.col("date") == _day(day))
            .groupBy("state").agg(F.sum("cases").alias("cases")))


def state_shares(national: DataFrame, day: str = DEFAULT_DAY) -> DataFrame:
    """State cases with the truncated whole percentage of the day's total.

    The total is an uncorrelated scalar subquery (one value), so no join."""
    on_day = national.where(F.col("date") == _day(day))
    total = on_day.select(F.sum("cases")).scalar()
    per_state = on_day.groupBy("state").agg(F.sum("cases").alias("cases"))
    return (per_state
            .withColumn("_total", total)
            .withColumn("percent",
                        F.when(F.col("_total") != 0,
                               F.expr("(100 * cases) div _total")))
            .select("state", "cases", F.col("percent").cast("bigint").alias("percent"))
            .orderBy(F.desc_nulls_last("cases"), F.asc_nulls_last("state")))


def state_timeline(national: DataFrame, state: str = DEFAULT_STATE, n: int = 100) -> DataFrame:
    """Case totals per date of one state, its n earliest dates ascending."""
    return (national.where(F.col("state") == F.lit(state))
            .groupBy("date").agg(F.sum("cases").alias("cases"))
            .orderBy("date").limit(n))


def state_snapshot(national: DataFrame, day: str = DEFAULT_DAY,
                   state: str = DEFAULT_STATE) -> DataFrame:
    """Every county row of one state on one day."""
    return (national.where((F.col("date") == _day(day)) & (F.col("state") == F.lit(state)))
            .select("fips", "county", "cases", "deaths"))


def preview(national: DataFrame, n: int = 10) -> DataFrame:
    """The first n rows by date descending, then fips ascending."""
    return (national.select("date", "fips", "county", "state", "cases", "deaths")
            .orderBy(F.desc("date"), F.asc("fips")).limit(n))


def series_page(national: DataFrame, fips: str, skip: int = 50, n: int = 250) -> DataFrame:
    """A date-ordered page of one county's rows: skip rows, then n rows."""
    return (national.where(F.col("fips") == F.lit(fips))
            .select("date", "cases", "deaths")
            .orderBy("date").offset(skip).limit(n))


# ---------------------------------------------------------------- regional reports

def county_totals(regional: DataFrame, day: str = DEFAULT_DAY, metric: str = "cases") -> DataFrame:
    """Metric total per county name (exact; namesakes combine) on one day."""
    if metric not in ("cases", "deaths"):
        raise ValueError("metric must be 'cases' or 'deaths'")
    return (regional.where(F.col("date") == _day(day))
            .groupBy("county").agg(F.sum(metric).alias("total")))


def county_ranking(regional: DataFrame, day: str = DEFAULT_DAY, metric: str = "cases",
                   as_of: dt.datetime | str | None = None) -> DataFrame:
    """County totals ranked by total descending (NULL last), then name; stamped
    with the query time."""
    totals = county_totals(regional, day, metric)
    ranked = number_rows(totals, [F.desc_nulls_last("total"), F.asc_nulls_last("county")], "rank")
    return (ranked.select(F.col("rank").cast("int").alias("rank"), "county", "total",
                          query_time(as_of).alias("as_of"))
            .orderBy("rank"))


def county_series(regional: DataFrame, county: str) -> DataFrame:
    """(time, fips, cases) of every regional row whose county name equals the text;
    time is the date at midnight UTC, whatever the session time zone."""
    return (regional.where(F.col("county") == F.lit(county))
            .select(F.timestamp_seconds(F.unix_date("date").cast("long") * 86400).alias("time"),
                    "fips", "cases"))


# ---------------------------------------------------------------- county joins

def per_capita_reports(national: DataFrame, counties: DataFrame) -> DataFrame:
    """National rows joined to their county with counts per hundred residents."""
    c = counties.select(F.col("county_fips").alias("fips"), "population")
    return (national.join(c, "fips", "inner")
            .select("date", "fips", "population",
                    per_capita("cases", "population").alias("cases_pct"),
                    per_capita("deaths", "population").alias("deaths_pct")))


def reporting_spans(national: DataFrame, counties: DataFrame) -> DataFrame:
    """First and last report date per county; NULL for counties without reports."""
    spans = national.groupBy("fips").agg(F.min("date").alias("min_date"),
                                         F.max("date").alias("max_date"))
    return (counties.select(F.col("county_fips").alias("fips"))
            .join(spans, "fips", "left")
            .select("fips", "min_date", "max_date"))


def latest_county_status(national: DataFrame, counties: DataFrame) -> DataFrame:
    """Each county's most recent national row with per-capita counts."""
    latest = (national.groupBy("fips")
              .agg(F.max_by(F.struct("date", "cases", "deaths"), F.col("date")).alias("_r"))
              .select("fips", F.col("_r.date").alias("last_date"),
                      F.col("_r.cases").alias("cases"), F.col("_r.deaths").alias("deaths")))
    return (counties.select(F.col("county_fips").alias("fips"), "state_name", "population")
            .join(latest, "fips", "left")
            .select("fips", "state_name", "population", "last_date", "cases", "deaths",
                    per_capita("cases", "population").alias("cases_pct"),
                    per_capita("deaths", "population").alias("deaths_pct")))


def compare_two(national: DataFrame, fips_a: str, fips_b: str, after: str = "2021-01-01",
                n: int = 90) -> DataFrame:
    """Raw counts of two counties on their shared dates strictly after a date."""
    def side(f, s):
        return (date_range(national.where(F.col("fips") == F.lit(f)), "date", after, inclusive="neither")
                .select("date", F.col("cases").alias("cases_" + s),
                        F.col("deaths").alias("deaths_" + s)))
    return (side(fips_a, "a").join(side(fips_b, "b"), "date", "inner")
            .select("date", "cases_a", "deaths_a", "cases_b", "deaths_b")
            .orderBy("date").limit(n))


def compare_many(national: DataFrame, counties: DataFrame, ids: list[str],
                 start: str = "2021-01-01", n: int = 250) -> DataFrame:
    """Per-capita curves of the listed counties on the n earliest dates (from
    start) on which every listed county has a row; long format (date, fips)."""
    wanted = sorted(set(ids))
    rows = (national.where(F.col("fips").isin(wanted) & (F.col("date") >= _day(start)))
            .select("date", "fips", "cases"))
    shared = (rows.groupBy("date").agg(F.countDistinct("fips").alias("_k"))
              .where(F.col("_k") == len(wanted))
              .select("date").orderBy("date").limit(n))
    pops = counties.select(F.col("county_fips").alias("fips"), "population")
    return (rows.join(shared, "date", "left_semi")
            .join(pops, "fips", "left")
            .select("date", "fips", per_capita("cases", "population").alias("cases_pct")))


# ---------------------------------------------------------------- record time, changes

RECORD_DATE_FORMATS = [
    # (pattern the trimmed text must match, Spark date pattern), tried in order.
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$", "yyyy/MM/dd"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "MM/dd/yyyy"),
]


def record_times(raw: DataFrame, formats=RECORD_DATE_FORMATS,
                 fallback: str = "loaded_at") -> DataFrame:
    """Record time from the date text, trying formats in order; else the file time."""
    t = F.trim(F.col("date"))
    parsed = F.coalesce(*[F.when(t.rlike(rx), F.try_to_date(t, fmt)) for rx, fmt in formats])
    at_midnight = F.timestamp_seconds(F.unix_date(parsed).cast("long") * 86400)
    return raw.select(
        "batch_file", "line_no",
        F.when(parsed.isNotNull(), at_midnight).otherwise(F.col(fallback)).alias("record_time"),
        F.when(parsed.isNotNull(), F.lit("field")).otherwise(F.lit("file")).alias("source"))


def changed_since(national_with_arrival: DataFrame, last) -> DataFrame:
    """National rows whose winning arrival came strictly after ``last``."""
    return (national_with_arrival.where(F.col("loaded_at") > F.lit(last).cast("timestamp"))
            .select("date", "fips", "cases", "deaths", "loaded_at"))


def weekly_growth(national: DataFrame) -> DataFrame:
    """Per county and ISO week (starting Monday): the last reported cumulative
    cases of the week and the increase over the last report of the county's
    previous reported week (NULL for its first week or when a count is NULL).

    The window runs per county over its weeks, a group bounded by the span of
    the calendar, not by the data volume."""
    weeks = (national.select("fips", "date", "cases")
             .withColumn("week", F.date_trunc("week", F.col("date")).cast("date"))
             .groupBy("fips", "week")
             .agg(F.max_by("cases", "date").alias("cases"), F.max("date").alias("last_date")))
    prev = F.lag("cases").over(Window.partitionBy("fips").orderBy("week"))
    return weeks.select("fips", "week", "last_date", "cases", (F.col("cases") - prev).alias("growth"))


# ---------------------------------------------------------------- revisions, reconciled codes, gaps

def report_versions(raw: DataFrame) -> DataFrame:
    """Every valid report as a numbered version of its (date, fips), with the time
    span in which it was the current one.  Replayed lines count once."""
    lines = distinct_lines(typed_reports(raw))
    arrivals = Window.partitionBy(*REPORT_KEY).orderBy(*ARRIVAL_ORDER)
    return lines.select(
        "date", "fips", F.row_number().over(arrivals).alias("version"), "county", "state", "cases", "deaths",
        F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(arrivals).alias("valid_to"))


def place_reports(raw: DataFrame, counties: DataFrame) -> DataFrame:
    """Valid reports with the county they belong to (NULL columns where there is none).

    A county's reports carry its code, or the code without its leading zero.  The
    state must agree, ignoring case.  If two counties of a state fit, the one with
    the code as written wins."""
    own = counties.select("county_fips", "county_full", F.lower("state_name").alias("_state"))
    short = own.where(F.col("county_fips").startswith("0")).withColumn("fips", F.expr("substring(county_fips, 2)"))
    spellings = own.withColumn("fips", F.col("county_fips")).unionByName(short)
    best = latest_per_key(spellings.withColumn("_exact", F.col("fips") == F.col("county_fips")), ["fips", "_state"], ["_exact"])
    return (typed_reports(raw).withColumn("_state", F.lower("state"))
            .join(best.drop("_exact"), ["fips", "_state"], "left").drop("_state"))


def reconciled_reports(placed: DataFrame) -> DataFrame:
    """The last-arrived report per date and county over both spellings of its code."""
    rows = placed.where(F.col("county_fips").isNotNull()).select(
        "date", "county_fips", "county_full", "cases", "deaths", *ARRIVAL_ORDER)
    return latest_per_key(rows, ["date", "county_fips"], ARRIVAL_ORDER)


def reporting_gaps(reconciled: DataFrame) -> DataFrame:
    """Runs of days without a report after a county's first one, up to the last
    date that any county reported."""
    end = reconciled.select(F.max("date")).scalar()
    following = F.lead("date").over(Window.partitionBy("county_fips").orderBy("date"))
    runs = reconciled.select("county_fips", "date", following.alias("_next")).withColumn("_end", end)
    return (runs.select("county_fips", F.date_add("date", 1).alias("gap_start"),
                        F.coalesce(F.date_sub("_next", 1), "_end").alias("gap_end"), F.col("_next").isNull().alias("open"))
            .where("gap_start <= gap_end")
            .select("county_fips", "gap_start", "gap_end", (F.datediff("gap_end", "gap_start") + 1).alias("days"), "open"))
