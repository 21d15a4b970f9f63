"""Report jobs: validation, the national and regional keyed tables, and the
monitoring reports read from them.

Each ``*_SQL`` constant states in DuckDB SQL, over views named after the
input tables, what the job of the same name returns with its default
parameters; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiograph.operators import reports as R
from regiograph.operators.changes import ChangeFeed
from regiograph.operators.tables import KeyedTable
from regiograph.plans.inputs import load, write_table
from regiograph.schemas import ARRIVAL_ORDER, NATIONAL_COLUMNS, REPORT_KEY
from regiograph.session import RunFolder

DEFAULT_FIPS = "06001"
OTHER_FIPS = "09001"
DEFAULT_COUNTY_NAME = "Ulalquin"
DEFAULT_CHANGED_SINCE = "2025-12-01 00:00:00Z"
FIXED_AS_OF = "2026-01-01 00:00:00Z"

# Valid rows and the national table (last arrival per trimmed date and fips).
NATIONAL_CTE = """
valid AS (
  SELECT CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) AS date, fips, county, state,
         CAST(cases AS BIGINT) AS cases, CAST(deaths AS BIGINT) AS deaths,
         batch_file, line_no, loaded_at
  FROM daily_reports
  WHERE fips IS NOT NULL AND trim(fips) <> ''
    AND regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(trim(date), '%Y-%m-%d') IS NOT NULL
),
national AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY date, fips ORDER BY batch_file DESC, line_no DESC) AS rn
    FROM valid) t
  WHERE rn = 1
)"""

# The one-state table: same rule restricted to state 'Calveria'.
REGIONAL_CTE = """
regional AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY date, fips ORDER BY batch_file DESC, line_no DESC) AS rn
    FROM valid WHERE state = 'Calveria') t
  WHERE rn = 1
)"""


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "daily_reports")


def _month_key():
    # Partition the keyed report tables by month of the key's date.
    return {"month": (F.year("date") * 100 + F.month("date")).cast("int")}


def national(spark: SparkSession, data_dir: str, table_path: str | None = None,
             day: str | None = None) -> DataFrame:
    """The national table (with the winning loaded_at).

    With ``table_path`` the keyed table kept by the upsert or stream jobs is
    read instead of rebuilding it from the report rows; a ``day`` then prunes
    the read to that month's partition."""
    if table_path is None:
        return R.national_table(_raw(spark, data_dir))
    stored = KeyedTable(spark, table_path, REPORT_KEY, ARRIVAL_ORDER, _month_key()).stored()
    if day is not None:
        d = F.lit(day).cast("date")
        stored = stored.where(F.col("month") == (F.year(d) * 100 + F.month(d)).cast("int"))
    return stored.drop("month")


# ---------------------------------------------------------------- keyed tables

def national_table_upsert(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the valid report rows into the keyed national table (created on
    first write, merged after) and return it; merging the same input again
    leaves it unchanged.  Without ``table_path`` a fresh table is written."""
    path = table_path or RunFolder(spark, "national-table").path("national")
    table = KeyedTable(spark, path, REPORT_KEY, ARRIVAL_ORDER, _month_key())
    table.upsert(R.typed_reports(_raw(spark, data_dir)))
    return table.read().select(*NATIONAL_COLUMNS)


NATIONAL_TABLE_UPSERT_SQL = "WITH " + NATIONAL_CTE + """
SELECT date, fips, county, state, cases, deaths, batch_file, line_no FROM national"""


def regional_table_upsert(spark: SparkSession, data_dir: str, state: str = R.DEFAULT_STATE) -> DataFrame:
    """Write the keyed one-state table and return it (no state column)."""
    folder = RunFolder(spark, "regional-table")
    table = KeyedTable(spark, folder.path("regional"), REPORT_KEY, ARRIVAL_ORDER, _month_key())
    valid = R.typed_reports(_raw(spark, data_dir)).where(F.col("state") == F.lit(state))
    table.upsert(valid)
    return table.read().select("date", "fips", "county", "cases", "deaths")


REGIONAL_TABLE_UPSERT_SQL = "WITH " + NATIONAL_CTE + "," + REGIONAL_CTE + """
SELECT date, fips, county, cases, deaths FROM regional"""


def report_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that fail validation with the first rule each breaks."""
    return R.report_rejects(_raw(spark, data_dir))


REPORT_REJECTS_SQL = """
SELECT date, county, state, fips, cases, deaths, batch_file, line_no,
       CASE WHEN fips IS NULL OR trim(fips) = '' THEN 'missing_fips' ELSE 'bad_date' END AS reason
FROM daily_reports
WHERE fips IS NULL OR trim(fips) = ''
   OR NOT regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
   OR try_strptime(trim(date), '%Y-%m-%d') IS NULL"""


# ---------------------------------------------------------------- national reports

def state_totals(spark: SparkSession, data_dir: str, day: str = R.DEFAULT_DAY,
                 table_path: str | None = None) -> DataFrame:
    """Cases per state on one day."""
    return R.state_totals(national(spark, data_dir, table_path, day), day)


STATE_TOTALS_SQL = "WITH " + NATIONAL_CTE + """
SELECT state, sum(cases) AS cases FROM national WHERE date = DATE '2025-06-30' GROUP BY state"""


def state_shares(spark: SparkSession, data_dir: str, day: str = R.DEFAULT_DAY,
                 table_path: str | None = None) -> DataFrame:
    """Each state's cases on one day with its truncated percentage of the total."""
    return R.state_shares(national(spark, data_dir, table_path, day), day)


STATE_SHARES_SQL = "WITH " + NATIONAL_CTE + """,
per_state AS (SELECT state, sum(cases) AS cases FROM national WHERE date = DATE '2025-06-30' GROUP BY state),
total AS (SELECT sum(cases) AS t FROM national WHERE date = DATE '2025-06-30')
SELECT state, cases, CASE WHEN t <> 0 THEN (100 * cases) // t END AS percent
FROM per_state, total ORDER BY cases DESC NULLS LAST, state ASC NULLS LAST"""


def state_timeline(spark: SparkSession, data_dir: str, state: str = R.DEFAULT_STATE,
                   n: int = 100, table_path: str | None = None) -> DataFrame:
    """Daily case totals of one state, its first n dates."""
    return R.state_timeline(national(spark, data_dir, table_path), state, n)


STATE_TIMELINE_SQL = "WITH " + NATIONAL_CTE + """
SELECT date, sum(cases) AS cases FROM national WHERE state = 'Calveria'
GROUP BY date ORDER BY date LIMIT 100"""


def state_snapshot(spark: SparkSession, data_dir: str, day: str = R.DEFAULT_DAY,
                   state: str = R.DEFAULT_STATE, table_path: str | None = None) -> DataFrame:
    """Cases and deaths of every county of one state on one day."""
    return R.state_snapshot(national(spark, data_dir, table_path, day), day, state)


STATE_SNAPSHOT_SQL = "WITH " + NATIONAL_CTE + """
SELECT fips, county, cases, deaths FROM national
WHERE date = DATE '2025-06-30' AND state = 'Calveria'"""


def report_preview(spark: SparkSession, data_dir: str, n: int = 10,
                   table_path: str | None = None) -> DataFrame:
    """The first national rows by date descending, then fips."""
    return R.preview(national(spark, data_dir, table_path), n)


REPORT_PREVIEW_SQL = "WITH " + NATIONAL_CTE + """
SELECT date, fips, county, state, cases, deaths FROM national ORDER BY date DESC, fips ASC LIMIT 10"""


def county_series_page(spark: SparkSession, data_dir: str, fips: str = DEFAULT_FIPS,
                       skip: int = 50, n: int = 250, table_path: str | None = None) -> DataFrame:
    """A date-ordered page of one county's reports."""
    return R.series_page(national(spark, data_dir, table_path), fips, skip, n)


COUNTY_SERIES_PAGE_SQL = "WITH " + NATIONAL_CTE + """
SELECT date, cases, deaths FROM national WHERE fips = '06001' ORDER BY date LIMIT 250 OFFSET 50"""


# ---------------------------------------------------------------- regional reports

def regional(spark: SparkSession, data_dir: str, state: str = R.DEFAULT_STATE) -> DataFrame:
    """The one-state keyed table as a lazy DataFrame."""
    return R.regional_table(_raw(spark, data_dir), state)


def county_totals(spark: SparkSession, data_dir: str, day: str = R.DEFAULT_DAY,
                  metric: str = "cases") -> DataFrame:
    """Cases or deaths per county name in the one-state table on one day."""
    return R.county_totals(regional(spark, data_dir), day, metric)


COUNTY_TOTALS_SQL = "WITH " + NATIONAL_CTE + "," + REGIONAL_CTE + """
SELECT county, sum(cases) AS total FROM regional WHERE date = DATE '2025-06-30' GROUP BY county"""


def county_ranking(spark: SparkSession, data_dir: str, day: str = R.DEFAULT_DAY,
                   metric: str = "cases", as_of: dt.datetime | str | None = FIXED_AS_OF) -> DataFrame:
    """Counties ranked by total; ``as_of=None`` stamps the current time."""
    return R.county_ranking(regional(spark, data_dir), day, metric, as_of)


COUNTY_RANKING_SQL = "WITH " + NATIONAL_CTE + "," + REGIONAL_CTE + """,
totals AS (SELECT county, sum(cases) AS total FROM regional WHERE date = DATE '2025-06-30' GROUP BY county)
SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, county ASC NULLS LAST) AS INTEGER) AS rank,
       county, total, TIMESTAMP '2026-01-01 00:00:00' AS as_of
FROM totals ORDER BY rank"""


def county_series(spark: SparkSession, data_dir: str, county: str = DEFAULT_COUNTY_NAME) -> DataFrame:
    """The case series of one county name in the one-state table."""
    return R.county_series(regional(spark, data_dir), county)


COUNTY_SERIES_SQL = "WITH " + NATIONAL_CTE + "," + REGIONAL_CTE + """
SELECT CAST(date AS TIMESTAMP) AS time, fips, cases FROM regional WHERE county = 'Ulalquin'"""


# ---------------------------------------------------------------- with counties

def per_capita_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """National rows with cases and deaths per hundred residents."""
    return R.per_capita_reports(national(spark, data_dir), load(spark, data_dir, "counties"))


PER_CAPITA_REPORTS_SQL = "WITH " + NATIONAL_CTE + """
SELECT n.date, n.fips, c.population,
       CASE WHEN c.population <> 0 THEN 100.0 * n.cases / c.population END AS cases_pct,
       CASE WHEN c.population <> 0 THEN 100.0 * n.deaths / c.population END AS deaths_pct
FROM national n JOIN counties c ON n.fips = c.county_fips"""


def reporting_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last report date of every county."""
    return R.reporting_spans(national(spark, data_dir), load(spark, data_dir, "counties"))


REPORTING_SPANS_SQL = "WITH " + NATIONAL_CTE + """
SELECT c.county_fips AS fips, min(n.date) AS min_date, max(n.date) AS max_date
FROM counties c LEFT JOIN national n ON n.fips = c.county_fips GROUP BY c.county_fips"""


def latest_county_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each county's most recent report with per-capita values."""
    return R.latest_county_status(national(spark, data_dir), load(spark, data_dir, "counties"))


LATEST_COUNTY_STATUS_SQL = "WITH " + NATIONAL_CTE + """,
last AS (SELECT fips, max(date) AS last_date FROM national GROUP BY fips)
SELECT c.county_fips AS fips, c.state_name, c.population, l.last_date, n.cases, n.deaths,
       CASE WHEN c.population <> 0 THEN 100.0 * n.cases / c.population END AS cases_pct,
       CASE WHEN c.population <> 0 THEN 100.0 * n.deaths / c.population END AS deaths_pct
FROM counties c LEFT JOIN last l ON l.fips = c.county_fips
LEFT JOIN national n ON n.fips = l.fips AND n.date = l.last_date"""


def compare_two_counties(spark: SparkSession, data_dir: str, fips_a: str = DEFAULT_FIPS,
                         fips_b: str = OTHER_FIPS, after: str = "2021-01-01", n: int = 90) -> DataFrame:
    """Raw counts of two counties on their shared dates after a date."""
    return R.compare_two(national(spark, data_dir), fips_a, fips_b, after, n)


COMPARE_TWO_COUNTIES_SQL = "WITH " + NATIONAL_CTE + """
SELECT a.date, a.cases AS cases_a, a.deaths AS deaths_a, b.cases AS cases_b, b.deaths AS deaths_b
FROM national a JOIN national b ON a.date = b.date
WHERE a.fips = '06001' AND b.fips = '09001' AND a.date > DATE '2021-01-01'
ORDER BY a.date LIMIT 90"""


def compare_many_counties(spark: SparkSession, data_dir: str,
                          ids: tuple[str, ...] = (DEFAULT_FIPS, OTHER_FIPS, "17001"),
                          start: str = "2021-01-01", n: int = 250) -> DataFrame:
    """Per-capita curves of listed counties on the dates they all share."""
    return R.compare_many(national(spark, data_dir), load(spark, data_dir, "counties"),
                          list(ids), start, n)


COMPARE_MANY_COUNTIES_SQL = "WITH " + NATIONAL_CTE + """,
rows AS (SELECT date, fips, cases FROM national
         WHERE fips IN ('06001', '09001', '17001') AND date >= DATE '2021-01-01'),
dates AS (SELECT date FROM rows GROUP BY date HAVING count(DISTINCT fips) = 3 ORDER BY date LIMIT 250)
SELECT r.date, r.fips, CASE WHEN c.population <> 0 THEN 100.0 * r.cases / c.population END AS cases_pct
FROM rows r JOIN dates d ON r.date = d.date LEFT JOIN counties c ON c.county_fips = r.fips"""


# ---------------------------------------------------------------- record times, changes

def report_record_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """A record time per report row from its date text or the file time."""
    return R.record_times(_raw(spark, data_dir))


REPORT_RECORD_TIMES_SQL = """
WITH p AS (
  SELECT batch_file, line_no, loaded_at, trim(date) AS t FROM daily_reports
), d AS (
  SELECT *, coalesce(
    CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS DATE) END,
    CASE WHEN regexp_full_match(t, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(t, '%Y/%m/%d') AS DATE) END,
    CASE WHEN regexp_full_match(t, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(t, '%m/%d/%Y') AS DATE) END
  ) AS parsed FROM p
)
SELECT batch_file, line_no,
       CASE WHEN parsed IS NOT NULL THEN CAST(parsed AS TIMESTAMP) ELSE CAST(loaded_at AT TIME ZONE 'UTC' AS TIMESTAMP) END AS record_time,
       CASE WHEN parsed IS NOT NULL THEN 'field' ELSE 'file' END AS source
FROM d"""


def changed_reports_since(spark: SparkSession, data_dir: str,
                          last: str = DEFAULT_CHANGED_SINCE) -> DataFrame:
    """National rows whose winning report arrived after the last poll."""
    return R.changed_since(national(spark, data_dir), last)


CHANGED_REPORTS_SINCE_SQL = "WITH " + NATIONAL_CTE + """
SELECT date, fips, cases, deaths, CAST(loaded_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS loaded_at
FROM national WHERE loaded_at > TIMESTAMPTZ '2025-12-01 00:00:00+00'"""


def weekly_case_growth(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Weekly cumulative cases and their growth per county, from the national table."""
    return R.weekly_growth(national(spark, data_dir, table_path))


WEEKLY_CASE_GROWTH_SQL = "WITH " + NATIONAL_CTE + """,
weeks AS (SELECT fips, CAST(date_trunc('week', date) AS DATE) AS week, max(date) AS last_date,
                 arg_max_null(cases, date) AS cases
          FROM national GROUP BY fips, date_trunc('week', date))
SELECT fips, week, last_date, cases, cases - lag(cases) OVER (PARTITION BY fips ORDER BY week) AS growth
FROM weeks"""


def national_change_feed(spark: SparkSession, data_dir: str, feed_path: str | None = None, until: dt.datetime | None = None) -> DataFrame:
    """What changed in the national table from one month's first midnight (UTC) to the next.

    The feed at ``feed_path`` goes on from its cursor up to the poll at ``until``, by
    default the first after the last arrival."""
    reports = R.typed_reports(_raw(spark, data_dir))
    poll_at = F.add_months(F.trunc("loaded_at", "month"), 1).cast("timestamp")
    last = until or reports.agg(F.max(poll_at)).first()[0]
    feed = ChangeFeed(spark, feed_path or RunFolder(spark, "change-feed").path("feed"), REPORT_KEY, ARRIVAL_ORDER)
    feed.publish(reports, "loaded_at", poll_at, last or dt.datetime(1970, 1, 1))
    return feed.read().select("poll_at", "date", "fips", "county", "state", "cases", "deaths", "change")


NATIONAL_CHANGE_FEED_SQL = "WITH " + NATIONAL_CTE + """,
ranked AS (SELECT *, date_trunc('month', loaded_at AT TIME ZONE 'UTC') + INTERVAL 1 MONTH AS poll_at,
                  dense_rank() OVER (PARTITION BY date, fips ORDER BY batch_file, line_no) AS place FROM valid),
winners AS (SELECT DISTINCT ON (date, fips, poll_at) * FROM ranked ORDER BY date, fips, poll_at, place DESC),
compared AS (SELECT *, max(place) OVER (PARTITION BY date, fips ORDER BY poll_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last FROM winners)
SELECT poll_at, date, fips, county, state, cases, deaths, CASE WHEN last IS NULL THEN 'insert' ELSE 'update' END AS change
FROM compared WHERE last IS NULL OR place > last"""


# ---------------------------------------------------------------- revisions, reconciled codes, gaps

def report_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every revision of each daily report with its time span."""
    return write_table(R.report_versions(_raw(spark, data_dir)), RunFolder(spark, "report-versions").path("versions"))


REPORT_VERSIONS_SQL = "WITH " + NATIONAL_CTE + """,
lines AS (SELECT DISTINCT ON (batch_file, line_no) * FROM valid)
SELECT date, fips, CAST(row_number() OVER w AS INTEGER) AS version, county, state, cases, deaths,
       CAST(loaded_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS valid_from,
       CAST(lead(loaded_at) OVER w AT TIME ZONE 'UTC' AS TIMESTAMP) AS valid_to
FROM lines WINDOW w AS (PARTITION BY date, fips ORDER BY batch_file, line_no)"""


def reconciled_county_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One series per county, with reports whose code lost its leading zero.

    Valid reports that belong to no county are written beside the result."""
    folder = RunFolder(spark, "reconciled-reports")
    placed = R.place_reports(_raw(spark, data_dir), load(spark, data_dir, "counties"))
    write_table(placed.where("county_fips IS NULL").drop("county_fips", "county_full"), folder.path("unplaced"))
    return write_table(R.reconciled_reports(placed), folder.path("reconciled"))


RECONCILED_CTE = NATIONAL_CTE + """,
placed AS (
  SELECT v.*, c.county_fips, c.county_full,
         row_number() OVER (PARTITION BY v.batch_file, v.line_no ORDER BY c.county_fips = v.fips DESC) AS choice
  FROM valid v JOIN counties c ON lower(c.state_name) = lower(v.state) AND c.county_fips IN (v.fips, '0' || v.fips)),
reconciled AS (
  SELECT DISTINCT ON (date, county_fips) date, county_fips, county_full, cases, deaths, batch_file, line_no
  FROM placed WHERE choice = 1 ORDER BY date, county_fips, batch_file DESC, line_no DESC)"""

RECONCILED_COUNTY_REPORTS_SQL = "WITH " + RECONCILED_CTE + "\nSELECT * FROM reconciled"


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of days on which a county that had begun to report sent nothing."""
    return R.reporting_gaps(reconciled_county_reports(spark, data_dir))


REPORTING_GAPS_SQL = "WITH " + RECONCILED_CTE + """,
days AS (SELECT f.county_fips, CAST(d.day AS DATE) AS day, e.last
         FROM (SELECT county_fips, min(date) AS first FROM reconciled GROUP BY 1) f,
              (SELECT max(date) AS last FROM reconciled) e,
              LATERAL (SELECT unnest(generate_series(f.first, e.last, INTERVAL 1 DAY)) AS day) d),
missing AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY county_fips ORDER BY day) AS INTEGER) AS run
            FROM days ANTI JOIN reconciled r ON r.county_fips = days.county_fips AND r.date = days.day)
SELECT county_fips, min(day) AS gap_start, max(day) AS gap_end, count(*) AS days, max(day) = any_value(last) AS open
FROM missing GROUP BY county_fips, run"""
