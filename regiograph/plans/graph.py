"""Graph inspection and merge jobs over the county-airport graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiograph.operators import graph as G
from regiograph.operators.tables import KeyedTable
from regiograph.plans.network import LINKS_CTE, PROXIMITY_CTE, ROUTES_CTE, Network
from regiograph.plans.reporting import NATIONAL_CTE, national
from regiograph.schemas import COUNTY_DDL, column_names

DEFAULT_SEARCH_TEXT = "ver"
DEFAULT_NAME_TEXT = "or"
DEFAULT_STATE = "Calveria"

_EDGES_WITH = "WITH " + PROXIMITY_CTE + "," + ROUTES_CTE + "," + LINKS_CTE


def graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices per label (airports plus stub airports), their sum, edges per type."""
    net = Network(spark, data_dir, "graph-counts")
    stubs = G.airport_stubs(net.proximity, net.airports)
    return G.graph_counts(net.counties, net.airports, stubs, net.national, net.edge_tables())


GRAPH_COUNTS_SQL = "WITH " + NATIONAL_CTE + "," + PROXIMITY_CTE + "," + ROUTES_CTE + "," + LINKS_CTE + """,
stubs AS (SELECT DISTINCT iata FROM proximity WHERE iata NOT IN (SELECT iata_code FROM airports WHERE iata_code IS NOT NULL)),
v AS (SELECT 'County' AS element, (SELECT count(*) FROM counties) AS total
      UNION ALL SELECT 'Airport', (SELECT count(*) FROM airports) + (SELECT count(*) FROM stubs)
      UNION ALL SELECT 'DailyReport', (SELECT count(*) FROM national))
SELECT * FROM v
UNION ALL SELECT 'vertices', (SELECT sum(total) FROM v)
UNION ALL SELECT 'A2A', (SELECT count(*) FROM edges)
UNION ALL SELECT 'C2A', (SELECT count(*) FROM proximity)
UNION ALL SELECT 'A2A_PT', (SELECT count(*) FROM averaged)
UNION ALL SELECT 'C2C_PT', (SELECT count(*) FROM links)"""


def graph_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which labels each edge type connects, with edge counts."""
    return G.graph_meta(Network(spark, data_dir, "graph-meta").edge_tables())


GRAPH_META_SQL = _EDGES_WITH + """
SELECT 'A2A' AS rel_type, 'Airport' AS src_label, 'Airport' AS dst_label, (SELECT count(*) FROM edges) AS edges
UNION ALL SELECT 'C2A', 'County', 'Airport', (SELECT count(*) FROM proximity)
UNION ALL SELECT 'A2A_PT', 'Airport', 'Airport', (SELECT count(*) FROM averaged)
UNION ALL SELECT 'C2C_PT', 'County', 'County', (SELECT count(*) FROM links)"""


def graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present and distinct values per label and property."""
    net = Network(spark, data_dir, "graph-profile")
    daily = national(spark, data_dir).select("date", "fips", "county", "state", "cases", "deaths")
    return G.graph_profile({"County": net.counties, "Airport": net.airports, "DailyReport": daily})


def _profile_sql() -> str:
    county_cols = column_names(COUNTY_DDL)
    airport_cols = ["ident", "continent", "lng", "lat", "elevation_ft", "gps_code", "iata_code",
                    "iso_country", "iso_region", "local_code", "municipality", "name", "type"]
    daily_cols = ["date", "fips", "county", "state", "cases", "deaths"]
    parts = []
    for label, table, cols in [("County", "counties", county_cols), ("Airport", "airports", airport_cols),
                               ("DailyReport", "national", daily_cols)]:
        for c in cols:
            parts.append(f"SELECT '{label}' AS label, '{c}' AS property, count({c}) AS present, "
                         f"count(DISTINCT {c}) AS distinct_values FROM {table}")
    return "WITH " + NATIONAL_CTE + "\n" + "\nUNION ALL ".join(parts)


GRAPH_PROFILE_SQL = _profile_sql()


def graph_search(spark: SparkSession, data_dir: str, text: str = DEFAULT_SEARCH_TEXT) -> DataFrame:
    """County and airport vertices with a text property containing the text."""
    net = Network(spark, data_dir, "graph-search")
    return G.graph_search({"County": (net.counties, "county_fips"),
                           "Airport": (net.airports, "ident")}, text)


def _search_sql() -> str:
    county_cols = ["county_fips", "county", "county_ascii", "county_full", "state_id", "state_name"]
    airport_cols = ["ident", "continent", "elevation_ft", "gps_code", "iata_code", "iso_country",
                    "iso_region", "local_code", "municipality", "name", "type"]
    parts = []
    for label, table, key, cols in [("County", "counties", "county_fips", county_cols),
                                    ("Airport", "airports", "ident", airport_cols)]:
        for c in cols:
            parts.append(f"SELECT '{label}' AS label, {key} AS id, '{c}' AS property, {c} AS value "
                         f"FROM {table} WHERE contains(lower({c}), lower('{DEFAULT_SEARCH_TEXT}'))")
    return "\nUNION ALL ".join(parts)


GRAPH_SEARCH_SQL = _search_sql()


def edge_sample(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The first n directed edges by type, source and target."""
    return G.edge_sample(Network(spark, data_dir, "edge-sample").edge_tables(), n)


EDGE_SAMPLE_SQL = _EDGES_WITH + """
SELECT * FROM (
  SELECT 'A2A' AS rel_type, src_ident AS src, dst_ident AS dst FROM edges
  UNION ALL SELECT 'C2A', fips, ident FROM proximity
  UNION ALL SELECT 'A2A_PT', ident_a, ident_b FROM averaged
  UNION ALL SELECT 'C2C_PT', fips_a, fips_b FROM links) t
ORDER BY rel_type, src, dst LIMIT 100"""


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate and NULL vertex keys of counties and airports."""
    net = Network(spark, data_dir, "key-violations")
    return G.key_violations({"County": (net.counties, "county_fips"), "Airport": (net.airports, "ident")})


KEY_VIOLATIONS_SQL = """
SELECT 'County' AS label, county_fips AS key_value, count(*) AS rows FROM counties GROUP BY county_fips
HAVING county_fips IS NULL OR count(*) > 1
UNION ALL
SELECT 'Airport', ident, count(*) FROM airports GROUP BY ident HAVING ident IS NULL OR count(*) > 1"""


def merge_county_properties(spark: SparkSession, counties: DataFrame, batch: DataFrame,
                            table_path: str) -> DataFrame:
    """Merge a partial batch of county properties into a written county table.

    Listed properties take the batch value (NULL included), unlisted ones keep
    their old values, new keys are inserted; the merged table is written and
    read back."""
    table = KeyedTable(spark, table_path, ["county_fips"])
    if not table.exists():
        table.replace(counties)
    table.replace(G.merge_vertices(table.read(), batch, "county_fips"))
    return table.read().select(*column_names(COUNTY_DDL))


def state_county_locations(spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    """All counties of one state (exact name) with their locations, NULLs kept."""
    counties = Network(spark, data_dir, "state-locations").counties
    return (G.find_vertices(counties, state_name=state)
            .select(F.col("county_fips").alias("fips"), "county_full", "lat", "lng"))


STATE_COUNTY_LOCATIONS_SQL = """
SELECT county_fips AS fips, county_full, lat, lng FROM counties WHERE state_name = 'Calveria'"""


def name_suggestions(spark: SparkSession, data_dir: str, text: str = DEFAULT_NAME_TEXT,
                     n: int = 5) -> DataFrame:
    """County names containing the typed text, shortest first."""
    counties = Network(spark, data_dir, "name-suggestions").counties
    return G.suggest(counties, "county", text, n)


NAME_SUGGESTIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY length(value), value) AS INTEGER) AS rank, value FROM (
  SELECT DISTINCT county AS value FROM counties
  WHERE county IS NOT NULL AND contains(lower(county), lower('or'))) t
ORDER BY rank LIMIT 5"""
