"""Network jobs: county-airport proximity, route edges and averages, county
links, curve distances, scores, peers and paths.

``Network`` writes each derived table once per run under the shared folder
and reads it back, so later stages start from stored files rather than
re-running the whole lineage (and a lost executor never forces a recompute of
earlier stages).  Each ``*_SQL`` constant is the DuckDB statement of what the
job of the same name returns with its default parameters.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiograph.operators import communities as C
from regiograph.operators import graph as G
from regiograph.operators import links as L
from regiograph.operators import peers as P
from regiograph.operators import proximity as X
from regiograph.operators import reports as R
from regiograph.operators import routes as RT
from regiograph.operators.tables import KeyedTable
from regiograph.plans.inputs import load, write_table
from regiograph.plans.reporting import DEFAULT_FIPS, NATIONAL_CTE, OTHER_FIPS
from regiograph.session import RunFolder, Stager
from regiograph.sources.files import write_csv


class Network:
    """The derived tables of one run over a data folder, written on first use."""

    def __init__(self, spark: SparkSession, data_dir: str, job: str = "network"):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = RunFolder(spark, job)

    # inputs
    @cached_property
    def counties(self) -> DataFrame:
        return load(self.spark, self.data_dir, "counties")

    @cached_property
    def airports(self) -> DataFrame:
        return load(self.spark, self.data_dir, "airports")

    @cached_property
    def routes(self) -> DataFrame:
        return load(self.spark, self.data_dir, "air_routes")

    @cached_property
    def national(self) -> DataFrame:
        # Cases by date and county.  Written once: curves, spans and counts read it.
        return write_table(R.national_cases(load(self.spark, self.data_dir, "daily_reports")),
                           self.folder.path("national"))

    # written tables
    @cached_property
    def proximity(self) -> DataFrame:
        return write_table(X.radius_join(self.counties, self.airports), self.folder.path("proximity"))

    @cached_property
    def route_edges(self) -> DataFrame:
        return write_table(RT.route_edges(self.routes, self.airports), self.folder.path("route_edges"))

    @cached_property
    def averaged(self) -> DataFrame:
        return write_table(RT.route_averages(self.route_edges), self.folder.path("averaged_routes"))

    @cached_property
    def links(self) -> DataFrame:
        return write_table(L.county_links(self.proximity, self.averaged), self.folder.path("county_links"))

    @cached_property
    def spans(self) -> DataFrame:
        return write_table(R.reporting_spans(self.national, self.counties), self.folder.path("spans"))

    @cached_property
    def distances(self) -> DataFrame:
        return write_table(L.curve_distances(self.links, self.national, self.counties),
                           self.folder.path("curve_distances"))

    @cached_property
    def scored(self) -> DataFrame:
        self.spans  # the span table is part of the post-processing output
        return write_table(L.score_links(self.links, self.distances), self.folder.path("scored_links"))

    def links_of(self, fips: str) -> DataFrame:
        return self.links.where((F.col("fips_a") == F.lit(fips)) | (F.col("fips_b") == F.lit(fips)))

    def national_of(self, fips: str) -> DataFrame:
        """The part of the national table on one county and its peers.

        Reports of other counties are left out before the last one of each day is
        picked, so the size of the table hardly counts."""
        ends = self.links_of(fips).select(F.explode(F.array("fips_a", "fips_b")).alias("fips")).distinct()
        reports = load(self.spark, self.data_dir, "daily_reports").join(F.broadcast(ends), "fips", "left_semi")
        return Stager(self.spark, "linked-reports")(R.national_cases(reports), "national")

    def scored_of(self, fips: str, national: DataFrame | None = None) -> DataFrame:
        """The scored links of one county; no other curves are compared."""
        own = self.links_of(fips)
        national = self.national_of(fips) if national is None else national
        return L.score_links(own, L.curve_distances(own, national, self.counties))

    @cached_property
    def communities(self) -> DataFrame:
        edges = self.links.select(F.col("fips_a").alias("src"), F.col("fips_b").alias("dst"))
        assignment = C.louvain(self.counties.select(F.col("county_fips").alias("fips")), edges)
        return write_table(assignment, self.folder.path("communities"))

    def busiest_county(self) -> str | None:
        """The county with the most links (ties: smallest fips); the default
        origin of the single-county jobs.  Only this one value is collected."""
        ends = (self.links.select(F.col("fips_a").alias("fips"))
                .unionByName(self.links.select(F.col("fips_b").alias("fips"))))
        row = (ends.groupBy("fips").agg(F.count(F.lit(1)).alias("n"))
               .orderBy(F.desc("n"), F.asc("fips")).select("fips").first())
        return row["fips"] if row else None

    def origin(self, fips: str | None) -> str:
        return fips if fips is not None else (self.busiest_county() or DEFAULT_FIPS)

    def proximity_edges(self) -> DataFrame:
        return X.proximity_edges(self.proximity)

    def edge_tables(self) -> dict[str, DataFrame]:
        return {"A2A": self.route_edges, "C2A": self.proximity_edges(),
                "A2A_PT": self.averaged, "C2C_PT": self.links}


# ---------------------------------------------------------------- shared SQL pieces

PROXIMITY_CTE = """
pc AS (SELECT county_fips AS fips, CAST(lat AS DOUBLE) AS clat, CAST(lng AS DOUBLE) AS clng
       FROM counties WHERE lat IS NOT NULL AND lng IS NOT NULL),
pa AS (SELECT ident, iata_code AS iata, CAST(lat AS DOUBLE) AS alat, CAST(lng AS DOUBLE) AS alng
       FROM airports WHERE iso_country = 'US' AND iata_code IS NOT NULL AND trim(iata_code) <> ''
         AND lat IS NOT NULL AND lng IS NOT NULL),
ph AS (SELECT fips, ident, iata,
         pow(sin((radians(alat) - radians(clat)) / 2), 2)
         + cos(radians(clat)) * cos(radians(alat)) * pow(sin((radians(alng) - radians(clng)) / 2), 2) AS h
       FROM pc, pa),
matrix AS (SELECT fips, ident, iata, 12742000.0 * atan2(sqrt(least(h, 1.0)), sqrt(1 - least(h, 1.0))) AS distance FROM ph),
proximity AS (SELECT * FROM matrix WHERE distance < 64000)"""

ROUTES_CTE = """
rec AS (SELECT DISTINCT ON (batch_file, line_no) * FROM air_routes),
codes AS (SELECT ident, iata_code FROM airports WHERE iata_code IS NOT NULL AND trim(iata_code) <> ''),
edges AS (SELECT s.ident AS src_ident, d.ident AS dst_ident, r.year, r.quarter, r.nsmiles, r.passengers,
                 r.fare, r.batch_file, r.line_no
          FROM rec r JOIN codes s ON r.airport_1 = s.iata_code JOIN codes d ON r.airport_2 = d.iata_code),
averaged AS (SELECT least(src_ident, dst_ident) AS ident_a, greatest(src_ident, dst_ident) AS ident_b,
                    count(*) AS routes,
                    coalesce(sum(CAST(passengers AS DOUBLE)), 0) / count(*) AS passengers,
                    coalesce(sum(CAST(nsmiles AS DOUBLE)), 0) / count(*) AS nsmiles,
                    coalesce(sum(CAST(fare AS DOUBLE)), 0) / count(*) AS fare
             FROM edges WHERE src_ident <> dst_ident GROUP BY 1, 2)"""

LINKS_CTE = """
directed AS (SELECT ident_a AS src, ident_b AS dst, passengers FROM averaged
             UNION ALL SELECT ident_b, ident_a, passengers FROM averaged),
links AS (SELECT p1.fips AS fips_a, p2.fips AS fips_b, sum(d.passengers) AS passengers, count(*) AS paths
          FROM proximity p1 JOIN directed d ON d.src = p1.ident JOIN proximity p2 ON p2.ident = d.dst
          WHERE p1.fips < p2.fips GROUP BY 1, 2)"""

SCORES_CTE = """
pct AS (SELECT n.fips, n.date, n.cases, c.population,
               CASE WHEN c.population <> 0 THEN 100.0 * n.cases / c.population END AS p
        FROM national n LEFT JOIN counties c ON c.county_fips = n.fips),
dist AS (SELECT l.fips_a, l.fips_b,
                count(*) FILTER (WHERE a.cases IS NOT NULL AND b.cases IS NOT NULL) AS dates,
                CASE WHEN count(*) FILTER (WHERE a.cases IS NOT NULL AND b.cases IS NOT NULL) > 0
                      AND bool_and(coalesce(a.population, 0) <> 0 AND coalesce(b.population, 0) <> 0)
                     THEN sqrt(avg((a.p - b.p) * (a.p - b.p)) FILTER (WHERE a.cases IS NOT NULL AND b.cases IS NOT NULL)) END AS sos
         FROM links l JOIN pct a ON a.fips = l.fips_a JOIN pct b ON b.fips = l.fips_b AND b.date = a.date
         GROUP BY 1, 2),
scored AS (SELECT l.fips_a, l.fips_b, l.passengers, CASE WHEN d.sos <= 0.2 THEN d.sos END AS sos
           FROM links l LEFT JOIN dist d ON d.fips_a = l.fips_a AND d.fips_b = l.fips_b),
nb AS (SELECT fips_a AS fips, fips_b AS peer, passengers, sos FROM scored
       UNION ALL SELECT fips_b, fips_a, passengers, sos FROM scored)"""

# The default origin: the county with the most links, ties to the smallest fips.
BUSIEST_CTE = """
busiest AS (SELECT fips FROM (
  SELECT fips, count(*) AS n FROM (SELECT fips_a AS fips FROM links UNION ALL SELECT fips_b FROM links) e
  GROUP BY fips) t ORDER BY n DESC, fips LIMIT 1)"""


# ---------------------------------------------------------------- proximity

def distance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every placed county with every placed coded domestic airport."""
    net = Network(spark, data_dir, "distance-matrix")
    return X.distance_matrix(net.counties, net.airports)


DISTANCE_MATRIX_SQL = "WITH " + PROXIMITY_CTE + "\nSELECT fips, ident, iata, distance FROM matrix"


def county_airport_proximity(spark: SparkSession, data_dir: str, csv_dir: str | None = None) -> DataFrame:
    """Pairs closer than 64 km, also exported as a headered CSV (fips, iata,
    distance) for re-ingestion."""
    net = Network(spark, data_dir, "proximity")
    pairs = net.proximity
    write_csv(pairs.select("fips", "iata", "distance"), csv_dir or net.folder.path("ctytoarp_csv"))
    return pairs


COUNTY_AIRPORT_PROXIMITY_SQL = "WITH " + PROXIMITY_CTE + "\nSELECT fips, ident, iata, distance FROM proximity"


def airport_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties and residents within 64 km of each coded domestic airport."""
    net = Network(spark, data_dir, "catchments")
    return X.airport_catchments(net.counties, net.airports, net.proximity)


AIRPORT_CATCHMENTS_SQL = "WITH " + PROXIMITY_CTE + """
SELECT a.ident, a.iata, count(p.fips) AS counties, CAST(coalesce(sum(c.population), 0) AS BIGINT) AS population
FROM pa a LEFT JOIN proximity p ON p.ident = a.ident LEFT JOIN counties c ON c.county_fips = p.fips
GROUP BY a.ident, a.iata"""


def proximity_edge_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert proximity edges (whole km) into the edge table, with stub vertices
    for ends the vertex tables lack."""
    net = Network(spark, data_dir, "proximity-edges")
    return merge_proximity_edges(spark, net.proximity, net.counties, net.airports, net.folder.path("edges"))


def merge_proximity_edges(spark: SparkSession, pairs: DataFrame, counties: DataFrame, airports: DataFrame, path: str) -> DataFrame:
    """Merge pairs into the tables under ``path``: ``c2a``, ``airport_stubs`` and
    ``county_stubs``; merging the same pairs again changes nothing.

    An airport without an identifier is told apart by its code, in the edges as
    in the stubs."""
    edges = KeyedTable(spark, path + "/c2a", ["fips", "airport"])
    edges.upsert(X.proximity_edges(pairs).withColumn("airport", F.coalesce("ident", F.concat(F.lit("code "), "iata"))))
    KeyedTable(spark, path + "/airport_stubs", ["stub_id"]).upsert(G.airport_stubs(pairs, airports))
    KeyedTable(spark, path + "/county_stubs", ["county_fips"]).upsert(G.county_stubs(pairs, counties))
    return edges.read().select("fips", "ident", "iata", "distance_km")


PROXIMITY_EDGE_MERGE_SQL = "WITH " + PROXIMITY_CTE + """
SELECT fips, ident, iata, round(distance / 1000.0) AS distance_km FROM proximity"""


# ---------------------------------------------------------------- routes

def route_edge_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """One directed airport edge per route record (written table)."""
    return Network(spark, data_dir, "route-edges").route_edges


ROUTE_EDGE_LOAD_SQL = "WITH " + ROUTES_CTE + "\nSELECT * FROM edges"


def route_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time mean traffic per unordered airport pair (written table)."""
    return Network(spark, data_dir, "route-averages").averaged.select(
        "ident_a", "ident_b", "routes", "passengers", "nsmiles", "fare")


ROUTE_AVERAGES_SQL = "WITH " + ROUTES_CTE + "\nSELECT * FROM averaged"


def unmatched_route_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route codes that match no airport, with the records they lose."""
    net = Network(spark, data_dir, "unmatched-codes")
    return RT.unmatched_codes(net.routes, net.airports)


UNMATCHED_ROUTE_CODES_SQL = """
WITH rec AS (SELECT DISTINCT ON (batch_file, line_no) * FROM air_routes),
ends AS (SELECT DISTINCT batch_file, line_no, passengers, code FROM (
           SELECT batch_file, line_no, passengers, airport_1 AS code FROM rec
           UNION ALL SELECT batch_file, line_no, passengers, airport_2 FROM rec) t WHERE code IS NOT NULL)
SELECT code, count(*) AS records, coalesce(sum(CAST(passengers AS DOUBLE)), 0) AS passengers
FROM ends WHERE code NOT IN (SELECT iata_code FROM airports WHERE trim(iata_code) <> '')
GROUP BY code"""


# ---------------------------------------------------------------- links and scores

def county_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """County pairs linked through nearby airports and averaged routes (written table)."""
    return Network(spark, data_dir, "county-links").links


COUNTY_LINKS_SQL = "WITH " + PROXIMITY_CTE + "," + ROUTES_CTE + "," + LINKS_CTE + "\nSELECT * FROM links"


def county_traffic(spark: SparkSession, data_dir: str, mode: str = "forward") -> DataFrame:
    """Link passengers per county, forward (to higher codes) by default."""
    net = Network(spark, data_dir, "county-traffic")
    return L.county_traffic(net.links, net.counties, mode)


COUNTY_TRAFFIC_SQL = "WITH " + PROXIMITY_CTE + "," + ROUTES_CTE + "," + LINKS_CTE + """
SELECT c.county_fips AS fips, (SELECT sum(passengers) FROM links l WHERE l.fips_a = c.county_fips) AS passengers
FROM counties c"""


def aligned_link_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both counties' cases on every shared report date of every link."""
    net = Network(spark, data_dir, "aligned-reports")
    return L.aligned_reports(net.links, net.national)


ALIGNED_LINK_REPORTS_SQL = ("WITH " + NATIONAL_CTE + "," + PROXIMITY_CTE + "," + ROUTES_CTE + ","
                            + LINKS_CTE + """
SELECT l.fips_a, l.fips_b, a.date, a.cases AS cases_a, b.cases AS cases_b
FROM links l JOIN national a ON a.fips = l.fips_a JOIN national b ON b.fips = l.fips_b AND b.date = a.date""")


def curve_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMS gap of the per-capita case curves of every linked pair."""
    return Network(spark, data_dir, "curve-distances").distances


CURVE_DISTANCES_SQL = ("WITH " + NATIONAL_CTE + "," + PROXIMITY_CTE + "," + ROUTES_CTE + ","
                       + LINKS_CTE + "," + SCORES_CTE + "\nSELECT fips_a, fips_b, dates, sos FROM dist")


def surge_lags(spark: SparkSession, data_dir: str, max_lag: int = 14, min_days: int = 30) -> DataFrame:
    """How well the case surges of linked counties correlate, and which follows by how many days."""
    net = Network(spark, data_dir, "surge-lags")
    return L.surge_lags(net.links, net.national, max_lag, min_days)


SURGE_LAGS_SQL = ("WITH " + NATIONAL_CTE + "," + PROXIMITY_CTE + "," + ROUTES_CTE + "," + LINKS_CTE + """,
fresh AS (SELECT d.fips, d.date, d.cases - e.cases AS fresh FROM national d JOIN national e ON e.fips = d.fips AND e.date = d.date - 1
          WHERE d.cases IS NOT NULL AND e.cases IS NOT NULL),
lags AS (SELECT l.fips_a, l.fips_b, CAST(b.date - a.date AS INTEGER) AS lag, count(*) AS days, corr(a.fresh, b.fresh) AS correlation
         FROM links l JOIN fresh a ON a.fips = l.fips_a
         JOIN fresh b ON b.fips = l.fips_b AND b.date BETWEEN a.date - 14 AND a.date + 14
         GROUP BY 1, 2, 3
         HAVING count(*) >= 30 AND min(a.fresh) < max(a.fresh) AND min(b.fresh) < max(b.fresh)),
near AS (SELECT *, max(correlation) OVER (PARTITION BY fips_a, fips_b) AS best FROM lags)
SELECT DISTINCT ON (fips_a, fips_b) fips_a, fips_b, lag, days, correlation FROM near
WHERE correlation >= best - 1e-9 ORDER BY fips_a, fips_b, abs(lag), lag""")


def link_span_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intersection of the two counties' reporting periods per link."""
    net = Network(spark, data_dir, "span-overlaps")
    return L.span_overlaps(net.links, net.spans)


LINK_SPAN_OVERLAPS_SQL = ("WITH " + NATIONAL_CTE + "," + PROXIMITY_CTE + "," + ROUTES_CTE + ","
                          + LINKS_CTE + """,
spans AS (SELECT fips, min(date) AS d1, max(date) AS d2 FROM national GROUP BY fips)
SELECT l.fips_a, l.fips_b,
       CASE WHEN a.d1 <= b.d1 THEN b.d1 ELSE a.d1 END AS start_date,
       CASE WHEN a.d2 <= b.d2 THEN a.d2 ELSE b.d2 END AS end_date
FROM links l LEFT JOIN spans a ON a.fips = l.fips_a LEFT JOIN spans b ON b.fips = l.fips_b""")


def scored_county_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every link with its passengers and a score kept only for close curves."""
    return Network(spark, data_dir, "scored-links").scored


SCORED_COUNTY_LINKS_SQL = ("WITH " + NATIONAL_CTE + "," + PROXIMITY_CTE + "," + ROUTES_CTE + ","
                           + LINKS_CTE + "," + SCORES_CTE + "\nSELECT * FROM scored")


# ---------------------------------------------------------------- peers and paths

_SCORED_WITH = ("WITH " + NATIONAL_CTE + "," + PROXIMITY_CTE + "," + ROUTES_CTE + ","
                + LINKS_CTE + "," + SCORES_CTE + "," + BUSIEST_CTE)


def county_neighbours(spark: SparkSession, data_dir: str, fips: str | None = None) -> DataFrame:
    """Counties linked to one county (default: the busiest), with link values."""
    net = Network(spark, data_dir, "neighbours")
    fips = net.origin(fips)
    return P.neighbours(net.scored_of(fips), net.counties, fips)


COUNTY_NEIGHBOURS_SQL = _SCORED_WITH + """
SELECT nb.peer AS fips, c.county_full, c.state_name, nb.passengers, nb.sos
FROM nb LEFT JOIN counties c ON c.county_fips = nb.peer WHERE nb.fips = (SELECT fips FROM busiest)"""


def top_peers(spark: SparkSession, data_dir: str, fips: str | None = None, k: int = 4) -> DataFrame:
    """The k closest linked peers of one county (default: the busiest)."""
    net = Network(spark, data_dir, "top-peers")
    fips = net.origin(fips)
    return P.top_peers(net.scored_of(fips), fips, k)


TOP_PEERS_SQL = _SCORED_WITH + """
SELECT CAST(row_number() OVER (ORDER BY sos ASC NULLS LAST, peer) AS INTEGER) AS rank, peer, sos
FROM nb WHERE fips = (SELECT fips FROM busiest) ORDER BY rank LIMIT 4"""


def all_top_peers(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """The k closest linked peers of every county."""
    return P.all_top_peers(Network(spark, data_dir, "all-top-peers").scored, k)


ALL_TOP_PEERS_SQL = _SCORED_WITH + """
SELECT * FROM (
  SELECT fips, CAST(row_number() OVER (PARTITION BY fips ORDER BY sos ASC NULLS LAST, peer) AS INTEGER) AS rank,
         peer, sos FROM nb) t WHERE rank <= 4"""


def correlated_peers(spark: SparkSession, data_dir: str, fips: str | None = None,
                     max_sos: float = L.MAX_SOS) -> DataFrame:
    """Scored neighbours of one county (default: the busiest) within max_sos."""
    net = Network(spark, data_dir, "correlated-peers")
    fips = net.origin(fips)
    return P.correlated_peers(net.scored_of(fips), net.counties, fips, max_sos)


CORRELATED_PEERS_SQL = _SCORED_WITH + """
SELECT nb.peer, c.county_full, nb.sos FROM nb LEFT JOIN counties c ON c.county_fips = nb.peer
WHERE nb.fips = (SELECT fips FROM busiest) AND nb.sos <= 0.2 ORDER BY nb.sos, nb.peer"""


def peer_curves(spark: SparkSession, data_dir: str, fips: str | None = None,
                start: str = "2021-01-01", n: int = 250) -> DataFrame:
    """Curves of one county (default: the busiest) and its four closest peers."""
    net = Network(spark, data_dir, "peer-curves")
    fips = net.origin(fips)
    national = net.national_of(fips)
    return P.peer_curves(net.scored_of(fips, national), national, net.counties, fips, start, n)


PEER_CURVES_SQL = _SCORED_WITH + """,
top AS (SELECT * FROM (SELECT peer, row_number() OVER (ORDER BY sos ASC NULLS LAST, peer) AS rk
                       FROM nb WHERE fips = (SELECT fips FROM busiest)) t WHERE rk <= 4),
members AS (SELECT (SELECT fips FROM busiest) AS fips, 0 AS rk UNION ALL SELECT peer, rk FROM top),
v AS (SELECT n.date, m.rk, CASE WHEN c.population <> 0 THEN 100.0 * n.cases / c.population END AS p
      FROM national n JOIN members m ON m.fips = n.fips LEFT JOIN counties c ON c.county_fips = n.fips
      WHERE n.date >= DATE '2021-01-01'),
dates AS (SELECT date FROM v GROUP BY date HAVING count(*) = 5 ORDER BY date LIMIT 250)
SELECT v.date, max(p) FILTER (WHERE rk = 0) AS self, max(p) FILTER (WHERE rk = 1) AS cty1,
       max(p) FILTER (WHERE rk = 2) AS cty2, max(p) FILTER (WHERE rk = 3) AS cty3,
       max(p) FILTER (WHERE rk = 4) AS cty4
FROM v JOIN dates d ON d.date = v.date GROUP BY v.date ORDER BY v.date"""


def county_air_paths(spark: SparkSession, data_dir: str, fips: str | None = None) -> DataFrame:
    """Air paths over averaged routes from one county (default: the busiest)."""
    net = Network(spark, data_dir, "air-paths")
    return P.air_paths(net.proximity, net.averaged, net.origin(fips))


COUNTY_AIR_PATHS_SQL = "WITH " + PROXIMITY_CTE + "," + ROUTES_CTE + "," + LINKS_CTE + "," + BUSIEST_CTE + """,
legs AS (SELECT ident_a AS a1, ident_b AS a2, passengers FROM averaged
         UNION ALL SELECT ident_b, ident_a, passengers FROM averaged)
SELECT d.a1, d.a2, p2.fips AS target, d.passengers
FROM proximity p1 JOIN legs d ON d.a1 = p1.ident JOIN proximity p2 ON p2.ident = d.a2
WHERE p1.fips = (SELECT fips FROM busiest)"""


def county_air_paths_raw(spark: SparkSession, data_dir: str, fips: str | None = None) -> DataFrame:
    """Air paths over raw route records from one county (default: the busiest)."""
    net = Network(spark, data_dir, "air-paths-raw")
    return P.air_paths_raw(net.proximity, net.route_edges, net.origin(fips))


COUNTY_AIR_PATHS_RAW_SQL = "WITH " + PROXIMITY_CTE + "," + ROUTES_CTE + "," + LINKS_CTE + "," + BUSIEST_CTE + """,
legs AS (SELECT src_ident AS a1, dst_ident AS a2, batch_file, line_no, passengers FROM edges
         UNION ALL SELECT dst_ident, src_ident, batch_file, line_no, passengers FROM edges
         WHERE src_ident <> dst_ident)
SELECT d.a1, d.a2, p2.fips AS target, d.batch_file, d.line_no, d.passengers
FROM proximity p1 JOIN legs d ON d.a1 = p1.ident JOIN proximity p2 ON p2.ident = d.a2
WHERE p1.fips = (SELECT fips FROM busiest) AND NOT (d.a1 = d.a2 AND p2.fips = (SELECT fips FROM busiest))"""


def state_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """County links rolled up to state pairs: links, scored links, passengers."""
    net = Network(spark, data_dir, "state-links")
    return L.state_links(net.scored, net.counties)


STATE_LINKS_SQL = _SCORED_WITH + """,
named AS (SELECT least(ca.state_name, cb.state_name) AS state_a, greatest(ca.state_name, cb.state_name) AS state_b,
                 s.passengers, s.sos
          FROM scored s LEFT JOIN counties ca ON ca.county_fips = s.fips_a
          LEFT JOIN counties cb ON cb.county_fips = s.fips_b)
SELECT state_a, state_b, count(*) AS links, count(sos) AS scored_links, sum(passengers) AS passengers
FROM named GROUP BY state_a, state_b"""


def county_traffic_both(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link passengers per county over all of its links, in either direction."""
    return county_traffic(spark, data_dir, mode="both")


COUNTY_TRAFFIC_BOTH_SQL = "WITH " + PROXIMITY_CTE + "," + ROUTES_CTE + "," + LINKS_CTE + """
SELECT c.county_fips AS fips,
       (SELECT sum(passengers) FROM links l WHERE l.fips_a = c.county_fips OR l.fips_b = c.county_fips) AS passengers
FROM counties c"""


def county_pair_air_paths(spark: SparkSession, data_dir: str, fips: str | None = None, target: str | None = None) -> DataFrame:
    """Every air path between two counties (default: the link with the most paths)."""
    net = Network(spark, data_dir, "pair-air-paths")
    if fips is None or target is None:
        most = net.links.orderBy(F.desc("paths"), "fips_a", "fips_b").select("fips_a", "fips_b").first()
        fips, target = most or (DEFAULT_FIPS, OTHER_FIPS)
    return P.pair_air_paths(net.proximity, net.averaged, fips, target)


COUNTY_PAIR_AIR_PATHS_SQL = "WITH " + PROXIMITY_CTE + "," + ROUTES_CTE + "," + LINKS_CTE + """,
most AS (SELECT fips_a, fips_b FROM links ORDER BY paths DESC, fips_a, fips_b LIMIT 1),
legs AS (SELECT ident_a AS a1, ident_b AS a2, passengers, nsmiles, fare FROM averaged
         UNION ALL SELECT ident_b, ident_a, passengers, nsmiles, fare FROM averaged)
SELECT l.a1, l.a2, p.distance AS distance_1, q.distance AS distance_2, l.passengers, l.nsmiles, l.fare
FROM most m JOIN proximity p ON p.fips = m.fips_a JOIN legs l ON l.a1 = p.ident
JOIN proximity q ON q.ident = l.a2 AND q.fips = m.fips_b"""


def airport_closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """County links and passengers over each airport, and the links its closure would cut."""
    net = Network(spark, data_dir, "airport-closures")
    return L.closure_impact(net.proximity, net.averaged, net.links, net.airports)


AIRPORT_CLOSURE_IMPACT_SQL = "WITH " + PROXIMITY_CTE + "," + ROUTES_CTE + "," + LINKS_CTE + """,
paths AS (SELECT p.fips AS fips_a, q.fips AS fips_b, d.src, d.dst, d.passengers
          FROM proximity p JOIN directed d ON d.src = p.ident JOIN proximity q ON q.ident = d.dst WHERE p.fips < q.fips),
used AS (SELECT fips_a, fips_b, ident, count(*) AS n, sum(passengers) AS passengers
         FROM (SELECT *, src AS ident FROM paths UNION ALL SELECT *, dst FROM paths) GROUP BY ALL)
SELECT u.ident, any_value(a.iata_code) AS iata, count(*) AS links, count(*) FILTER (WHERE u.n = l.paths) AS cut_links,
       sum(u.passengers) AS passengers
FROM used u JOIN links l USING (fips_a, fips_b) JOIN airports a ON a.ident = u.ident GROUP BY u.ident"""


def linked_curve_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day by day, whether linked counties have closer case curves than all counties."""
    net = Network(spark, data_dir, "linked-curve-gap")
    return L.linked_curve_gap(net.links, net.national, net.counties)


LINKED_CURVE_GAP_SQL = "WITH " + NATIONAL_CTE + "," + PROXIMITY_CTE + "," + ROUTES_CTE + "," + LINKS_CTE + """,
v AS (SELECT n.date, n.fips, 100.0::DOUBLE * n.cases / c.population AS x
      FROM national n JOIN counties c ON c.county_fips = n.fips WHERE n.cases IS NOT NULL AND c.population <> 0),
pairs AS (SELECT a.date, pow(a.x - b.x, 2) AS d, l.fips_a IS NOT NULL AS linked
          FROM v a JOIN v b ON a.date = b.date AND a.fips < b.fips
          LEFT JOIN links l ON l.fips_a = a.fips AND l.fips_b = b.fips)
SELECT date, (SELECT count(*) FROM v WHERE v.date = pairs.date) AS counties, count(*) FILTER (WHERE linked) AS links,
       sqrt(avg(d) FILTER (WHERE linked)) AS linked_gap, sqrt(avg(d)) AS all_gap
FROM pairs GROUP BY date"""
