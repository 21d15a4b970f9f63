"""Counties and airports within a radius: the all-pairs matrix and the grid join.

The radius join maps both sides to the unit sphere and cuts space into cubes
whose side is the chord of the radius (padded for rounding).  Two points closer
than the radius lie in the same or adjacent cubes, so each airport is copied to
its 27 neighbouring cubes, the sides are equi-joined on the cube, and the exact
haversine filter keeps the true pairs.  There is no cartesian product; every
pair meets in exactly one cube; the poles and the date line need no special case.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiograph.functions.geo import EARTH_DIAMETER_M, haversine_m, unit_vector, whole_km

RADIUS_M = 64_000.0


def coded_airports(airports: DataFrame, country: str = "US") -> DataFrame:
    """Airports of one country (exact) with an IATA code neither NULL nor blank;
    the airport type is not filtered."""
    return airports.where((F.col("iso_country") == F.lit(country))
                          & F.col("iata_code").isNotNull()
                          & (F.trim(F.col("iata_code")) != ""))


def _located(rows: DataFrame, at: str, keys: dict[str, str]) -> DataFrame:
    """The rows that have a location: their keys, renamed, and the location as struct ``at``."""
    place = F.struct("lat", "lng")
    return (rows.dropna(subset=["lat", "lng"]).select(*[F.col(old).alias(new) for new, old in keys.items()], place.alias(at)))


def _sides(counties: DataFrame, airports: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (_located(counties, "here", {"fips": "county_fips"}),
            _located(coded_airports(airports), "there", {"ident": "ident", "iata": "iata_code"}))


def _distance() -> Column:
    return haversine_m("here.lat", "here.lng", "there.lat", "there.lng")


def distance_matrix(counties: DataFrame, airports: DataFrame) -> DataFrame:
    """Every placed county with every placed coded airport and its distance.

    This is the all-pairs result by definition (its size is the product of the
    sides); it is also the brute-force check of the radius join."""
    origins, targets = _sides(counties, airports)
    return origins.crossJoin(targets).select("fips", "ident", "iata", _distance().alias("distance"))


def _cube_side(radius_m: float) -> float:
    # Chord of the arc on the unit sphere, padded 0.1% against rounding.
    theta = radius_m / (EARTH_DIAMETER_M / 2.0)
    return 2.0 * math.sin(min(theta, math.pi) / 2.0) * 1.001


def _cubes(at: str, side: float, reach: int) -> Column:
    """The cube of a location and all within ``reach`` cubes of it, as an array."""
    x, y, z = (F.floor(c / side) for c in unit_vector(f"{at}.lat", f"{at}.lng"))
    steps = range(-reach, reach + 1)
    return F.array(*[F.struct((x + i).alias("x"), (y + j).alias("y"), (z + k).alias("z")) for i in steps for j in steps for k in steps])


def radius_join(counties: DataFrame, airports: DataFrame, radius_m: float = RADIUS_M) -> DataFrame:
    """Pairs of placed counties and coded airports strictly closer than the radius."""
    side = _cube_side(radius_m)
    origins, targets = _sides(counties, airports)
    near = (origins.withColumn("cube", F.explode(_cubes("here", side, 0)))
            .join(targets.withColumn("cube", F.explode(_cubes("there", side, 1))), "cube"))
    return near.select("fips", "ident", "iata", _distance().alias("distance")).where(F.col("distance") < radius_m)


def airport_catchments(counties: DataFrame, airports: DataFrame,
                       pairs: DataFrame) -> DataFrame:
    """Per placed coded airport: counties within range and their residents."""
    pops = counties.select(F.col("county_fips").alias("fips"), "population")
    per_airport = (pairs.join(pops, "fips", "left")
                   .groupBy("ident")
                   .agg(F.count("*").alias("counties"),
                        F.coalesce(F.sum("population"), F.lit(0)).cast("bigint").alias("population")))
    return (_located(coded_airports(airports), "there", {"ident": "ident", "iata": "iata_code"}).select("ident", "iata")
            .join(per_airport, "ident", "left")
            .select("ident", "iata",
                    F.coalesce("counties", F.lit(0)).cast("bigint").alias("counties"),
                    F.coalesce("population", F.lit(0)).cast("bigint").alias("population")))


def proximity_edges(pairs: DataFrame) -> DataFrame:
    """County-to-airport edges with the distance in whole kilometres (DOUBLE)."""
    return pairs.select("fips", "ident", "iata", whole_km("distance").alias("distance_km"))
