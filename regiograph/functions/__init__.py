"""Scalar Column builders; every one compiles to JVM expressions, no Python UDF."""

from regiograph.functions.dates import as_date, as_timestamp, earlier, iso_date_or_null, later, query_time
from regiograph.functions.geo import EARTH_DIAMETER_M, haversine_m, unit_vector, whole_km

__all__ = [
    "EARTH_DIAMETER_M", "as_date", "as_timestamp", "earlier", "haversine_m",
    "iso_date_or_null", "later", "query_time", "unit_vector", "whole_km",
]
