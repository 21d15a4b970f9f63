"""Great-circle distances and points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sphere used for every distance: 12,742 km across (mean Earth radius 6,371 km).
EARTH_DIAMETER_M = 12_742_000.0


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def haversine_m(lat1, lng1, lat2, lng2) -> Column:
    """Great-circle distance in metres between two points given in degrees.

    a = sin^2(dlat/2) + cos(lat1) cos(lat2) sin^2(dlng/2);
    d = diameter * atan2(sqrt(a), sqrt(1 - a)).
    FLOAT inputs widen exactly to DOUBLE before ``radians``.  ``a`` is capped at 1
    with ``when`` (``least`` would turn a NULL into 1) so rounding near antipodes
    cannot produce NaN.  NULL in, NULL out.
    """
    p1 = F.radians(_c(lat1).cast("double"))
    p2 = F.radians(_c(lat2).cast("double"))
    dlat = p2 - p1
    dlng = F.radians(_c(lng2).cast("double")) - F.radians(_c(lng1).cast("double"))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(EARTH_DIAMETER_M) * F.atan2(F.sqrt(a), F.sqrt(1.0 - a))


def whole_km(metres) -> Column:
    """Metres (number or numeric text) to kilometres rounded half up, still DOUBLE."""
    return F.round(_c(metres).cast("double") / 1000.0, 0)


def unit_vector(lat, lng) -> list[Column]:
    """x, y, z of the point on the unit sphere; used to bucket points in 3-D cells."""
    p = F.radians(_c(lat).cast("double"))
    lam = F.radians(_c(lng).cast("double"))
    return [F.cos(p) * F.cos(lam), F.cos(p) * F.sin(lam), F.sin(p)]
