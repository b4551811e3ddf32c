"""Great-circle distance between two WGS 84 points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres (IUGG mean radius R1), the sphere used for all distances.
EARTH_RADIUS_M = 6371008.8


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def distance_m(lon1: Column | str, lat1: Column | str, lon2: Column | str, lat2: Column | str) -> Column:
    """Haversine distance in metres on a sphere of radius ``EARTH_RADIUS_M``.

    Null when any coordinate is null or either latitude lies outside -90..90,
    so such a pairing can never be a closest approach. The ``asin`` argument
    is clamped with ``when`` rather than ``least``, because ``least`` would
    turn a null into 1.
    """
    lo1, la1, lo2, la2 = (_col(c).cast("double") for c in (lon1, lat1, lon2, lat2))
    valid = (
        lo1.isNotNull() & la1.isNotNull() & lo2.isNotNull() & la2.isNotNull()
        & (F.abs(la1) <= 90) & (F.abs(la2) <= 90)
    )
    p1, p2 = F.radians(la1), F.radians(la2)
    dphi = p2 - p1
    dlmb = F.radians(lo2 - lo1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    root = F.sqrt(a)
    clamped = F.when(root > 1, F.lit(1.0)).otherwise(root)
    return F.when(valid, F.lit(2 * EARTH_RADIUS_M) * F.asin(clamped))
