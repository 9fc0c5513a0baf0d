"""Great-circle geometry on a spherical earth, as built-in column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius in kilometres used for every distance.
EARTH_RADIUS_KM = 6371.0


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km between two points given in degrees.

    The longitude difference enters through ``sin^2(dlon/2)``, so points on
    either side of the antimeridian (179.5 and -179.5) come out close.
    """
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def km_for_latitude_gap(deg: Column) -> Column:
    """Shortest distance between two latitudes ``deg`` degrees apart."""
    return F.radians(deg) * F.lit(EARTH_RADIUS_KM)


def km_for_longitude_gap(lat: Column, deg: Column) -> Column:
    """Shortest distance from a point at ``lat`` to any point whose longitude
    differs by at least ``deg`` degrees.

    For a gap below 90 degrees the nearest such point is the foot of the
    perpendicular on the meridian ``deg`` away: ``asin(cos(lat) * sin(gap))``.
    Beyond 90 degrees the nearer pole is closest, which the same formula gives
    with the gap capped at 90.
    """
    gap = F.least(deg, F.lit(90.0))
    return F.asin(F.cos(F.radians(lat)) * F.sin(F.radians(gap))) * F.lit(EARTH_RADIUS_KM)
