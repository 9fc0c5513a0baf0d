"""Column expressions built from Spark's built-in functions (no Python UDFs)."""

from placerank.functions.geo import EARTH_RADIUS_KM, haversine_km
from placerank.functions.numeric import round_half_even, sum_skipping_nulls
from placerank.functions.seasons import SEASON_BY_START_MONTH, season_name, season_start

__all__ = [
    "EARTH_RADIUS_KM",
    "SEASON_BY_START_MONTH",
    "haversine_km",
    "round_half_even",
    "season_name",
    "season_start",
    "sum_skipping_nulls",
]
