"""Generic relational building blocks used by the jobs."""
from placerank.operators.nearest import nearest_stations
from placerank.operators.ranking import global_position, top_k_per_group

__all__ = [
    "global_position",
    "nearest_stations",
    "top_k_per_group",
]
