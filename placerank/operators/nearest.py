"""Exact k-nearest-neighbour join of points to stations on a sphere.

All-pairs distance is quadratic, so candidates come from a hierarchy of
latitude/longitude grids instead.  At grid level ``L`` a cell spans
``360 / 2^(15 - L)`` degrees (about 0.011 degrees at level 0, 180 at level 14).
For each point the stations in the 3 x 3 cells around the point's cell are the
candidates, found with an equi-join on level and cell.  Every station outside
that box is at least ``bound`` away, where ``bound`` is the shorter of

* the latitude gap to the box's north or south edge (a meridian arc), and
* the longitude gap to its east or west edge, as the distance from the point
  to the nearest meridian that far away: ``asin(cos(lat) * sin(gap))``.

Each point starts at the finest level whose box holds ``k`` stations, so points in
a city full of stations look at a few of them, and points far from any still find
theirs.  A point is settled when its k-th nearest candidate is closer than
``bound``; its first k candidates are then exactly its k nearest stations.
Unsettled points move up one level, where the box is twice as wide.  At the top
level one box covers the globe, so every point settles.  Columns wrap across the
antimeridian, so 179.5 and -179.5 are neighbours.

Each pass's candidates are materialised once (they feed both the output and
the set of points still open), so the plan never grows with the number of
passes and a lost executor only costs the current one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placerank.functions.geo import haversine_km, km_for_latitude_gap, km_for_longitude_gap
from placerank.workspace import materialize

TOP_LEVEL = 14


class Grid:
    """The grid of a level, and the row and column of a position in it, as columns."""

    def __init__(self, level: Column, lat: str, lon: str):
        self.n_rows = F.pow(F.lit(2.0), TOP_LEVEL - level).cast("long")
        self.n_cols = self.n_rows * 2
        self.size = F.lit(180.0) / self.n_rows
        self.lon = F.pmod(F.col(lon) + 180.0, F.lit(360.0))
        self.row = F.least(F.greatest(F.floor((F.col(lat) + 90.0) / self.size), F.lit(0)), self.n_rows - 1)
        self.col = F.least(F.floor(self.lon / self.size), self.n_cols - 1)

    def cell(self) -> Column:
        return self.row * self.n_cols + self.col

    def box(self) -> Column:
        """The cells of the 3 x 3 box around the position, each once."""
        rows = F.filter(F.sequence(self.row - 1, self.row + 1), lambda r: (r >= 0) & (r < self.n_rows))
        cols = F.array_distinct(F.transform(F.sequence(self.col - 1, self.col + 1), lambda c: F.pmod(c, self.n_cols)))
        return F.flatten(F.transform(rows, lambda r: F.transform(cols, lambda c: r * self.n_cols + c)))

    def bound(self, lat: str) -> Column:
        """Distance in km within which the box holds every station; NULL if it holds all there are."""
        south = F.when(self.row >= 1, F.col(lat) - ((self.row - 1) * self.size - 90.0))
        north = F.when(self.row + 1 <= self.n_rows - 1, ((self.row + 2) * self.size - 90.0) - F.col(lat))
        side = F.least(self.lon - (self.col - 1) * self.size, (self.col + 2) * self.size - self.lon)
        return F.least(
            km_for_latitude_gap(F.least(south, north)),
            F.when(self.n_cols > 3, km_for_longitude_gap(F.col(lat), side)),
        )


def _every_level() -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(TOP_LEVEL))).alias("_level")


def start_levels(points: DataFrame, keys: list[str], stations: DataFrame, k: int, small: bool) -> DataFrame:
    """``points`` with ``_level``, the finest level whose box holds ``k`` stations."""
    level = F.col("_level")
    near = stations.select("_slat", "_slon", _every_level()).select(
        "_level", F.explode(Grid(level, "_slat", "_slon").box()).alias("_cell")
    )
    full = near.groupBy("_level", "_cell").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= k)
    full = full.select("_level", "_cell")
    placed = points.select("*", _every_level()).withColumn("_cell", Grid(level, "_plat", "_plon").cell())
    return (
        placed.join(F.broadcast(full) if small else full, ["_level", "_cell"], "left_semi")
        .groupBy(*keys, "_plat", "_plon").agg(F.min("_level").alias("_level"))
    )


def candidates(points: DataFrame, stations: DataFrame, small: bool) -> DataFrame:
    """Each point with every station in the box of its ``_level``, and the box's ``_bound``."""
    level = F.col("_level")
    placed = stations.select("*", _every_level()).withColumn("_cell", Grid(level, "_slat", "_slon").cell())
    grid = Grid(level, "_plat", "_plon")
    return (
        points.select("*", grid.bound("_plat").alias("_bound"), F.explode(grid.box()).alias("_cell"))
        .join(F.broadcast(placed) if small else placed, ["_level", "_cell"])
        .withColumn("distance_km", haversine_km("_plat", "_plon", "_slat", "_slon"))
    )


def nearest_stations(
    points: DataFrame,
    keys: list[str],
    stations: DataFrame,
    k: int,
    lat: str = "lat",
    lon: str = "lon",
    station: str = "station",
    station_lat: str = "lat",
    station_lon: str = "lon",
    broadcast_max_stations: int = 20_000,
) -> DataFrame:
    """For each point (one row per ``keys``), its ``k`` nearest stations.

    Returns ``keys..., rank, station, distance_km``; rank is 1-based by
    distance with ties broken by station id.  Points with a NULL coordinate
    and stations with a NULL coordinate take no part.

    ``keys`` tell the points apart.  The joins are keyed on grid cell, and points
    crowd into a few cells where a city is large.  Up to ``broadcast_max_stations``
    stations their side is broadcast (a station has up to 135 entries of 16 bytes), so
    a crowded cell costs no shuffle at all; beyond that they are shuffle joins, whose
    crowded cells adaptive execution splits across tasks.
    """
    spark = points.sparkSession
    st = stations.select(
        F.col(station).alias("_sid"), F.col(station_lat).alias("_slat"), F.col(station_lon).alias("_slon")
    ).where(F.col("_slat").isNotNull() & F.col("_slon").isNotNull() & F.col("_sid").isNotNull())
    st = materialize(st)
    pts = materialize(
        points.select(*keys, F.col(lat).alias("_plat"), F.col(lon).alias("_plon")).where(
            F.col("_plat").isNotNull() & F.col("_plon").isNotNull()
        )
    )
    n_stations = st.count()
    out_schema = T.StructType(
        [f for f in pts.schema.fields if f.name in keys]
        + [
            T.StructField("rank", T.IntegerType()),
            T.StructField("station", st.schema["_sid"].dataType),
            T.StructField("distance_km", T.DoubleType()),
        ]
    )
    if n_stations == 0:
        return spark.createDataFrame([], out_schema)
    k_eff = min(k, n_stations)
    small = n_stations <= broadcast_max_stations
    pts = materialize(start_levels(pts, keys, st, k_eff, small))

    by_point = Window.partitionBy(*keys)
    parts: list[DataFrame] = []
    while not parts or not pts.isEmpty():
        # The row number's literal limit lets Spark cut candidates before they are shuffled.
        nearest = (
            candidates(pts, st, small)
            .withColumn("rank", F.row_number().over(by_point.orderBy("distance_km", "_sid")))
            .where(F.col("rank") <= k_eff)
        )
        settled = (F.count(F.lit(1)).over(by_point) == k_eff) & (
            F.col("_bound").isNull() | (F.max("distance_km").over(by_point) < F.col("_bound"))
        )
        found = materialize(
            nearest.select(
                *keys, "_plat", "_plon", "_level", "rank", F.col("_sid").alias("station"), "distance_km",
                settled.alias("_settled"),
            )
        )
        parts.append(found.where("_settled"))
        pts = found.where(~F.col("_settled") & (F.col("rank") == 1)).select(
            *keys, "_plat", "_plon", (F.col("_level") + 1).alias("_level")
        )

    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result.select(*keys, F.col("rank").cast("int"), "station", "distance_km")
