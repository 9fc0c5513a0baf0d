"""How far the daily station readings can be relied on: outages, the stations to use for
each city, and missing readings filled in from nearby stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placerank.operators.nearest import nearest_stations as nearest_stations_of
from placerank.plans.climate import DEFAULT_END, DEFAULT_START, MEASURES, clean_daily_of, in_window, nearest_stations
from placerank.sources.tables import Tables
from placerank.workspace import written

#: Up to this many rows of a few numbers and a station name go to every executor.
BROADCAST_ROWS = 500_000
#: Rows of about 100 bytes that a task sorts at once, about.
ROWS_PER_TASK = 100_000


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


# ----------------------------------------------------------------------------
# Outages
# ----------------------------------------------------------------------------

def station_gaps_of(daily: DataFrame) -> DataFrame:
    """The stretches of days between two readings of a station: ``station, gap_start, gap_end, days``.

    A day counts as recorded if any of its rows holds a measure.
    """
    recorded = clean_daily_of(daily).where(F.coalesce(*[F.col(m) for m in MEASURES]).isNotNull()).select("station", "time").distinct()
    before = F.lag("time").over(Window.partitionBy("station").orderBy("time"))
    gaps = recorded.withColumn("before", before).where(F.datediff("time", "before") > 1)
    return gaps.select(
        "station", F.date_add("before", 1).alias("gap_start"), F.date_sub("time", 1).alias("gap_end"), (F.datediff("time", "before") - 1).alias("days")
    )


def station_gaps(spark: SparkSession, root: str) -> DataFrame:
    """When each station recorded nothing."""
    return station_gaps_of(Tables(spark, root).daily_weather)


# ----------------------------------------------------------------------------
# A station for each city
# ----------------------------------------------------------------------------

def choose_city_stations(
    spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END, cnt: int = 10, min_share: float = 0.8
) -> DataFrame:
    """Each city's nearest station whose record is complete enough to build normals on.

    A station qualifies when each measure is there on ``min_share`` of the days from
    ``start`` to ``end``; a day counts once.  Of a city's ``cnt`` nearest stations the first
    that qualifies is returned beside the stored choice, and nulls if none does.
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"min_share must lie above 0 and up to 1, got {min_share!r}")
    t = Tables(spark, root)
    near = written(nearest_stations(spark, root, cnt), "near")
    asked = _small(near.select("station").distinct())
    by_day = in_window(clean_daily_of(t.daily_weather), start, end).join(asked, "station", "left_semi").groupBy("station", "time").agg(
        *[F.count(m).alias(m) for m in MEASURES]
    )
    days = F.datediff(F.to_date(F.lit(end)), F.to_date(F.lit(start))) + 1
    complete = by_day.groupBy("station").agg(*[F.count_if(F.col(m) > 0).alias(m) for m in MEASURES]).where(F.least(*MEASURES) / days >= min_share)
    chosen = near.join(complete.select("station"), "station", "left_semi").groupBy("city_id").agg(
        F.min(F.struct("rank", "station", "distance_km")).alias("best")
    )
    return t.cities.select("city_id", F.col("station").alias("current_station")).join(chosen, "city_id", "left").select(
        "city_id", "current_station", "best.station", "best.rank", "best.distance_km"
    )


# ----------------------------------------------------------------------------
# Missing readings
# ----------------------------------------------------------------------------

def complete_daily_readings_of(
    daily: DataFrame, stations: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END, neighbours: int = 10
) -> DataFrame:
    """A row for every day of each station's record, missing values filled in from nearby stations.

    A day's own value is the one that landed last.  A missing one is the mean of that day's
    own values at the ``neighbours`` nearest other stations, weighted by one over the squared
    distance of at least 1 km; null if none of them has one.  ``estimated`` counts such values.
    Estimates never feed others.

    An estimate only depends on readings of the same day.  So the days are dealt out once, before
    each missing value asks all neighbours, and what follows stays within the tasks.
    """
    window = in_window(daily.where(F.col("station").isNotNull()), start, end)
    latest = {m: F.max(F.when(F.col(m).isNotNull(), F.struct("loaded_at", m)))[m].alias(m) for m in MEASURES}
    own = written(window.groupBy("station", "time").agg(*latest.values()), "own_readings")
    record = own.groupBy("station").agg(F.min("time").alias("first"), F.max("time").alias("last"))
    every_day = record.select("station", F.explode(F.sequence("first", "last")).alias("time"))
    days = written(every_day.join(own, ["station", "time"], "left"), "station_days")

    # The station itself may be among its nearest, or others in the same place instead.
    points = stations.select(F.col("station").alias("target"), "lat", "lon")
    near = nearest_stations_of(points, ["target"], stations, neighbours + 1).where("target != station")
    near = near.withColumn("place", F.row_number().over(Window.partitionBy("target").orderBy("rank"))).where(F.col("place") <= neighbours)
    weight = 1 / F.pow(F.greatest("distance_km", F.lit(1.0)), 2)
    near = near.select(F.col("target").alias("station"), F.col("station").alias("near"), weight.alias("weight"))
    # Each station also meets itself, so that its own values are there for those that ask for them.
    itself = F.col("near") == F.col("station")
    near = _small(written(near.unionByName(record.select("station", F.col("station").alias("near")), allowMissingColumns=True), "neighbours"))

    missing = F.least(*[F.col(m).isNotNull().cast("int") for m in MEASURES]) == 0
    n_days, n_missing = days.agg(F.count(F.lit(1)), F.count_if(missing)).first()
    tasks = 1 + (n_days + n_missing * neighbours) // ROWS_PER_TASK
    # Spark leaves out the second repartition, unless too many stations for a broadcast had to be joined by shuffling.
    asked = days.repartition(tasks, "time").join(near, "station").where(itself | missing).repartition(tasks, "time")
    there, here = Window.partitionBy("near", "time"), Window.partitionBy("station", "time")
    answers = asked.select("station", "near", "time", "weight", *MEASURES, *[F.max(F.when(itself, F.col(m))).over(there).alias(f"near_{m}") for m in MEASURES])
    # Neighbours that know nothing of what is missing are dropped before the rows are sorted again.
    answers = answers.where(itself | F.coalesce(*[F.when(F.col(m).isNull(), F.col(f"near_{m}")) for m in MEASURES]).isNotNull())
    estimates = [
        F.sum(F.col(f"near_{m}") * F.col("weight")).over(here) / F.sum(F.when(F.col(f"near_{m}").isNotNull(), F.col("weight"))).over(here)
        for m in MEASURES
    ]
    filled = [(F.col(m).isNull() & F.col(f"guess_{m}").isNotNull()).cast("int") for m in MEASURES]
    return answers.select("station", "near", "time", *MEASURES, *[e.alias(f"guess_{m}") for m, e in zip(MEASURES, estimates)]).where(itself).select(
        "station", "time", *[F.coalesce(m, f"guess_{m}").alias(m) for m in MEASURES], sum(filled, F.lit(0)).alias("estimated")
    )


def complete_daily_readings(spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Daily readings without holes that nearby stations can fill."""
    t = Tables(spark, root)
    return complete_daily_readings_of(t.daily_weather, t.stations, start, end)


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB) over views named like the tables.
# ----------------------------------------------------------------------------

STATION_GAPS_SQL = """
SELECT station, CAST(before + 1 AS DATE) AS gap_start, CAST(time - 1 AS DATE) AS gap_end, CAST(time - before - 1 AS INT) AS days
FROM (SELECT station, time, lag(time) OVER (PARTITION BY station ORDER BY time) AS before
      FROM (SELECT DISTINCT station, time FROM daily_weather
            WHERE station IS NOT NULL AND time IS NOT NULL AND coalesce(tavg, tmin, tmax, prcp) IS NOT NULL))
WHERE time - before > 1
"""

_KM_SQL = "2 * 6371.0 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))"

COMPLETE_DAILY_READINGS_SQL = f"""
WITH daily AS (SELECT * FROM daily_weather WHERE station IS NOT NULL AND time BETWEEN DATE '2009-12-01' AND DATE '2019-11-30'),
own AS (SELECT station, time, {', '.join(f"last({m} ORDER BY loaded_at, {m}) FILTER ({m} IS NOT NULL) AS {m}" for m in MEASURES)}
        FROM daily GROUP BY station, time),
days AS (SELECT station, CAST(unnest(generate_series(min(time), max(time), INTERVAL 1 DAY)) AS DATE) AS time FROM daily GROUP BY station),
near AS (SELECT * FROM (
  SELECT a.station, b.station AS near, {_KM_SQL} AS km, row_number() OVER (PARTITION BY a.station ORDER BY {_KM_SQL}, b.station) AS place
  FROM stations a JOIN stations b ON a.station != b.station) WHERE place <= 10),
guess AS (SELECT d.station, d.time, {', '.join(f"sum(o.{m} / pow(greatest(km, 1), 2)) / sum(1 / pow(greatest(km, 1), 2)) FILTER (o.{m} IS NOT NULL) AS {m}" for m in MEASURES)}
          FROM days d JOIN near n ON d.station = n.station JOIN own o ON o.station = n.near AND o.time = d.time GROUP BY d.station, d.time)
SELECT d.station, d.time, {', '.join(f'coalesce(o.{m}, g.{m}) AS {m}' for m in MEASURES)},
       CAST({' + '.join(f'(o.{m} IS NULL AND g.{m} IS NOT NULL)::INT' for m in MEASURES)} AS INT) AS estimated
FROM days d LEFT JOIN own o ON d.station = o.station AND d.time = o.time LEFT JOIN guess g ON d.station = g.station AND d.time = g.time
"""

CHOOSE_CITY_STATIONS_SQL = f"""
WITH near AS (SELECT a.city_id, b.station, {_KM_SQL} AS distance_km,
                     CAST(row_number() OVER (PARTITION BY a.city_id ORDER BY {_KM_SQL}, b.station) AS INT) AS rank
              FROM cities a, stations b),
complete AS (SELECT station FROM daily_weather WHERE time BETWEEN DATE '2009-12-01' AND DATE '2019-11-30' GROUP BY station
             HAVING least({', '.join(f'count(DISTINCT time) FILTER ({m} IS NOT NULL)' for m in MEASURES)}) / 3652 >= 0.8),
best AS (SELECT city_id, min(rank) AS rank FROM near WHERE rank <= 10 AND station IN (SELECT station FROM complete) GROUP BY city_id)
SELECT c.city_id, c.station AS current_station, n.station, n.rank, n.distance_km
FROM cities c LEFT JOIN best b ON b.city_id = c.city_id LEFT JOIN near n ON n.city_id = b.city_id AND n.rank = b.rank
"""
