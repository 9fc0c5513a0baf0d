"""Seasonal climatology from daily station readings.

The pipeline reads every station's daily readings in one scan (the date
window is pushed into the Parquet reader), aggregates twice - per station and
season of each year, then per station and season name across years - and
joins the small per-station result to the city table last.  Aggregations are
partial-then-final, so a station with a very large share of the readings never
lands in a single task unaggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placerank.functions.numeric import round_half_even
from placerank.functions.seasons import season_name, season_start
from placerank.operators.nearest import nearest_stations as nearest_stations_of
from placerank.sources.delimited import read_inferred_csv, replace_table, write_csv
from placerank.sources.tables import SCHEMAS, Tables
from placerank.workspace import new_run_dir

DEFAULT_START = "2009-12-01"
DEFAULT_END = "2019-11-30"
READING_COLUMNS = ["station", "time", "tavg", "tmin", "tmax", "prcp"]
MEASURES = ["tavg", "tmin", "tmax", "prcp"]
MICROS_PER_DAY = 86_400_000_000


# ----------------------------------------------------------------------------
# DataFrame-level steps
# ----------------------------------------------------------------------------

def clean_daily_of(daily: DataFrame) -> DataFrame:
    """Readings with both station and day, reduced to the six reading columns."""
    return daily.where(F.col("station").isNotNull() & F.col("time").isNotNull()).select(*READING_COLUMNS)


def in_window(daily: DataFrame, start: str, end: str) -> DataFrame:
    """Readings whose day lies in ``[start, end]``; the bounds reach the scan."""
    return daily.where(F.col("time").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))


def station_coverage_of(daily: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """The share of each season's days that a station has readings for.

    One row per station with a reading in ``[start, end]`` and season that the window
    touches: ``days`` of the season inside the window, and the shares of them with
    any reading and with a mean temperature.  A repeated or revised day counts once.
    """
    readings = in_window(clean_daily_of(daily), start, end)
    by_day = readings.groupBy("station", "time").agg(F.count("tavg").alias("with_tavg"))
    counted = by_day.groupBy("station", season_start("time").alias("season_start")).agg(
        F.count(F.lit(1)).alias("read"), F.count_if(F.col("with_tavg") > 0).alias("with_tavg")
    )
    # One entry per station from here on: the seasons are filled in from the calendar.
    by_station = counted.groupBy("station").agg(
        F.map_from_entries(F.collect_list(F.struct("season_start", F.struct("read", "with_tavg")))).alias("counts")
    )
    first, last = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    seasons = F.sequence(season_start(first), season_start(last), F.expr("interval 3 months"))
    begun = F.col("season_start")
    days = F.datediff(F.least(F.add_months(begun, 3), F.date_add(last, 1)), F.greatest(begun, first))

    def share(part: str):
        return F.coalesce(F.try_element_at("counts", begun)[part], F.lit(0)) / F.col("days")

    return by_station.select("station", "counts", F.explode(seasons).alias("season_start")).withColumn("days", days).select(
        "station", "season_start", season_name("season_start").alias("season"), "days",
        share("read").alias("reading_share"), share("with_tavg").alias("tavg_share"),
    )


def station_coverage(spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """How complete each station's record is in each season, to tell normals that rest on few days."""
    return station_coverage_of(Tables(spark, root).daily_weather, start, end)


def season_year_stats_of(readings: DataFrame) -> DataFrame:
    """Per station and season of each year: first day, mean of the daily
    means, lowest minimum, highest maximum and total precipitation (0.0 when
    every precipitation reading is missing)."""
    return (
        readings.withColumn("season_start", season_start("time"))
        .groupBy("station", "season_start")
        .agg(
            F.min("time").alias("first_time"),
            F.avg("tavg").alias("tavg"),
            F.min("tmin").alias("tmin"),
            F.max("tmax").alias("tmax"),
            F.coalesce(F.sum("prcp"), F.lit(0.0)).alias("prcp"),
        )
        .select(
            "station", "season_start", season_name("season_start").alias("season"),
            "first_time", "tavg", "tmin", "tmax", "prcp",
        )
    )


def station_season_normals_of(season_years: DataFrame) -> DataFrame:
    """Unweighted mean over years of each station's season-year statistics.

    ``tmin``/``tmax`` normals are therefore means of seasonal extremes, and a
    year with few readings weighs as much as a full one.
    """
    return season_years.groupBy("station", "season").agg(
        *[F.avg(m).alias(m) for m in MEASURES], F.count(F.lit(1)).alias("years")
    )


def late_readings_of(daily: DataFrame) -> DataFrame:
    """Per station and season, the readings that landed after the season had closed.

    A season closes when the next one begins, at midnight.  ``mean_days_late`` and
    ``max_days_late`` tell how long after that they landed, in days with fractions.
    Times are compared in UTC, whatever the session's time zone.
    """
    begun = season_start("time")
    closed = F.unix_date(F.add_months(begun, 3)).cast("long") * F.lit(MICROS_PER_DAY)
    late = (
        daily.where(F.col("station").isNotNull() & F.col("time").isNotNull())
        .select("station", begun.alias("season_start"), (F.unix_micros("loaded_at") - closed).alias("late"))
        .where(F.col("late") >= 0)
    )
    days = F.col("late") / F.lit(MICROS_PER_DAY)
    return late.groupBy("station", "season_start").agg(
        F.count(F.lit(1)).alias("late_readings"), F.avg(days).alias("mean_days_late"), F.max(days).alias("max_days_late")
    ).select("station", "season_start", season_name("season_start").alias("season"), "late_readings", "mean_days_late", "max_days_late")


def climatology_of(daily: DataFrame, cities: DataFrame, start: str, end: str) -> DataFrame:
    """Per city and season, its station's normals rounded half-to-even to 2 places."""
    normals = station_season_normals_of(season_year_stats_of(in_window(clean_daily_of(daily), start, end)))
    return normals.join(cities.select("city", "station"), "station").select(
        "city", "season", *[round_half_even(m, 2).alias(m) for m in MEASURES]
    )


# ----------------------------------------------------------------------------
# Jobs over a folder of tables
# ----------------------------------------------------------------------------

def scan_daily_range(
    spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
    stations: list[str] | None = None,
) -> DataFrame:
    """Daily readings of chosen stations (default: every city's station) in a window.

    Repeated and revised readings are all kept.
    """
    t = Tables(spark, root)
    daily = in_window(t.daily_weather, start, end).select(*READING_COLUMNS)
    if stations is not None:
        return daily.where(F.col("station").isin(list(stations)))
    chosen = t.cities.select("station").distinct()
    return daily.join(chosen, "station", "left_semi").select(*READING_COLUMNS)


def clean_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily readings without the dummy rows that lack a station or a day."""
    return clean_daily_of(Tables(spark, root).daily_weather)


def season_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Every clean reading tagged with its season and the season's first day."""
    d = clean_daily(spark, root)
    return d.select("station", "time", season_start("time").alias("season_start")).withColumn(
        "season", season_name("season_start")
    )


def season_year_stats(spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Season-of-year statistics per station within the window."""
    return season_year_stats_of(in_window(clean_daily(spark, root), start, end))


def station_season_normals(
    spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Seasonal normals of every station within the window (not rounded)."""
    return station_season_normals_of(season_year_stats(spark, root, start, end))


def climatology(spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Per-city seasonal normals, the content of the weather table (not written)."""
    t = Tables(spark, root)
    return climatology_of(t.daily_weather, t.cities, start, end)


def build_climatology(
    spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END, out_dir: str | None = None
) -> DataFrame:
    """Compute the per-city climatology, replace the weather table with it and
    write it as header CSV.

    ``out_dir`` (default: a fresh folder under the session's work folder)
    receives ``weather/`` (the table, Parquet) and ``weather_csv/``.  The
    table is written first and the CSV is written from it, so the daily
    readings are aggregated once.  Returns the written table.
    """
    out_dir = out_dir or new_run_dir(spark, "climatology")
    table = replace_table(climatology(spark, root, start, end), f"{out_dir}/weather")
    write_csv(table, f"{out_dir}/weather_csv")
    return table


def late_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings that landed after their season had closed, per station and season."""
    return late_readings_of(Tables(spark, root).daily_weather)


def publish_weather_table(
    spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
    out_dir: str | None = None, table: str | None = None,
) -> DataFrame:
    """Write the climatology as header CSV, then reload the weather table from
    that file with detected types, replacing the table in full.

    ``table`` is the weather table's folder (default ``out_dir/weather``).
    Detected types are conformed to the table's declared types (a column
    that is empty throughout would otherwise be detected as text).
    """
    out_dir = out_dir or new_run_dir(spark, "publish_weather")
    csv_path = f"{out_dir}/weather_csv"
    write_csv(climatology(spark, root, start, end), csv_path)
    reloaded = read_inferred_csv(spark, csv_path)
    declared = spark.createDataFrame([], SCHEMAS["weather"]).schema
    if not set(declared.fieldNames()) <= set(reloaded.columns):
        reloaded = spark.createDataFrame([], declared)
    conformed = reloaded.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])
    return replace_table(conformed, table or f"{out_dir}/weather")


def nearest_stations(spark: SparkSession, root: str, cnt: int = 10) -> DataFrame:
    """For every city, its ``cnt`` nearest weather stations, nearest first."""
    t = Tables(spark, root)
    return nearest_stations_of(t.cities.select("city_id", "lat", "lon"), ["city_id"], t.stations, cnt)


def nth_nearest_station(spark: SparkSession, root: str, seq_no: int = 0, cnt: int = 10) -> DataFrame:
    """For every city, the zero-based ``seq_no``-th of its ``cnt`` nearest stations."""
    if not 0 <= seq_no < cnt:
        return nearest_stations(spark, root, cnt).where(F.lit(False)).select("city_id", "station", "distance_km")
    return (
        nearest_stations(spark, root, cnt)
        .where(F.col("rank") == seq_no + 1)
        .select("city_id", "station", "distance_km")
    )


def climatology_by_nearest_station(
    spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Seasonal normals per city from the station nearest to it, rounded to 2 places."""
    t = Tables(spark, root)
    nearest = nearest_stations_of(t.cities.select("city_id", "lat", "lon"), ["city_id"], t.stations, 1)
    chosen = nearest.join(t.cities.select("city_id", "city"), "city_id").select("city", "station")
    daily = in_window(clean_daily_of(t.daily_weather), start, end).join(
        chosen.select("station").distinct(), "station", "left_semi"
    )
    normals = station_season_normals_of(season_year_stats_of(daily))
    return chosen.join(normals, "station").select(
        "city", "season", "station", *[round_half_even(m, 2).alias(m) for m in MEASURES]
    )


def listing_nearest_station(spark: SparkSession, root: str) -> DataFrame:
    """The nearest weather station of every geotagged stored listing.

    The search runs once per distinct coordinate pair, then joins back to the
    listings, so repeated coordinates cost nothing extra.  ``(0.0, 0.0)`` marks
    a listing without a geotag.
    """
    t = Tables(spark, root)
    tagged = t.listings.select("id", "site", "latitude", "longitude").where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & ~((F.col("latitude") == 0.0) & (F.col("longitude") == 0.0))
    )
    points = tagged.select("latitude", "longitude").distinct()
    nearest = nearest_stations_of(points, ["latitude", "longitude"], t.stations, 1, lat="latitude", lon="longitude")
    return tagged.join(nearest, ["latitude", "longitude"]).select("id", "site", "station", "distance_km")


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above, over views named like the tables.
# ----------------------------------------------------------------------------

_SEASON_START_SQL = "CAST(date_trunc('quarter', time + INTERVAL 1 MONTH) - INTERVAL 1 MONTH AS DATE)"
_SEASON_NAME_SQL = (
    "CASE month({s}) WHEN 12 THEN 'Winter' WHEN 3 THEN 'Spring' WHEN 6 THEN 'Summer' "
    "WHEN 9 THEN 'Fall' END"
)

CLEAN_DAILY_SQL = """
SELECT station, time, tavg, tmin, tmax, prcp FROM daily_weather
WHERE station IS NOT NULL AND time IS NOT NULL
"""

SCAN_DAILY_RANGE_SQL = """
SELECT station, time, tavg, tmin, tmax, prcp FROM daily_weather
WHERE time BETWEEN DATE '2009-12-01' AND DATE '2019-11-30'
  AND station IN (SELECT station FROM cities)
"""

SEASON_BUCKETS_SQL = f"""
SELECT station, time, season_start, {_SEASON_NAME_SQL.format(s='season_start')} AS season
FROM (SELECT station, time, {_SEASON_START_SQL} AS season_start FROM daily_weather
      WHERE station IS NOT NULL AND time IS NOT NULL)
"""

SEASON_YEAR_STATS_SQL = f"""
SELECT station, season_start, {_SEASON_NAME_SQL.format(s='season_start')} AS season,
       min(time) AS first_time, avg(tavg) AS tavg, min(tmin) AS tmin, max(tmax) AS tmax,
       coalesce(sum(prcp), 0.0) AS prcp
FROM (SELECT *, {_SEASON_START_SQL} AS season_start FROM daily_weather
      WHERE station IS NOT NULL AND time IS NOT NULL
        AND time BETWEEN DATE '2009-12-01' AND DATE '2019-11-30')
GROUP BY station, season_start
"""

STATION_SEASON_NORMALS_SQL = f"""
SELECT station, season, avg(tavg) AS tavg, avg(tmin) AS tmin, avg(tmax) AS tmax,
       avg(prcp) AS prcp, count(*) AS years
FROM ({SEASON_YEAR_STATS_SQL})
GROUP BY station, season
"""

BUILD_CLIMATOLOGY_SQL = f"""
SELECT c.city, n.season,
       round_even(n.tavg * 100, 0) / 100 AS tavg, round_even(n.tmin * 100, 0) / 100 AS tmin,
       round_even(n.tmax * 100, 0) / 100 AS tmax, round_even(n.prcp * 100, 0) / 100 AS prcp
FROM ({STATION_SEASON_NORMALS_SQL}) n JOIN cities c ON n.station = c.station
"""

_HAVERSINE_SQL = (
    "2 * 6371.0 * asin(sqrt(least(1.0, greatest(0.0, "
    "pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
    "* pow(sin(radians({lon2} - {lon1}) / 2), 2)))))"
)

NEAREST_STATIONS_SQL = f"""
SELECT city_id, rank, station, distance_km FROM (
  SELECT c.city_id, s.station,
         {_HAVERSINE_SQL.format(lat1='c.lat', lon1='c.lon', lat2='s.lat', lon2='s.lon')} AS distance_km,
         CAST(row_number() OVER (PARTITION BY c.city_id ORDER BY
           {_HAVERSINE_SQL.format(lat1='c.lat', lon1='c.lon', lat2='s.lat', lon2='s.lon')}, s.station) AS INT) AS rank
  FROM cities c, stations s)
WHERE rank <= 10
"""

NTH_NEAREST_STATION_SQL = f"""
SELECT city_id, station, distance_km FROM ({NEAREST_STATIONS_SQL}) WHERE rank = 1
"""

CLIMATOLOGY_BY_NEAREST_STATION_SQL = f"""
SELECT c.city, n.season, n.station,
       round_even(n.tavg * 100, 0) / 100 AS tavg, round_even(n.tmin * 100, 0) / 100 AS tmin,
       round_even(n.tmax * 100, 0) / 100 AS tmax, round_even(n.prcp * 100, 0) / 100 AS prcp
FROM ({NTH_NEAREST_STATION_SQL}) ns
JOIN cities c ON c.city_id = ns.city_id
JOIN ({STATION_SEASON_NORMALS_SQL}) n ON n.station = ns.station
"""

LISTING_NEAREST_STATION_SQL = f"""
SELECT id, site, station, distance_km FROM (
  SELECT l.id, l.site, s.station,
         {_HAVERSINE_SQL.format(lat1='l.latitude', lon1='l.longitude', lat2='s.lat', lon2='s.lon')} AS distance_km,
         row_number() OVER (PARTITION BY l.rid ORDER BY
           {_HAVERSINE_SQL.format(lat1='l.latitude', lon1='l.longitude', lat2='s.lat', lon2='s.lon')}, s.station) AS rn
  FROM (SELECT *, row_number() OVER () AS rid FROM listings) l, stations s
  WHERE l.latitude IS NOT NULL AND l.longitude IS NOT NULL
    AND NOT (l.latitude = 0.0 AND l.longitude = 0.0))
WHERE rn = 1
"""
