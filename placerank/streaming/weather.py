"""Season-of-year weather statistics maintained as daily readings land.

Readings are streamed in the order they land.  Each micro-batch adds its readings to
the statistics of the seasons they fall in, and writes the new statistics of those
seasons to a folder of its own (``changes/batch=<n>``, replaced as a unit).  There is no
watermark, because a reading may land a year late and must still update its season.

The current statistics are the latest change of every season.  Beside the mean, a change
holds the sum and the number of its readings, so later readings can be added to it.  A
micro-batch starts from the changes before it: a replayed one writes the same rows again,
and a restart, which resumes from the query's checkpoint, counts no row twice.  There is one
small row per station and season, so what a micro-batch starts from grows with the number of
stations and years, not with the readings.

Every ``compact_every`` micro-batches the current statistics are also written
as a snapshot (``snapshots/upto=<n>``), and readers take the latest snapshot
plus the changes after it, so reading the current statistics does not grow
with the life of the stream.  A replayed batch rewrites the same snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from placerank.functions.seasons import season_name, season_start
from placerank.plans.climate import DEFAULT_END, DEFAULT_START, clean_daily_of, in_window
from placerank.sources.tables import SCHEMAS

STAT_COLUMNS = ["station", "season_start", "season", "first_time", "tavg", "tmin", "tmax", "prcp"]
#: What a change holds beside the statistics: the sum and number of the daily means.
TOTALS = ["tavg_sum", "tavg_count"]
STORED_SCHEMA = (
    "station STRING, season_start DATE, season STRING, first_time DATE, tavg DOUBLE, tmin DOUBLE, tmax DOUBLE, "
    "prcp DOUBLE, tavg_sum DOUBLE, tavg_count BIGINT"
)


def updated_seasons(readings: DataFrame, before: DataFrame) -> DataFrame:
    """The statistics of every season that ``readings`` fall in, with those that ``before`` holds of it."""
    new = readings.select(
        "station", season_start("time").alias("season_start"), F.col("time").alias("first_time"), "tmin", "tmax", "prcp",
        F.col("tavg").alias("tavg_sum"), F.col("tavg").isNotNull().cast("bigint").alias("tavg_count"),
        F.lit(True).alias("_new"),
    )
    old = before.drop("season", "tavg").withColumn("_new", F.lit(False))
    seasons = new.unionByName(old).groupBy("station", "season_start").agg(
        F.min("first_time").alias("first_time"),
        F.min("tmin").alias("tmin"),
        F.max("tmax").alias("tmax"),
        F.coalesce(F.sum("prcp"), F.lit(0.0)).alias("prcp"),
        F.sum("tavg_sum").alias("tavg_sum"),
        F.sum("tavg_count").alias("tavg_count"),
        F.bool_or("_new").alias("_new"),
    )
    return (
        seasons.where("_new")
        .withColumn("season", season_name("season_start"))
        .withColumn("tavg", F.try_divide("tavg_sum", "tavg_count"))
        .select(*STAT_COLUMNS, *TOTALS)
    )


def run_weather_stream(
    spark: SparkSession,
    daily_dir: str,
    out_dir: str,
    checkpoint: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    max_files_per_trigger: int = 100,
    compact_every: int = 50,
) -> None:
    """Process every daily-reading file available in ``daily_dir`` and stop."""
    daily = (
        spark.readStream.schema(SCHEMAS["daily_weather"])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(daily_dir)
    )

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        if batch_id:
            before = stored_seasons(spark, out_dir, upto=batch_id - 1)
        else:
            before = spark.createDataFrame([], STORED_SCHEMA)
        changes = updated_seasons(in_window(clean_daily_of(batch), start, end), before)
        changes.write.mode("overwrite").parquet(f"{out_dir}/changes/batch={batch_id}")
        if compact_every and (batch_id + 1) % compact_every == 0:
            snapshot = stored_seasons(spark, out_dir, upto=batch_id)
            snapshot.write.mode("overwrite").parquet(f"{out_dir}/snapshots/upto={batch_id}")

    query = (
        daily.writeStream.foreachBatch(write_changes)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def stored_seasons(spark: SparkSession, out_dir: str, upto: int | None = None) -> DataFrame:
    """The latest change of every station and season (up to and including micro-batch ``upto`` when given)."""
    columns = [*STAT_COLUMNS, *TOTALS]
    changes = spark.read.schema(f"{STORED_SCHEMA}, batch BIGINT").parquet(f"{out_dir}/changes")
    if upto is not None:
        changes = changes.where(F.col("batch") <= upto)
    snapshots = _read_if_present(spark, f"{out_dir}/snapshots")
    if snapshots is not None:
        if upto is not None:
            snapshots = snapshots.where(F.col("upto") < upto)
        last = snapshots.agg(F.max("upto")).first()[0]
        if last is not None:
            base = snapshots.where(F.col("upto") == last).select(*columns, F.col("upto").alias("batch"))
            changes = base.unionByName(changes.where(F.col("batch") > last).select(*columns, "batch"))
    latest = changes.groupBy("station", "season_start").agg(
        F.max_by(F.struct(*[c for c in columns if c not in ("station", "season_start")]), "batch").alias("s")
    )
    return latest.select("station", "season_start", "s.*").select(*columns)


def current_season_year_stats(spark: SparkSession, out_dir: str, upto: int | None = None) -> DataFrame:
    """Latest statistics of every station and season written by the stream
    (up to and including micro-batch ``upto`` when given)."""
    return stored_seasons(spark, out_dir, upto).select(*STAT_COLUMNS)
