"""Rankings for the preference forms that people have submitted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placerank.plans.profile import BEDROOMS, COMMUTE_COLUMNS, LEVEL_PREFERENCES, PRIORITY_COLUMNS, TEMPERATURE_PREFERENCES
from placerank.plans.scoring import PROFILE_COLUMNS, PROFILE_RANGE, profile_city_metrics, profile_number, profile_score
from placerank.sources.tables import Tables
from placerank.workspace import new_run_dir, written

OFFERED = {
    "bedrooms": BEDROOMS, "commute": tuple(COMMUTE_COLUMNS), "summer": TEMPERATURE_PREFERENCES, "winter": TEMPERATURE_PREFERENCES,
    "diversity": LEVEL_PREFERENCES, "education": LEVEL_PREFERENCES,
    "first": tuple(PRIORITY_COLUMNS), "second": tuple(PRIORITY_COLUMNS), "third": tuple(PRIORITY_COLUMNS),
}


def failed_choices_of(submissions: DataFrame) -> DataFrame:
    """The submissions with ``failed``: the columns that are empty or hold a value the form doesn't offer."""
    fails = [F.when(~F.coalesce(F.col(c).isin(*OFFERED[c]), F.lit(False)), F.lit(c)) for c in PROFILE_COLUMNS]
    return submissions.withColumn("failed", F.array_compact(F.array(*fails)))


def rank_submitted_profiles(
    spark: SparkSession, root: str, rejects: str | None = None, broadcast_max_rankings: int = 200_000
) -> DataFrame:
    """Every city ranked for each submitted form: ``submission_id, city_id, formatted_name, score, position``.

    Each profile is ranked once, however many people submitted it, and its ranking is
    kept as one row.  Up to ``broadcast_max_rankings`` ranked cities go to every executor, so that a
    profile that many people share costs no shuffle.  Forms that can't be ranked are written
    to ``rejects`` (default: a fresh work folder) with the names of their failing columns.
    """
    t = Tables(spark, root)
    checked = failed_choices_of(t.submissions)
    rejected = checked.where(F.size("failed") > 0).select("submission_id", "submitted_at", "failed")
    rejected.write.mode("overwrite").parquet(rejects or new_run_dir(spark, "submission_rejects"))
    valid = checked.where(F.size("failed") == 0).select("submission_id", profile_number().cast("long").alias("profile"))

    scored = profile_city_metrics(spark, root, valid).select(
        PROFILE_RANGE, F.col("profile").cast("long").alias("profile"), "city_id", profile_score().alias("score")
    )
    best_first = Window.partitionBy(PROFILE_RANGE, "profile").orderBy(F.desc("score"), "city_id")
    named = scored.withColumn("position", F.row_number().over(best_first)).join(t.cities.select("city_id", "formatted_name"), "city_id", "left")
    rankings = written(
        named.groupBy("profile").agg(F.collect_list(F.struct("city_id", "formatted_name", "score", "position")).alias("ranking")), "rankings"
    )
    ranked_cities = rankings.agg(F.coalesce(F.sum(F.size("ranking")), F.lit(0))).first()[0]
    small = F.broadcast(rankings) if ranked_cities <= broadcast_max_rankings else rankings
    return valid.join(small, "profile").select("submission_id", F.inline("ranking"))
