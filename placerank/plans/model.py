"""A learned estimate of how well a city suits a person, for cities without survey data.

A full ranking needs each city's diversity, education and commutes, which come from
surveys.  Rents, incomes and weather are known wherever there are postings, tax returns
and a weather station.  The model learns from fully surveyed cities how far these three
metrics move the ranking score, and so estimates the score of any other city for every
preference profile.  A fifth of the cities is kept from learning to judge it on.

The estimate starts from the profile's typical score, its mean over the cities learned
from, which is also the plain guess that the model has to beat.  To it comes how far the
city's known metrics stand from their own typical values.  Weather counts more for
people who gave it priority, so each set of priority slots has a coefficient of its own.
Training is Spark ML's linear regression by normal equations, one pass over the rows.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placerank.plans.scoring import PROFILE_COLUMNS, PROFILE_METRIC_PREFIX, profile_city_metrics, profile_score
from placerank.workspace import written

SLOTS = ("first", "second", "third")
RENT, INCOME, WEATHER = KNOWN = [f"{PROFILE_METRIC_PREFIX}{m}" for m in ("rental_score", "income_score", "weather")]


def held_out(city_id: str = "city_id"):
    """Whether a city is kept from learning, by a hash of its id: about every fifth one."""
    return F.pmod(F.xxhash64(city_id), F.lit(5)) == 0


def fit_features(rows: DataFrame, typical: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add the features of each (profile, city) row, and their names.

    ``typical`` has one row for each profile, so at most as many as the form allows.
    """
    def above_typical(metric: str):
        return F.col(metric) - F.col(f"typical_{metric}")

    features = {"x_rent": above_typical(RENT), "x_income": above_typical(INCOME), "x_weather": above_typical(WEATHER)}
    for n in range(1, len(SLOTS) + 1):
        for chosen in combinations(SLOTS, n):
            exactly = F.lit(True)
            for slot in SLOTS:
                exactly = exactly & ((F.col(slot) == "Weather") == F.lit(slot in chosen))
            features[f"x_weather_{'_'.join(chosen)}"] = F.when(exactly, above_typical(WEATHER)).otherwise(0.0)
    return rows.join(F.broadcast(typical), "profile").withColumns(features), list(features)


def train_fit_model(rows: DataFrame, features: list[str]) -> PipelineModel:
    """Learn how far the features move the score from the profile's typical one."""
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    regression = LinearRegression(featuresCol="features", labelCol="above_typical", predictionCol="predicted_above", solver="normal")
    return Pipeline(stages=[assembler, regression]).fit(rows.withColumn("above_typical", F.col("score") - F.col("typical_fit")))


def city_fit_model(spark: SparkSession, root: str) -> DataFrame:
    """Estimate the score of every city for every profile from its rents, incomes and weather.

    One row per profile and city: the nine profile values, ``city_id``, the full ranking
    ``score``, the estimate ``predicted_fit``, the plain guess ``typical_fit``, and
    ``held_out``, true for cities that neither of the two was learned from.
    """
    # A metric that is missing after all adds nothing to a score.
    known = [F.coalesce(m, F.lit(0.0)).alias(m) for m in KNOWN]
    rows = profile_city_metrics(spark, root).select(
        "profile", *PROFILE_COLUMNS, "city_id", *known, profile_score().alias("score"), held_out().alias("held_out")
    )
    rows = written(rows, "profile_cities")
    typical = rows.where("not held_out").groupBy("profile").agg(
        F.avg("score").alias("typical_fit"), *[F.avg(m).alias(f"typical_{m}") for m in KNOWN]
    )
    rows, features = fit_features(rows, written(typical, "typical"))
    model = train_fit_model(rows.where("not held_out"), features)
    return model.transform(rows).select(
        *PROFILE_COLUMNS, "city_id", "score", (F.col("typical_fit") + F.col("predicted_above")).alias("predicted_fit"), "typical_fit", "held_out"
    )


def errors(predictions: DataFrame) -> DataFrame:
    """Root mean squared errors of the estimate and of the plain guess: ``held_out, model_error, guess_error``."""
    def error(guess: str):
        return F.sqrt(F.avg(F.pow(F.col(guess) - F.col("score"), 2)))

    return predictions.groupBy("held_out").agg(error("predicted_fit").alias("model_error"), error("typical_fit").alias("guess_error"))
