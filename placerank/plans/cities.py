"""Comparisons of cities beside the ranking: crime, rents against incomes, and the cities
that no other one beats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placerank.operators.skyline import unbeaten
from placerank.plans.profile import Profile
from placerank.plans.scoring import METRICS, NORMALIZED_METRICS_SQL, normalized_metrics
from placerank.sources.tables import Tables


def score_crime_of(crime: DataFrame, cities: DataFrame) -> DataFrame:
    """Offences per 100,000 residents and year: ``city_id, violent_rate, property_rate, crime_rate``.

    Of an agency's reports for a month the last one counts, and none if that lacks a
    number.  Agencies without residents add their offences.
    """
    numbers = ["violent", "property", "population"]
    latest = crime.groupBy("agency_id", "month").agg(F.max(F.struct("reported_at", "city_id", *numbers)).alias("report")).select("report.*")
    totals = latest.dropna(subset=numbers).groupBy("city_id").agg(*[F.sum(c).alias(c) for c in numbers])
    rates = [F.try_divide(1_200_000 * F.col(c), F.col("population")).alias(f"{c}_rate") for c in numbers[:2]]
    return totals.join(cities.select("city_id").distinct(), "city_id", "left_semi").select("city_id", *rates).withColumn(
        "crime_rate", F.col("violent_rate") + F.col("property_rate")
    )


def score_crime(spark: SparkSession, root: str) -> DataFrame:
    """The crime rates of each city."""
    t = Tables(spark, root)
    return score_crime_of(t.crime, t.cities)


def rent_burden_of(listings: DataFrame, cities: DataFrame, zip_codes: DataFrame, income: DataFrame) -> DataFrame:
    """The share of a mean income that the median home takes, per city and number of bedrooms.

    Returns ``city_id, bedrooms, homes, median_rent, mean_income, rent_share``.  Rents are
    monthly prices above 100; incomes come in thousands of dollars.
    """
    rents = (
        listings.where("price > 100 AND bedrooms IS NOT NULL").join(cities.select("city_id", F.col("city").alias("site")), "site")
        .groupBy("city_id", "bedrooms").agg(F.count(F.lit(1)).alias("homes"), F.median("price").alias("median_rent"))
    )
    per_zip = income.where("agi IS NOT NULL").groupBy("zip").agg(F.sum("agi").alias("agi"), F.sum("returns").alias("returns"))
    incomes = per_zip.join(zip_codes.select("zip", "city_id"), "zip").groupBy("city_id").agg(
        F.try_divide(1_000 * F.sum("agi"), F.sum("returns")).alias("mean_income")
    )
    share = F.when(F.col("mean_income") > 0, 12 * F.col("median_rent") / F.col("mean_income"))
    return rents.join(incomes, "city_id", "left").select("city_id", "bedrooms", "homes", "median_rent", "mean_income", share.alias("rent_share"))


def rent_burden(spark: SparkSession, root: str) -> DataFrame:
    """Where a home takes the smallest share of what people earn."""
    t = Tables(spark, root)
    return rent_burden_of(t.listings, t.cities, t.zip_codes, t.income)


def unbeaten_cities(spark: SparkSession, root: str, profile: Profile = Profile()) -> DataFrame:
    """The cities that no other city beats on all six normalised metrics.

    Whatever someone's priorities are, one of these ranks first.  The priorities of
    ``profile`` play no part.
    """
    return unbeaten(normalized_metrics(spark, root, profile).select("city_id", "formatted_name", *METRICS), METRICS)


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB) over views named like the tables.
# ----------------------------------------------------------------------------

SCORE_CRIME_SQL = """
WITH latest AS (SELECT DISTINCT agency_id, month, city_id, violent, property, population FROM crime c
  WHERE reported_at = (SELECT max(reported_at) FROM crime d WHERE d.agency_id = c.agency_id AND d.month = c.month)),
rates AS (SELECT city_id, 1200000 * sum(violent) / nullif(sum(population), 0) AS violent_rate,
                 1200000 * sum(property) / nullif(sum(population), 0) AS property_rate
          FROM latest WHERE violent IS NOT NULL AND property IS NOT NULL AND population IS NOT NULL
            AND city_id IN (SELECT city_id FROM cities) GROUP BY city_id)
SELECT *, violent_rate + property_rate AS crime_rate FROM rates
"""

RENT_BURDEN_SQL = """
WITH rents AS (SELECT c.city_id, bedrooms, count(*) AS homes, median(price) AS median_rent
               FROM listings l JOIN cities c ON l.site = c.city WHERE price > 100 AND bedrooms IS NOT NULL GROUP BY ALL),
incomes AS (SELECT city_id, 1000 * sum(agi) / nullif(sum(returns), 0) AS mean_income
            FROM income i JOIN zip_codes z ON i.zip = z.zip WHERE agi IS NOT NULL GROUP BY city_id)
SELECT r.*, mean_income, CASE WHEN mean_income > 0 THEN 12 * median_rent / mean_income END AS rent_share
FROM rents r LEFT JOIN incomes i ON r.city_id = i.city_id
"""

UNBEATEN_CITIES_SQL = f"""
WITH m AS ({NORMALIZED_METRICS_SQL})
SELECT * FROM m a WHERE NOT EXISTS (SELECT 1 FROM m b
  WHERE {' AND '.join(f'coalesce(b.{c}, 0) >= coalesce(a.{c}, 0)' for c in METRICS)}
    AND ({' OR '.join(f'coalesce(b.{c}, 0) > coalesce(a.{c}, 0)' for c in METRICS)}))
"""
