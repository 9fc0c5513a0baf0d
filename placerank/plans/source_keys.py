"""Keys on which the ranking's sources fail to meet.

The ranking joins its sources on city names, city ids, postal areas and stations, and
a key that one side lacks simply drops out.  This report names those keys, so that a
misspelt city or a source with gaps is seen.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placerank.sources.tables import read_table

#: The column pairs that the ranking joins.
JOINED_KEYS = (
    ("listings.site", "cities.city"),
    ("demographics.city", "cities.city"),
    ("zip_codes.city_id", "cities.city_id"),
    ("income.zip", "zip_codes.zip"),
    ("daily_weather.station", "cities.station"),
)


def _rows_per_value(spark: SparkSession, root: str, name: str) -> DataFrame:
    table, column = name.split(".")
    values = read_table(spark, root, table).select(F.col(column).cast("string").alias("value"))
    return values.where(F.col("value").isNotNull()).groupBy("value").agg(F.count(F.lit(1)).alias(name))


def unmatched_source_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per joined column pair and direction, the values that the other column lacks.

    Returns ``source, target, value, row_count``, the last being the number of source
    rows with the value.  Text must be equal to the letter; nulls are no values.
    """
    def unmatched(left: str, right: str) -> DataFrame:
        met = _rows_per_value(spark, root, left).join(_rows_per_value(spark, root, right), "value", "full")
        on_left = F.col(f"`{left}`").isNotNull()
        return met.where(F.col(f"`{left}`").isNull() | F.col(f"`{right}`").isNull()).select(
            F.when(on_left, F.lit(left)).otherwise(F.lit(right)).alias("source"),
            F.when(on_left, F.lit(right)).otherwise(F.lit(left)).alias("target"),
            "value",
            F.coalesce(F.col(f"`{left}`"), F.col(f"`{right}`")).alias("row_count"),
        )

    return reduce(DataFrame.unionByName, [unmatched(left, right) for left, right in JOINED_KEYS])


UNMATCHED_SOURCE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{source}' AS source, '{target}' AS target, CAST({source} AS VARCHAR) AS value, count(*) AS row_count\n"
    f"FROM {source.split('.')[0]} WHERE {source} IS NOT NULL AND {source} NOT IN "
    f"(SELECT {target} FROM {target.split('.')[0]} WHERE {target} IS NOT NULL) GROUP BY {source}"
    for pair in JOINED_KEYS
    for source, target in (pair, pair[::-1])
)
