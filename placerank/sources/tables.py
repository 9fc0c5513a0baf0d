"""Declared schemas of the input tables and a reader that applies them.

Every table is stored as Parquet named ``<table>.parquet`` inside one folder.
Reading with the declared schema keeps the jobs independent of whatever extra
columns a delivery carries, and lets Catalyst prune columns and push filters
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared column types of every table the jobs read, in DDL form.
SCHEMAS: dict[str, str] = {
    "cities": (
        "city_id BIGINT, city STRING, lat DOUBLE, lon DOUBLE, station STRING, "
        "formatted_name STRING"
    ),
    "demographics": (
        "city STRING, diversity DOUBLE, education DOUBLE, drove DOUBLE, "
        "transit DOUBLE, walked DOUBLE, other DOUBLE"
    ),
    "stations": (
        "station STRING, name STRING, region STRING, lat DOUBLE, lon DOUBLE, "
        "elevation DOUBLE, daily_start DATE, daily_end DATE"
    ),
    "daily_weather": (
        "station STRING, time DATE, tavg DOUBLE, tmin DOUBLE, tmax DOUBLE, "
        "prcp DOUBLE, snow DOUBLE, wspd DOUBLE, loaded_at TIMESTAMP"
    ),
    "searches": (
        "search_id BIGINT, site STRING, area STRING, category STRING, "
        "sort_by STRING, `limit` INT"
    ),
    "listing_feed": (
        "id STRING, repost_of STRING, name STRING, url STRING, datetime STRING, "
        "last_updated STRING, price STRING, `where` STRING, has_image BOOLEAN, "
        "geotag ARRAY<DOUBLE>, site STRING, area STRING, category STRING, "
        "fetched_at TIMESTAMP"
    ),
    "listing_pages": "url STRING, fetched_at TIMESTAMP, html STRING",
    "listings": (
        "id BIGINT, repost_of BIGINT, name STRING, url STRING, create_date STRING, "
        "last_updated STRING, price DOUBLE, has_image BOOLEAN, latitude DOUBLE, "
        "longitude DOUBLE, site STRING, bedrooms BIGINT, square_feet BIGINT"
    ),
    "zip_codes": "zip BIGINT, city_id BIGINT, state STRING",
    "income": "zip BIGINT, bracket STRING, agi DOUBLE, returns BIGINT",
    "submissions": (
        "submission_id BIGINT, submitted_at TIMESTAMP, bedrooms BIGINT, commute STRING, summer STRING, winter STRING, "
        "diversity STRING, education STRING, first STRING, second STRING, third STRING"
    ),
    "crime": (
        "agency_id BIGINT, city_id BIGINT, month DATE, violent BIGINT, property BIGINT, population BIGINT, "
        "reported_at TIMESTAMP"
    ),
    "weather": (
        "city STRING, season STRING, tavg DOUBLE, tmin DOUBLE, tmax DOUBLE, "
        "prcp DOUBLE"
    ),
}

# The 13 columns of the stored listing table, in stored order.
LISTING_COLUMNS = [
    "id", "repost_of", "name", "url", "create_date", "last_updated", "price",
    "has_image", "latitude", "longitude", "site", "bedrooms", "square_feet",
]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor: ``Tables(spark, root).listings`` reads one table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
