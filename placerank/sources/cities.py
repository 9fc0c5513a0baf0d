"""The city dimension, loaded from delimited text with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placerank.sources.delimited import read_declared_csv, replace_table
from placerank.sources.tables import SCHEMAS


def load_cities(spark: SparkSession, csv_path: str, table: str) -> DataFrame:
    """Load the city table from header CSV at ``csv_path`` into ``table``.

    Every column is required.  A wrong field count, a value that does not
    convert or an empty field fails the whole load (naming the offending
    columns) and leaves ``table`` untouched; otherwise the table is replaced
    in full and returned.
    """
    rows = read_declared_csv(spark, csv_path, SCHEMAS["cities"])
    return replace_table(rows, table)
