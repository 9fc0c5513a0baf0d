"""Shared table steps: saved intermediate results, checked broadcasts, keyed filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placerank.workspace import written

#: Up to this many rows of two or three numbers (about 32 MB) are sent to every executor.
BROADCAST_ROWS = 1_000_000

saved = written


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a saved narrow table for broadcast if it has at most ``rows`` rows.

    A larger one is returned as it is, and Spark joins it by shuffling.
    """
    return F.broadcast(df) if df.count() <= rows else df


def rows_with(df: DataFrame, key: str, keys: DataFrame, keep: bool = True) -> DataFrame:
    """Rows of ``df`` whose ``key`` is (or with ``keep=False`` is not) in the first column of ``keys``."""
    ids = small(keys.select(F.col(keys.columns[0]).alias("__wanted_key")))
    return df.join(ids, df[key] == F.col("__wanted_key"), "left_semi" if keep else "left_anti")


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """The keys that more than one row of ``df`` has."""
    return saved(df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("rows")).where("rows > 1").select(key), "repeated")


def one_row_each(df: DataFrame, key: str) -> DataFrame:
    """Keep a single row of each ``key``; rows without one stay.  Only repeated rows are shuffled."""
    repeated = repeated_keys(df, key)
    if repeated.isEmpty():
        return df
    return rows_with(df, key, repeated, keep=False).unionByName(rows_with(df, key, repeated).dropDuplicates([key]))
