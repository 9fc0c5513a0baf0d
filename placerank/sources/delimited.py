"""Delimited-text loads with declared or detected schemas, and table sinks.

A declared load reads every field as text on the full row width first, so a
row with a wrong field count is caught even when a later query would prune
columns (a pruned CSV scan stops seeing short rows).  Type conversion and the
required-column rule are then checked with built-in expressions in one
aggregation; any violation fails the load before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "false",
    "encoding": "UTF-8",
}
_CORRUPT = "_corrupt_record"


class LoadRejected(ValueError):
    """A declared load found rows that break the schema; nothing was written."""


def schema_of(spark: SparkSession, ddl: str) -> T.StructType:
    return spark.createDataFrame([], ddl).schema


def read_declared_csv(spark: SparkSession, path: str, ddl: str, required: list[str] | None = None) -> DataFrame:
    """Read ``path`` with the declared schema, failing on any violation.

    Violations: a wrong number of fields, a value that does not convert to
    its column's type, and an empty value in a required column (all columns
    are required unless ``required`` names a subset).  The error names every
    offending column.
    """
    schema = schema_of(spark, ddl)
    required = [f.name for f in schema.fields] if required is None else required
    text_schema = T.StructType(
        [T.StructField(f.name, T.StringType()) for f in schema.fields] + [T.StructField(_CORRUPT, T.StringType())]
    )
    raw = (
        spark.read.schema(text_schema)
        .options(**CSV_OPTIONS, mode="PERMISSIVE", columnNameOfCorruptRecord=_CORRUPT)
        .csv(path)
    )
    typed = {f.name: F.col(f.name).try_cast(f.dataType) for f in schema.fields}
    checks = [F.count_if(F.col(_CORRUPT).isNotNull()).alias("field count")]
    for f in schema.fields:
        empty = F.col(f.name).isNull() | (F.col(f.name) == "")
        bad = F.col(f.name).isNotNull() & (F.col(f.name) != "") & typed[f.name].isNull()
        if f.name in required:
            checks.append(F.count_if(empty).alias(f"{f.name} empty"))
        checks.append(F.count_if(bad).alias(f"{f.name} does not convert"))
    counts = raw.agg(*checks).first().asDict()
    broken = {k: v for k, v in counts.items() if v}
    if broken:
        detail = ", ".join(f"{k}: {v} row(s)" for k, v in broken.items())
        raise LoadRejected(f"load of {path} refused; offending columns - {detail}")
    return raw.select(*[typed[f.name].alias(f.name) for f in schema.fields])


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read header CSV with column types detected from the text."""
    return spark.read.options(**CSV_OPTIONS, inferSchema="true").csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as UTF-8 header CSV (no index column), replacing ``path``; outer white space stays."""
    as_it_is = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    df.write.mode("overwrite").options(**CSV_OPTIONS, **as_it_is).csv(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet table at ``path`` in full with ``df``; return the new table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
