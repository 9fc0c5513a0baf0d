"""Shared work folders for written intermediate tables, checkpoints and job outputs.

On a cluster every executor must see these folders, so they live under the
folder the session names in ``spark.checkpoint.dir``.  When that setting is
absent the jobs fall back to a folder under ``spark.sql.warehouse.dir``, which
is the session's own location for managed tables; on a cluster it must not be a local one.  Nothing here uses a
machine-local temporary folder.

Intermediate tables and checkpoints are deleted when the session's JVM ends; the
folders of job outputs stay.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The folder that holds this library's checkpoints and written tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if warehouse.startswith("file:") and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = warehouse.rstrip("/") + "/_placerank"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder; return it."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = shared_root(spark)
    spark.sparkContext.setCheckpointDir(root + "/checkpoints")
    # Spark makes a folder of its own for this session below the one it is given.
    _delete_at_exit(spark, spark.sparkContext.getCheckpointDir())
    return spark.sparkContext.getCheckpointDir()


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path for one run of a job (not created here)."""
    return f"{shared_root(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


def _delete_at_exit(spark: SparkSession, path: str) -> None:
    """Have the session's JVM delete ``path``, an existing folder that this run made, when it ends."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used for small, reused intermediate tables (one row per city, per level of
    a search) so later stages neither recompute the heavy scans nor depend on
    executors that may be lost.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write an intermediate table as Parquet to a fresh work folder and read it back.

    Later steps then read finished files, so losing an executor costs them nothing.
    The folder lasts as long as the session's JVM.  ``options`` are those of the Parquet writer.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.options(**options).parquet(path)
    _delete_at_exit(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
