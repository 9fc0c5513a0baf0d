"""Ordered selections: per-group top-k with a per-group limit, and global positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placerank.workspace import materialize


def first_of_subgroups(
    df: DataFrame, group: str, order: list[Column], limit: Column, most: int, salt_buckets: int, salt_of: list[str]
) -> DataFrame:
    """The first ``limit`` rows of every sub-group of every ``group``.

    ``most`` is the largest limit.  As a literal it lets Spark cut the rows before
    they are shuffled, so a task sends at most ``most`` rows of a sub-group.
    """
    subgroup = Window.partitionBy(group, "_salt").orderBy(*order)
    return (
        df.withColumn("_salt", F.pmod(F.xxhash64(*salt_of), F.lit(salt_buckets)))
        .withColumn("_r", F.row_number().over(subgroup))
        .where((F.col("_r") <= F.lit(most)) & (F.col("_r") <= limit))
        .drop("_r", "_salt")
    )


def top_k_per_group(
    df: DataFrame,
    group: str,
    order: list[Column],
    limit: Column,
    most: int,
    rank_col: str = "rank",
    salt_buckets: int = 32,
    salt_of: list[str] | None = None,
) -> DataFrame:
    """Keep the first ``limit`` rows of every ``group`` in ``order``; add ``rank_col``.

    ``limit`` is a column (each group may ask for a different number) and ``most``
    its largest value.  A hot group could hold a large share of all rows, so the
    selection runs in two rounds: rows are first spread over ``salt_buckets``
    sub-groups by a hash of ``salt_of`` and each sub-group keeps its own first
    ``limit`` rows; then the survivors (at most ``salt_buckets * limit`` per group)
    are ranked again within the group.  The global first ``limit`` rows of a group
    are always among its sub-groups' first ``limit`` rows, so the result is exact.

    Spark cuts rows before a shuffle only up to a configured limit, which is raised
    to ``most`` while the first round is computed.
    """
    conf, threshold = df.sparkSession.conf, "spark.sql.optimizer.windowGroupLimitThreshold"
    before = conf.get(threshold)
    conf.set(threshold, str(max(int(before), most)))
    try:
        survivors = materialize(first_of_subgroups(df, group, order, limit, most, salt_buckets, salt_of or df.columns))
    finally:
        conf.set(threshold, before)
    second_round = Window.partitionBy(group).orderBy(*order)
    return survivors.withColumn(rank_col, F.row_number().over(second_round)).where(F.col(rank_col) <= limit)


def global_position(df: DataFrame, order: list[Column], name: str = "position", kind: str = "int") -> DataFrame:
    """1-based position of every row of ``df`` in ``order``, a strict total
    order (end it with a unique key), without a single-partition window.

    Rows are range-partitioned and sorted by ``order`` (Spark samples the
    range bounds), tagged with their partition number and materialised, so
    the tagging is fixed.  Each partition numbers its own rows; the row count
    of every partition - one small row per partition, a table bounded by the
    partition count - gives the partitions' offsets, broadcast back by
    partition number.  ``kind`` is the type of the position; tables that can
    exceed two billion rows need ``bigint``.
    """
    spark = df.sparkSession
    tagged = materialize(df.orderBy(*order).withColumn("_part", F.spark_partition_id()))
    counts = sorted(tuple(r) for r in tagged.groupBy("_part").agg(F.count(F.lit(1))).collect())
    offsets, total = [], 0
    for part, n in counts:
        offsets.append((part, total))
        total += n
    offset_table = spark.createDataFrame(offsets, "_part INT, _offset BIGINT")
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return (
        tagged.join(F.broadcast(offset_table), "_part")
        .withColumn(name, (F.col("_offset") + local).cast(kind))
        .drop("_part", "_offset")
    )
