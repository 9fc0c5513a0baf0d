"""A mix of document sources in given proportions, by weighted fair queueing.

Every source is a queue of its documents in shuffled order, followed by the same
queue again for repeats.  A document's virtual finish time is the number of words
its queue has handed out by then over the words the source should give.  Merging
the queues by that time keeps the proportions at every point of the mix, and at
time 1 all sources have given their target, which is where the total budget ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placerank.llm.tables import read, repeated_keys, rows_with, saved, small

WORD = r"[^\x20\x09-\x0D]+"

#: Column that tells apart the rows of a repeated ``doc_id``.
COPY = "__copy"

#: Documents summed in one task when a queue's running total is built.
QUEUE_SLICE_ROWS = 5_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words each source should give: ``source, source_size, target``.

    ``sizes`` has ``source, source_size``.  Sources, by code point with null last,
    take ``weights`` in turn.  ``share`` times all words are dealt out by weight; a
    source gets at most ``most`` times its own size and the rest goes to the others
    by weight, until none is above.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    number = F.row_number().over(order) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (number % len(weights) + 1).cast("int"))
    weighted = sizes.withColumn("weight", weight).withColumn("ceiling", F.col("source_size") * F.lit(float(most)))
    # With the sources in the order in which they reach their ceiling, the level that
    # deals out everything is the highest one that any split into full and open gives.
    filling = Window.orderBy((F.col("ceiling") / F.col("weight")).asc(), F.col("source").asc_nulls_last())
    full = F.sum("ceiling").over(filling.rowsBetween(Window.unboundedPreceding, -1))
    still_open = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    levels = weighted.withColumn("level", (budget - F.coalesce(full, F.lit(0.0))) / still_open)
    target = F.least(F.col("ceiling"), F.max("level").over(everything) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def _queued(docs: DataFrame, weights: tuple[float, ...], share: float, most: float, seed: int) -> DataFrame:
    """Each document with its source's figures and the words of its queue up to and with it (``upto``)."""
    sized = saved(
        docs.where("doc_id is not null").select(
            "doc_id", F.col(COPY) if COPY in docs.columns else F.lit(0).cast("long").alias(COPY), F.col("source").cast("string").alias("source"),
            F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "sizes",
    )
    slices = 1 + sized.count() // QUEUE_SLICE_ROWS
    draw = F.xxhash64("doc_id", F.lit(seed))
    shuffled = sized.withColumn("draw", draw).withColumn(
        "slice", F.floor((F.col("draw") / F.lit(2.0**64) + 0.5) * slices)
    )
    totals = saved(shuffled.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")), "slices")
    targets = source_targets(totals.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, share, most)
    queue = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        totals.withColumn("before", F.coalesce(F.sum("slice_size").over(queue), F.lit(0)))
        .join(targets.withColumnRenamed("source", "__source"), F.col("source").eqNullSafe(F.col("__source")))
        .select(F.col("source").alias("__source"), F.col("slice").alias("__slice"), "before", "source_size", "target")
    )
    within = Window.partitionBy("source", "slice").orderBy("draw", "doc_id", COPY).rowsBetween(Window.unboundedPreceding, 0)
    return (
        shuffled.withColumn("within", F.sum("size").over(within))
        .join(small(saved(starts, "starts")), F.col("source").eqNullSafe(F.col("__source")) & (F.col("slice") == F.col("__slice")))
        .select("doc_id", COPY, "source", "size", "source_size", "target", (F.col("before") + F.col("within")).alias("upto"))
    )


def _taken_in(lap: Column) -> Column:
    """Whether the mix takes a document in the given lap of its queue (from 0).

    The document at a source's target goes in if at least half of it fits.
    """
    half_through = lap * F.col("source_size") + F.col("upto") - F.col("size") / 2
    return (F.col("size") > 0) & (half_through <= F.col("target"))


def mix_counts(
    docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5, most: int = 2, seed: int = 0
) -> DataFrame:
    """How many words the mix takes of every document, repeats counted.

    ``docs`` needs ``doc_id, text, source``.  Returns ``doc_id, size, source_size,
    target, taken, times, source``.  Documents go in whole, up to ``most``
    times, so a source's taken words differ from its target by half a document at
    most.  The order is drawn from ``doc_id`` and ``seed``: reruns agree.

    A null source is a source of its own.  Null and blank texts have size 0 and are
    taken 0 times.  Rows without a ``doc_id`` take no part; repeated rows count
    as documents of their own.
    """
    laps = [F.when(_taken_in(F.lit(lap)), 1).otherwise(0) for lap in range(most)]
    times = laps[0]
    for lap in laps[1:]:
        times = times + lap
    return (
        _queued(docs, weights, share, most, seed)
        .withColumn("times", times)
        .select("doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"), "times", "source")
    )


def _entries(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5, most: int = 2, seed: int = 0) -> DataFrame:
    """One row for each time the mix takes a row of ``docs``: ``doc_id, __copy, lap, finish_time``."""
    lap = F.explode(F.array(*[F.lit(k) for k in range(most)])).alias("lap")
    return (
        _queued(docs, weights, share, most, seed)
        .select("*", lap)
        .where(_taken_in(F.col("lap")))
        .select("doc_id", COPY, "lap", ((F.col("lap") * F.col("source_size") + F.col("upto")) / F.col("target")).alias("finish_time"))
    )


def mix_order(
    docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5, most: int = 2, seed: int = 0
) -> DataFrame:
    """The mix itself, in order: ``doc_id, lap, finish_time``, one row for each time a document is taken."""
    return _entries(docs, weights, share, most, seed).orderBy("finish_time", "doc_id", "lap").select("doc_id", "lap", "finish_time")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix in training order, repeats as repeated rows; columns stay as they are.

    Rows that repeat a ``doc_id`` are numbered first, so each meets only its own entries.
    """
    repeated = repeated_keys(docs, "doc_id")
    numbered = docs.withColumn(COPY, F.lit(0).cast("long"))
    if not repeated.isEmpty():
        copies = saved(rows_with(docs, "doc_id", repeated).withColumn(COPY, F.monotonically_increasing_id()), "copies")
        numbered = rows_with(numbered, "doc_id", repeated, keep=False).unionByName(copies)
    entries = saved(_entries(numbered, **options), "mix").select(
        F.col("doc_id").alias("__mixed_id"), F.col(COPY).alias("__mixed_copy"), F.col("lap").alias("__lap"), F.col("finish_time").alias("__time")
    )
    return (
        numbered.join(small(entries), (F.col("doc_id") == F.col("__mixed_id")) & (F.col(COPY) == F.col("__mixed_copy")))
        .orderBy("__time", "__mixed_id", "__mixed_copy", "__lap")
        .select(*docs.columns)
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents: weights 5, 2, 1 in turn, 150 % of all words, no document over twice."""
    return mix_counts(read(spark, folder, "documents"))
