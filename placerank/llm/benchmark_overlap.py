"""Passages of test sets inside documents, found by spaced seeds.

A seed is a hash of some words of a short window; a fixed mask says which, so the
others may differ.  Equal seeds of a test item and a document line the two up, and
the words around the hit are then compared one by one.  A changed word in a copied
passage therefore hides neither the seeds beside it nor the passage.

Many items may share a passage, such as a question's template.  A document meets only the
first item of each seed, and the others only if no passage has been found in it by then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placerank.llm.tables import read, rows_with, saved, small

#: Word positions that count (1) in a window.  Whichever ``MIN_PERCENT`` of ``MIN_WORDS``
#: words are equal, one of the masks meets only equal ones at some place.
MASKS = ("110100111", "111001011", "110111011")
SPAN = len(MASKS[0])

#: A copied passage: this many words in a row, this share of them equal.
MIN_WORDS = 13
MIN_PERCENT = 80
#: Items shorter than a passage must occur word for word, and those shorter than this
#: must be all that a document says.
MIN_ITEM_WORDS = 5


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words: lower-cased runs of letters and digits."""
    words = F.split(F.lower(text.cast("string")), r"[^\p{L}\p{N}]+")
    return F.transform(F.array_remove(words, ""), lambda w: F.xxhash64(w))


def seeds(texts: DataFrame, key: str) -> DataFrame:
    """One row per mask and window of each text: ``key, position, seed``.

    The generators are outer ones, or Spark would hash every text again for a filter
    on the generated arrays; texts without a window give a row with a null seed.
    """
    hashed = texts.select(F.col(key), word_hashes(F.col("text")).alias("words"))
    last = F.size("words") - SPAN
    windows = hashed.select(key, "words", F.explode_outer(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("position"))
    masked = [
        F.xxhash64(F.lit(n), *[F.get("words", F.col("position") + i) for i, used in enumerate(mask) if used == "1"])
        for n, mask in enumerate(MASKS)
    ]
    return windows.select(key, "position", F.explode_outer(F.when(F.col("position").isNotNull(), F.array(*masked))).alias("seed"))


def benchmark_passages(docs: DataFrame, tests: DataFrame) -> DataFrame:
    """Documents that hold a passage of a test item, one row per document and item.

    ``docs`` needs ``doc_id, text`` and ``tests`` needs ``item_id, text``.  A passage is
    a stretch of ``MIN_WORDS`` words of the item, of which ``MIN_PERCENT`` per cent
    or more stand at the same distance in the document, or a shorter item as a whole.
    Returns ``doc_id, item_id, item_start, doc_start, equal_words``: where the best such
    stretch begins, counted in words, and how many of its words are equal.

    No document with a passage is missed.  A passage that several items share is
    reported for one of them, so repeated items are found under their first id.  Case and
    punctuation don't matter.  Null and blank texts match nothing, nor does an empty table.
    Very long texts are searched whole.  Rows without an id take no part; repeated rows give
    one result.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    tests = tests.where("item_id is not null").select("item_id", "text")
    wanted = saved(seeds(tests, "item_id").where("seed is not null"), "seeds").withColumnRenamed("position", "item_position")
    firsts = saved(
        wanted.groupBy("seed").agg(F.min(F.struct("item_id", "item_position")).alias("first"), (F.count_distinct("item_id") > 1).alias("shared"))
        .select("seed", "first.*", "shared"),
        "first_items",
    )
    met = saved(
        seeds(docs, "doc_id").join(small(firsts), "seed")
        .select("doc_id", "item_id", (F.col("position") - F.col("item_position")).alias("shift"), *[F.when(F.col("shared"), F.col(c)).alias(c) for c in ("seed", "position")])
        .distinct(),
        "met",
    )
    found = saved(_confirmed(met.select("doc_id", "item_id", "shift").distinct(), docs, tests), "passages")
    undecided = rows_with(met.where("seed is not null"), "doc_id", found.select("doc_id").distinct(), keep=False)
    others = undecided.select("doc_id", "seed", "position").join(wanted, "seed").select(
        "doc_id", "item_id", (F.col("position") - F.col("item_position")).alias("shift")
    )
    more = _confirmed(saved(others.distinct(), "met"), docs, tests)
    return found.unionByName(more).unionByName(_whole_items(docs, tests))


def _confirmed(hits: DataFrame, docs: DataFrame, tests: DataFrame) -> DataFrame:
    """The best passage of each document and item that ``hits`` (``doc_id, item_id, shift``) line up."""
    doc_words = rows_with(docs, "doc_id", saved(hits.select("doc_id").distinct(), "found")).select("doc_id", word_hashes(F.col("text")).alias("doc_words"))
    item_words = tests.select("item_id", word_hashes(F.col("text")).alias("item_words"))
    places = F.sequence(F.lit(0), F.size("item_words") - 1)
    equal = F.transform(
        places, lambda i: F.when(F.get("item_words", i) == F.get("doc_words", F.when(i + F.col("shift") >= 0, i + F.col("shift"))), 1).otherwise(0)
    )
    starts = F.when(F.size("equal") >= MIN_WORDS, F.sequence(F.lit(1), F.size("equal") - MIN_WORDS + 1))
    stretches = F.transform(
        starts,
        lambda i: F.struct(F.aggregate(F.slice("equal", i, MIN_WORDS), F.lit(0), lambda a, x: a + x).alias("equal_words"), (-i).alias("back")),
    )
    return (
        hits.join(doc_words, "doc_id").join(item_words, "item_id")
        .select("doc_id", "item_id", "shift", equal.alias("equal"))
        .select("doc_id", "item_id", "shift", F.array_max(stretches).alias("best"))
        .where(F.col("best.equal_words") * 100 >= MIN_WORDS * MIN_PERCENT)
        .groupBy("doc_id", "item_id").agg(F.max(F.struct("best", (-F.col("shift")).alias("shift"))).alias("top"))
        .select(
            "doc_id", "item_id", (-F.col("top.best.back") - 1).alias("item_start"),
            (-F.col("top.best.back") - 1 - F.col("top.shift")).alias("doc_start"), F.col("top.best.equal_words").alias("equal_words"),
        )
    )


def _whole_items(docs: DataFrame, tests: DataFrame) -> DataFrame:
    """Documents that hold an item shorter than a passage, word for word; found by a hash of all its words."""
    short = tests.select("item_id", word_hashes(F.col("text")).alias("words")).where(F.size("words").between(1, MIN_WORDS - 1))
    items = saved(
        short.groupBy(F.size("words").alias("length"), F.xxhash64("words").alias("mark")).agg(F.min("item_id").alias("item_id")), "short_items"
    )
    lengths = [r.length for r in items.select("length").distinct().collect()]  # MIN_WORDS - 1 numbers at most
    hashed = docs.select("doc_id", word_hashes(F.col("text")).alias("words"))

    def stretches(n: int) -> Column:
        at = F.sequence(F.lit(0), F.size("words") - n)
        enough = F.size("words") >= n if n >= MIN_ITEM_WORDS else F.size("words") == n
        return F.when(enough, F.transform(at, lambda i: F.struct(F.lit(n).alias("length"), F.xxhash64(F.slice("words", i + 1, n)).alias("mark"), i.alias("doc_start"))))

    pieces = [stretches(n) for n in lengths]
    if not pieces:
        pieces = [F.lit(None).cast("array<struct<length:int,mark:bigint,doc_start:int>>")]
        hashed = hashed.limit(0)
    windows = hashed.select("doc_id", F.explode_outer(F.flatten(F.array_compact(F.array(*pieces)))).alias("w")).select("doc_id", "w.*")
    return windows.join(small(items), ["length", "mark"]).groupBy("doc_id", "item_id").agg(
        F.lit(0).alias("item_start"), F.min("doc_start").alias("doc_start"), F.first("length").alias("equal_words")
    )


def without_benchmark_passages(docs: DataFrame, tests: DataFrame) -> DataFrame:
    """Drop the documents that hold a passage of a test item; columns stay as they are."""
    leaked = saved(benchmark_passages(docs, tests).select("doc_id").distinct(), "leaked")
    return rows_with(docs, "doc_id", leaked, keep=False)


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the benchmark table in all documents."""
    return benchmark_passages(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
