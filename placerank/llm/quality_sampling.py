"""Documents resampled towards a target text by importance weights.

Two generative models count hashed n-grams: one over the target text, one over the
whole raw corpus.  The ratio of what they give a document is its importance weight.
Adding Gumbel noise to the logarithm and keeping the highest values draws documents
without replacement in proportion to these weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placerank.llm.tables import read, rows_with, saved
from placerank.llm.text_hashing import SIGNS, Words, mix, runs
from placerank.operators.ranking import global_position

#: Single words and pairs of words are counted in this many hash buckets.
BUCKETS = 1 << 16
#: Added to every bucket's count, so that an unseen n-gram doesn't rule a text out.
SMOOTHING = 1.0


def _buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram of a run of texts, and the text each belongs to."""
    hashed = words.hashes()
    row = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    pairs = np.flatnonzero(row[1:] == row[:-1])
    both = mix(hashed[pairs] * np.uint64(3) + hashed[pairs + 1])
    grams = np.concatenate([hashed, both]) & np.uint64(BUCKETS - 1)
    return grams.astype(np.int64), np.concatenate([row, row[pairs]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for batch in batches:
        for _, words in runs(batch.column(0), SIGNS):
            counts += np.bincount(_buckets(words)[0], minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(used), pa.array(counts[used])], names=["bucket", "times"])


def ngram_shares(texts: DataFrame) -> np.ndarray:
    """The smoothed share of each bucket among all n-grams of ``texts``, a single text column."""
    counted = texts.mapInArrow(_count, "bucket long, times long").groupBy("bucket").agg(F.sum("times").alias("times")).toPandas()
    counts = np.full(BUCKETS, SMOOTHING)
    counts[counted["bucket"].to_numpy(dtype=np.int64)] += counted["times"].to_numpy(dtype=float)
    return counts / counts.sum()


def importance(docs: DataFrame, target: DataFrame) -> DataFrame:
    """The logarithm of each document's importance weight: ``doc_id, log_weight``."""
    def text(df: DataFrame):
        return F.col("text").cast("string").alias("text")

    ratio = np.log(ngram_shares(target.select(text(target)))) - np.log(ngram_shares(docs.select(text(docs))))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words in runs(batch.column(1), SIGNS):
                grams, row = _buckets(words)
                size = len(words.first) - 1
                weight = np.bincount(row, ratio[grams], minlength=size)
                yield pa.record_batch([batch.column(0).slice(first, size), pa.array(weight)], names=["doc_id", "log_weight"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text(docs)).mapInArrow(weigh, "doc_id long, log_weight double")


def resample(docs: DataFrame, target: DataFrame, keep_percent: int = 85, seed: int = 0) -> DataFrame:
    """Draw ``keep_percent`` per cent of the documents by their likeness to ``target``.

    ``docs`` needs ``doc_id, text`` and ``target`` needs ``text``.  Returns the drawn
    ones, ``doc_id, log_weight, draw``; the highest draws win, and ties go to smaller
    ids.  The noise is made from ``doc_id`` and ``seed``, so reruns agree.

    Null and empty texts weigh as much as an average text (logarithm 0).  Rows
    without a ``doc_id`` take no part; repeated rows are drawn together or, at the
    limit, in part.
    """
    weighed = importance(docs.where("doc_id is not null"), target)
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / F.lit(2.0**53)
    # Sorting by range reads its input twice, which must not weigh the texts twice.
    drawn = saved(weighed.withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform))), "draws")
    placed = global_position(drawn, [F.desc("draw"), F.asc("doc_id")], kind="bigint")
    wanted = placed.agg(F.ceil(F.count("*") * keep_percent / 100)).first()[0]
    return placed.where(F.col("position") <= wanted).select("doc_id", "log_weight", "draw")


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Resample all documents towards those that are labelled good."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    return resample(docs, rows_with(docs, "doc_id", labels.where("quality = 1").select("doc_id")))
