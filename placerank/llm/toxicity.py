"""Toxicity scores from the nearest labelled documents.

Texts are compared by their TF-IDF vectors of unit length over all terms: words and
beginnings of words.  Only telling terms, which are significantly more frequent in toxic
examples, can match; the others count in the length of a vector, so that a single
telling word weighs little in a long text.  The labelled examples form an inverted index in blocks, with the largest weight of
each term in each block.  Those maxima bound what a block can score, so a search
reads the blocks with the highest bounds and stops, with exact results, when no
other block can hold a nearer example.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placerank.llm.tables import read, rows_with, saved
from placerank.llm.text_hashing import LETTERS, Words, mix, runs

#: The examples are a fixed random sample of at most this many labelled documents.
MAX_EXAMPLES = 10_000
#: At most this many terms, the most significant ones, form the vectors.
MAX_TERMS = 8_192
#: Log-likelihood ratio from which a term counts as significant; one term in
#: fifteen thousand passes it by chance.
MIN_SIGNIFICANCE = 16.0
#: Of the examples with a term, at least this share must be toxic.  Common words that
#: are merely a little more frequent in toxic texts tell nothing about a single one.
MIN_TOXIC_SHARE = 0.5
#: The terms in most examples have frequencies of their own, this many of them; all
#: others count as if one example had them.
FREQUENT_TERMS = 65_536
#: Besides whole words, terms are the first so many bytes of longer ones.
BEGINNINGS = (4, 5, 6)
NEIGHBOURS = 25
#: For each neighbour, the overall toxic share votes too, as one of this similarity would,
#: or of this part of the usual similarity between toxic examples, if that is less.
PRIOR_SIMILARITY = 0.008
PRIOR_PART = 0.3
BLOCK = 64


def text_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Term hashes of a run of texts, and the text each belongs to."""
    row = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    terms, rows = [words.hashes()], [row]
    for size in BEGINNINGS:
        longer = np.flatnonzero(words.end - words.start > size)
        terms.append(mix(words.hashes(size)[longer] + np.uint64(size)))
        rows.append(row[longer])
    return np.concatenate(terms), np.concatenate(rows)


def _tally(terms: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct terms of each text, the text each belongs to, and how often it stands there."""
    order = np.lexsort((terms, rows))
    terms, rows = terms[order], rows[order]
    new = np.ones(len(terms), dtype=bool)
    new[1:] = (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1])
    start = np.flatnonzero(new)
    return terms[start], rows[start], np.diff(np.append(start, len(terms)))


def _example_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, words in runs(batch.column(1), LETTERS):
            terms, rows, times = _tally(*text_terms(words))
            yield pa.record_batch(
                [batch.column(0).take(pa.array(rows + first)), pa.array(terms.astype(np.int64)), pa.array(times)],
                names=["doc_id", "term", "times"],
            )


@dataclass
class Frequencies:
    """How telling each term is by the number of examples that have it."""

    terms: np.ndarray  # sorted hashes of the frequent terms
    idf: np.ndarray
    rare: float  # that of all other terms

    def lengths(self, terms: np.ndarray, rows: np.ndarray, times: np.ndarray, texts: int) -> np.ndarray:
        """The length of each text's vector over all its terms."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        weight = (1 + np.log(times)) * np.where(self.terms[at] == terms, self.idf[at], self.rare)
        return np.sqrt(np.bincount(rows, weight * weight, minlength=texts))


@dataclass
class Examples:
    """Labelled examples as an inverted index in blocks."""

    terms: np.ndarray  # sorted term hashes
    idf: np.ndarray
    ids: np.ndarray  # document of each indexed example
    toxic: np.ndarray
    place: np.ndarray  # postings by term, then example: the example
    weight: np.ndarray  # and the term's weight in its unit vector
    cut: np.ndarray  # cut[t, b]: where the postings of term t in block b begin
    peak: np.ndarray  # peak[t, b]: largest weight of term t in block b
    toxic_share: float
    plain_share: float  # toxic share of the examples without any of the terms
    prior: float = PRIOR_SIMILARITY  # similarity with which the overall share votes

    def vector(self, terms: np.ndarray, times: np.ndarray, length: float) -> np.ndarray:
        return (1 + np.log(times)) * self.idf[terms] / length

    def nearest(self, terms: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples that share a term, with their cosines, nearest first."""
        bound = weight @ self.peak[terms]
        found, score = np.zeros(0, dtype=np.int64), np.zeros(0)
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] <= 0 or len(score) == NEIGHBOURS and bound[block] < score[-1] - 1e-12:
                break
            own = np.zeros(BLOCK)
            for term, w in zip(terms, weight, strict=True):
                low, high = self.cut[term, block], self.cut[term, block + 1]
                own[self.place[low:high] - block * BLOCK] += w * self.weight[low:high]
            hit = np.flatnonzero(own)
            found, score = np.append(found, hit + block * BLOCK), np.append(score, own[hit])
            best = np.lexsort((found, -score))[:NEIGHBOURS]
            found, score = found[best], score[best]
        return found, score

    def usual_similarity(self) -> float:
        """The median over toxic examples of the mean cosine with their nearest others."""
        term = np.repeat(np.arange(len(self.terms)), self.cut[:, -1] - self.cut[:, 0])
        order = np.argsort(self.place, kind="stable")
        bounds = np.searchsorted(self.place[order], np.arange(len(self.ids) + 1))
        means = []
        for example in np.flatnonzero(self.toxic):
            own = order[bounds[example] : bounds[example + 1]]
            found, score = self.nearest(term[own], self.weight[own])
            if (found != example).any():
                means.append(score[found != example].mean())
        return float(np.median(means)) if means else 0.0

    def vote(self, terms: np.ndarray, times: np.ndarray, length: float) -> tuple[float, np.ndarray]:
        """The toxic share among the nearest examples, weighted by similarity, and these examples."""
        if not len(terms):
            return self.plain_share, self.ids[:0]
        found, score = self.nearest(terms, self.vector(terms, times, length))
        if not len(found):
            return self.plain_share, self.ids[:0]
        prior = self.prior * len(found)
        toxic = (score * self.toxic[found]).sum() + prior * self.toxic_share
        return float(toxic / (score.sum() + prior)), self.ids[found]


def learn(docs: DataFrame, labels: DataFrame) -> tuple[Examples, Frequencies]:
    """Index the labelled documents; ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).

    Uses a fixed random sample of at most ``MAX_EXAMPLES`` of them.  Null labels
    and labels without a document count for nothing.
    """
    chosen = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = saved(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_EXAMPLES), "examples")
    texts = rows_with(docs.select("doc_id", F.col("text").cast("string").alias("text")), "doc_id", chosen)
    counted = saved(texts.mapInArrow(_example_terms, "doc_id long, term long, times long").join(F.broadcast(chosen), "doc_id"), "terms")
    label = dict(chosen.toPandas().itertuples(index=False))
    total, toxic = max(1, len(label)), sum(label.values())

    def surprise(part, expected):
        return F.when(part > 0, part * F.log(part / expected)).otherwise(0.0)

    seen, with_it = F.col("seen"), F.col("with_it")
    significance = 2 * sum(
        (surprise(part, expected) for part, expected in (
            (with_it, seen * toxic / total), (seen - with_it, seen * (total - toxic) / total),
            (toxic - with_it, (total - seen) * toxic / total), ((total - seen) - (toxic - with_it), (total - seen) * (total - toxic) / total),
        )), F.lit(0.0))
    telling = (
        counted.groupBy("term").agg(F.count("*").cast("double").alias("seen"), F.sum("toxic").cast("double").alias("with_it"))
        .where((with_it >= seen * MIN_TOXIC_SHARE) & (with_it * total > seen * toxic) & (seen < total)).withColumn("significance", significance)
        .where(F.col("significance") >= MIN_SIGNIFICANCE).orderBy(F.desc("significance"), "term").limit(MAX_TERMS)
    )
    telling = telling.select("term", "seen").toPandas()
    frequent = counted.groupBy("term").agg(F.count("*").cast("double").alias("seen")).orderBy(F.desc("seen"), "term").limit(FREQUENT_TERMS)
    frequent = pd.concat([frequent.toPandas(), telling]).drop_duplicates("term").sort_values("term", key=lambda t: t.astype("uint64"))
    known = F.broadcast(docs.sparkSession.createDataFrame(frequent, "term long, seen double"))
    weight = (1 + F.log("times")) * F.log(total / F.coalesce("seen", F.lit(1.0)))
    lengths = counted.join(known, "term", "left").groupBy("doc_id").agg(F.sqrt(F.sum(weight * weight)).alias("length"))
    wanted = docs.sparkSession.createDataFrame(telling[["term"]], "term long")
    postings = (
        counted.join(F.broadcast(wanted), "term").join(F.broadcast(lengths), "doc_id")
        .select("doc_id", "term", "times", "toxic", "length").toPandas()
    )
    telling = telling[_of_their_own(telling["term"], postings, toxic / total)]
    postings = postings[postings["term"].isin(telling["term"])]
    hashes = telling["term"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(hashes)
    examples = _index(hashes[order], np.log(total / telling["seen"].to_numpy(dtype=float))[order], postings, label)
    examples.prior = min(PRIOR_SIMILARITY, PRIOR_PART * examples.usual_similarity())
    idf = np.log(total / frequent["seen"].to_numpy(dtype=float))
    return examples, Frequencies(frequent["term"].to_numpy(dtype=np.int64).view(np.uint64), idf, np.log(total))


def _of_their_own(terms, postings, share: float) -> np.ndarray:
    """Which terms, most significant first, stay significant beside the ones before them.

    An example counts less with each earlier term that it holds.  Else all the
    ordinary words of a toxic text with many copies would look toxic.
    """
    doc = np.unique(postings["doc_id"], return_inverse=True)[1]
    toxic = postings["toxic"].to_numpy(dtype=float)
    rows = postings.groupby("term").indices
    earlier, keep = np.ones(len(doc) and doc.max() + 1), np.zeros(len(terms), dtype=bool)
    for n, term in enumerate(terms):
        own = rows[term]
        weight = 1 / earlier[doc[own]]
        seen, with_it = weight.sum(), (weight * toxic[own]).sum()
        ratio = with_it * np.log(with_it / (seen * share))
        if seen - with_it > 1e-9:
            ratio += (seen - with_it) * np.log((seen - with_it) / (seen * (1 - share)))
        if 2 * ratio >= MIN_SIGNIFICANCE:
            keep[n] = True
            earlier[doc[own]] += 1
    return keep


def _index(terms: np.ndarray, idf: np.ndarray, postings, label: dict[int, int]) -> Examples:
    ids, place = np.unique(postings["doc_id"].to_numpy(dtype=np.int64), return_inverse=True)
    term = np.searchsorted(terms, postings["term"].to_numpy(dtype=np.int64).view(np.uint64))
    weight = (1 + np.log(postings["times"].to_numpy(dtype=float))) * idf[term] / postings["length"].to_numpy(dtype=float)
    order = np.lexsort((place, term))
    term, place, weight = term[order], place[order], weight[order]
    blocks = -(-len(ids) // BLOCK)
    peak = np.zeros((len(terms), blocks))
    np.maximum.at(peak, (term, place // BLOCK), weight)
    edges = np.arange(len(terms))[:, None] * (blocks + 1) + np.arange(blocks + 1)
    cut = np.searchsorted(term * (blocks + 1) + place // BLOCK, edges)
    toxic = np.array([label[i] for i in ids.tolist()], dtype=float)
    share = (sum(label.values()) + 0.5) / (len(label) + 1)
    plain = (sum(label.values()) - toxic.sum() + share) / (len(label) - len(ids) + 1)
    return Examples(terms, idf, ids, toxic, place, weight, cut, peak, share, plain)


def _scorer(examples: Examples, frequencies: Frequencies):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low_bits = np.uint64((1 << 20) - 1)
        maybe = np.zeros(1 << 20, dtype=bool)
        maybe[examples.terms & low_bits] = True
        for batch in batches:
            for first, words in runs(batch.column(1), LETTERS):
                size = len(words.first) - 1
                terms, rows = text_terms(words)
                # Texts without a telling term match no example, whatever their length.
                matching = np.zeros(size, dtype=bool)
                matching[rows[maybe[terms & low_bits]]] = True
                own = matching[rows]
                terms, rows, times = _tally(terms[own], rows[own])
                lengths = frequencies.lengths(terms, rows, times, size)
                at = np.minimum(np.searchsorted(examples.terms, terms), len(examples.terms) - 1)
                known = np.flatnonzero(examples.terms[at] == terms)
                at, times = at[known], times[known]
                bounds = np.searchsorted(rows[known], np.arange(size + 1))
                votes = [examples.vote(at[a:b], times[a:b], length) for a, b, length in zip(bounds[:-1], bounds[1:], lengths, strict=True)]
                yield pa.record_batch(
                    [batch.column(0).slice(first, size), pa.array([v[0] for v in votes], pa.float64()),
                     pa.array([v[1] for v in votes], pa.list_(pa.int64()))],
                    names=["doc_id", "score", "evidence"],
                )

    return score


def toxicity_scores(docs: DataFrame, learned: tuple[Examples, Frequencies]) -> DataFrame:
    """Score every whole text by what ``learn`` returned: ``doc_id, score, evidence``.

    ``score`` lies between 0 and 1, higher where the text is likelier to be toxic;
    ``evidence`` lists the labelled documents that voted, nearest first.  Texts
    without a telling term, null and empty ones among them, get the toxic share of
    the examples without one, and no evidence.  Repeated rows get a score each.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_scorer(*learned), "doc_id long, score double, evidence array<long>")


def without_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """Drop the documents that score ``limit`` or more; columns stay as they are."""
    scores = toxicity_scores(docs, learn(docs, labels))
    rejected = saved(scores.where(F.col("score") >= limit).select("doc_id").distinct(), "toxic")
    return rows_with(docs, "doc_id", rejected, keep=False)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from learning, by its id: every fifth one."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents by the labels of those that are not held out."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    scores = toxicity_scores(docs, learn(docs, labels.where(~held_out())))
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"), "evidence"
    )
