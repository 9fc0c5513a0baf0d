"""How the sources of a corpus differ in their words, per language.

Each source gives every common word of its language a smoothed share of its text.  Two
sources differ by the squared gaps of these shares over their sums, added up over all
words; a source stands out from its language by the words with the largest such gaps.

For the latter, a word is dominated by another that the source uses at least as often,
the language at most as often and that comes first in the alphabet: it can only rank
behind.  Every partition keeps the words that fewer than ``k`` others dominate (its
skyband), the skybands are merged, and the few words left are ranked exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placerank.llm.tables import read, saved
from placerank.llm.text_hashing import LETTERS, runs

#: Parts that a source's text is divided into, and occurrences added to each word.
SCALE_STEPS, SCALE_STEP = 3, 1000
ADDED = 2

#: Points compared with a skyband at once, and points gathered before it is renewed.
CHUNK = 256
GATHERED = 20_000


def word_shares(count: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """1 + floor(10^9 * (count + 2) / total) by long division, so that nothing overflows."""
    whole, rest = np.divmod(np.asarray(count, dtype=np.int64) + ADDED, total)
    for _ in range(SCALE_STEPS):
        digits, rest = np.divmod(rest * SCALE_STEP, total)
        whole = whole * SCALE_STEP + digits
    return whole + 1


def gaps(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _summed(keys: list[np.ndarray], values: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sum ``values`` over equal ``keys``; also the place of each key's first row."""
    order = np.lexsort(keys)
    new = np.ones(len(order), dtype=bool)
    new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    start = np.flatnonzero(new)
    return order[start], [np.add.reduceat(v[order], start) if len(start) else v[:0] for v in values]


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch, language, source and word: occurrences and documents."""
    for batch in batches:
        names = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
        number = {g: n for n, g in enumerate(dict.fromkeys(names))}
        group = np.array([number[g] for g in names], dtype=np.int64)
        parts = []
        for first, words in runs(batch.column(2), LETTERS):
            row = np.repeat(np.arange(first, first + len(words.first) - 1), np.diff(words.first))
            mark = words.hashes()
            place, (times,) = _summed([mark, row], [np.ones(len(row), dtype=np.int64)])
            mark, own = mark[place], group[row[place]]
            again, (times, docs) = _summed([mark, own], [times, np.ones(len(place), dtype=np.int64)])
            parts.append((mark[again], own[again], times, docs, words.spelled(place[again])))
        if not parts:
            continue
        mark, own, times, docs = (np.concatenate([p[k] for p in parts]) for k in range(4))
        place, (times, docs) = _summed([mark, own], [times, docs])
        who = pa.array(own[place])
        yield pa.record_batch(
            [pa.array([g[0] for g in number], pa.string()).take(who), pa.array([g[1] for g in number], pa.string()).take(who),
             pa.concat_arrays([p[4] for p in parts]).take(pa.array(place)), pa.array(times), pa.array(docs)],
            names=["lang", "source", "term", "times", "docs"],
        )


def skyband(times: np.ndarray, in_lang: np.ndarray, order: np.ndarray, k: int) -> np.ndarray:
    """Places of the points that fewer than ``k`` others dominate.

    A point dominates another if its ``times`` are no fewer, its ``in_lang`` is no larger
    and it comes earlier in ``order``, which has no ties.
    """
    place = np.lexsort((order, in_lang, -times))
    kept = place[:0]
    for low in range(0, len(place), CHUNK):
        own = place[low : low + CHUNK]
        # A point that k others dominate has k dominators in the skyband, all of them before it.
        for others in (kept, own):
            above = (
                (times[others][:, None] >= times[own]) & (in_lang[others][:, None] <= in_lang[own])
                & (order[others][:, None] < order[own])
            ).sum(axis=0)
            before = above if others is kept else before + above
        kept = np.concatenate([kept, own[before < k]])
    return kept


def _skybands(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def best(table: pa.Table) -> pa.Table:
        group = pc.binary_join_element_wise(table["lang"], table["source"], "\0").combine_chunks().dictionary_encode().indices.to_numpy()
        order = pc.rank(table["term"].cast(pa.binary()), tiebreaker="first").to_numpy().astype(np.int64)
        times, in_lang = table["times"].to_numpy(), table["in_lang"].to_numpy()
        by_group = np.argsort(group, kind="stable")
        stretches = np.split(by_group, np.flatnonzero(np.diff(group[by_group])) + 1)
        return table.take(np.concatenate([s[skyband(times[s], in_lang[s], order[s], k)] for s in stretches]))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, kept = [], 0
        for batch in batches:
            held.append(pa.Table.from_batches([batch]))
            if sum(t.num_rows for t in held) > kept + GATHERED:
                held = [best(pa.concat_tables(held))]
                kept = held[0].num_rows
        if sum(t.num_rows for t in held):
            yield from best(pa.concat_tables(held)).combine_chunks().to_batches()

    return keep


def _pair_gaps(sources: dict[str, dict[str, int]], vocabulary: dict[str, int]):
    """Sum the gaps of all pairs of sources over the words of a partition."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            langs = batch.column(0).to_pylist()
            ends = batch.column(1).offsets.to_numpy()
            used = batch.column(1).flatten()
            names, counts = used.field("source").to_pylist(), used.field("times").to_numpy()
            rows = np.repeat(np.arange(len(langs)), np.diff(ends))
            for lang in dict.fromkeys(langs):
                place = {s: n for n, s in enumerate(sources[lang])}
                total = np.array(list(sources[lang].values())) + ADDED * vocabulary[lang]
                mine = np.flatnonzero(np.array(langs, dtype=object) == lang)
                table = np.zeros((len(mine), len(place)), dtype=np.int64)
                own = np.flatnonzero(np.isin(rows, mine))
                table[np.searchsorted(mine, rows[own]), [place[names[i]] for i in own.tolist()]] = counts[own]
                shares = word_shares(table, total)
                found = sums.setdefault(lang, np.zeros((len(place), len(place)), dtype=np.int64))
                for n in range(len(place)):
                    found[n] += gaps(shares[:, n : n + 1], shares).sum(axis=0)
        for lang, found in sums.items():
            names = np.array(list(sources[lang]), dtype=object)
            one, two = np.nonzero(~np.eye(len(names), dtype=bool))
            yield pa.record_batch(
                [pa.array([lang] * len(one), pa.string()), pa.array(names[one], pa.string()), pa.array(names[two], pa.string()), pa.array(found[one, two])],
                names=["lang", "source", "item", "value"],
            )

    return add_up


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """Rank, per language and source, the other sources by difference and the telling words.

    ``docs`` needs ``text, lang, source``; other columns are ignored.  Returns
    ``lang, source, part, item, value, rank``: with part ``pair`` all other sources of
    the language, most different first, and with part ``term`` the ``top`` words that
    the source uses more than its language does.  Words are runs of letters and of
    all characters beyond ASCII, ``A-Z`` lower-cased; only those in ``min_docs`` or more
    documents of a language count.

    Null texts, languages and sources count as empty ones.  Sources without words are
    listed too, with value 0 where their language has no common word.  Repeated rows
    count each time; equal values rank by the item's bytes.  Texts are read whole.  An
    empty table gives an empty result.  The work on pairs grows with the square of the
    number of sources, as the result does; one row per source passes through the driver.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = texts.mapInArrow(count_words, "lang string, source string, term string, times long, docs long")
    per_source = counted.groupBy("lang", "source", "term").agg(F.sum("times").alias("times"), F.sum("docs").alias("docs"))
    words = saved(
        per_source.groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("times").alias("in_lang"), F.collect_list(F.struct("source", "times")).alias("used"))
        .where(F.col("docs") >= min_docs).select("lang", "term", "in_lang", "used"),
        "words",
    )
    used = words.select("lang", "term", "in_lang", F.explode("used").alias("use")).select("lang", "use.source", "term", "use.times", "in_lang")
    groups = texts.select("lang", "source").distinct().join(used.groupBy("lang", "source").agg(F.sum("times").alias("total")), ["lang", "source"], "left")
    groups = saved(groups.select("lang", "source", F.coalesce("total", F.lit(0)).cast("long").alias("total")), "groups")
    sources, vocabulary = {}, {r.lang: r.n for r in words.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    for r in groups.collect():
        sources.setdefault(r.lang, {})[r.source] = r.total

    pairs = words.select("lang", "used").mapInArrow(_pair_gaps(sources, vocabulary), "lang string, source string, item string, value long")
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item").join(
        pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), ["lang", "source", "item"], "left"
    )
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).cast("long").alias("value"))

    columns = "lang string, source string, term string, times long, in_lang long"
    local = used.mapInArrow(_skybands(top), columns)
    merged = local.repartition("lang", "source").mapInArrow(_skybands(top), columns)
    terms = merged.mapInArrow(_term_gaps(sources, vocabulary), "lang string, source string, part string, item string, value long")
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top))


def _term_gaps(sources: dict[str, dict[str, int]], vocabulary: dict[str, int]):
    """The words that a source uses more than its language, with their gaps."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, names = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            smooth = np.array([ADDED * vocabulary[lang] for lang in langs], dtype=np.int64)
            p = word_shares(batch.column(3).to_numpy(), np.array([sources[g][s] for g, s in zip(langs, names, strict=True)], dtype=np.int64) + smooth)
            q = word_shares(batch.column(4).to_numpy(), np.array([sum(sources[g].values()) for g in langs], dtype=np.int64) + smooth)
            more = np.flatnonzero(p > q)
            kept = batch.take(pa.array(more))
            yield pa.record_batch(
                [kept.column(0), kept.column(1), pa.array(["term"] * len(more), pa.string()), kept.column(2), pa.array(gaps(p, q)[more])],
                names=["lang", "source", "part", "item", "value"],
            )

    return measure


def document_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of the documents table differ, per language."""
    return source_divergence(read(spark, folder, "documents"))
