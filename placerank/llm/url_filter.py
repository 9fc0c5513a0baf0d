"""Exact url rules without joins, in a cascade of Bloom filters.

A Bloom filter of the listed keys lets a few others through.  A second filter holds
just those, found by running every key of the corpus through the first one; a third
holds the listed keys that the second lets through, and so on until none is left.
For any key of the corpus, the level that first rejects it then tells exactly
whether it is listed.  The filters grow with the list, not with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placerank.llm.tables import read, saved
from placerank.llm.text_hashing import mix

#: ``(verdict, host, path)``: a rule holds for the host and all hosts below it, if
#: the url's path starts with the rule's.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


@dataclass
class BloomFilter:
    bits: int
    probes: int
    words: np.ndarray  # the bits, 64 to a word

    def places(self, first: np.ndarray, second: np.ndarray, level: int) -> np.ndarray:
        """The bits of each key, one column per probe; levels use unlike hashes."""
        start = mix(first + mix(second + np.uint64(level)))
        step = mix(start + np.uint64(1)) | np.uint64(1)
        return np.stack([(start + np.uint64(i) * step) % np.uint64(self.bits) for i in range(self.probes)], axis=1)

    def holds(self, first: np.ndarray, second: np.ndarray, level: int) -> np.ndarray:
        at = self.places(first, second, level)
        return ((self.words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)).all(axis=1)


def _as_hashes(values) -> np.ndarray:
    return np.asarray(values, dtype=np.int64).view(np.uint64)


def _build(keys: DataFrame, count: int, rate: float, level: int) -> BloomFilter:
    """A filter of ``keys`` that lets about ``rate`` of all others through."""
    bits = max(64, math.ceil(-count * math.log(rate) / math.log(2) ** 2))
    made = BloomFilter(bits, max(1, round(bits / count * math.log(2)) if bits > 64 else 3), np.zeros(-(-bits // 64), dtype=np.uint64))

    @F.pandas_udf("array<long>")
    def places(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(list(made.places(_as_hashes(first), _as_hashes(second), level).astype(np.int64)))

    place = keys.select(F.explode(places("first", "second")).alias("place"))
    words = place.groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("set")).toPandas()
    made.words[words["word"].to_numpy(dtype=np.int64)] = _as_hashes(words["set"])
    return made


def _passes(made: BloomFilter, level: int):
    @F.pandas_udf("boolean")
    def passes(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(made.holds(_as_hashes(first), _as_hashes(second), level))

    return passes


def hashed(key: Column) -> list[Column]:
    """The two hashes that stand for a key in a cascade."""
    return [F.xxhash64(key).alias("first"), F.xxhash64(key, F.lit(1)).alias("second")]


def build_cascade(listed: DataFrame, others: DataFrame) -> list[BloomFilter]:
    """Filters that tell the keys of ``listed`` from those of ``others``.

    Both have the columns ``first, second`` of ``hashed`` keys, without repeats, and
    share no key.
    """
    levels: list[BloomFilter] = []
    held, rest = listed, others
    count, outside = held.count(), rest.count()
    while count:
        rate = min(0.5, count / max(1, outside)) if not levels else 0.5
        level = len(levels)
        levels.append(_build(held, count, rate, level))
        held, rest = saved(rest.where(_passes(levels[-1], level)("first", "second")), "passed"), held
        count, outside = held.count(), count
    return levels


def is_listed(levels: list[BloomFilter], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Whether each key, which must be one the cascade was built on, is listed."""
    listed = np.zeros(len(first), dtype=bool)
    undecided = np.arange(len(first))
    for level, made in enumerate(levels):
        holds = made.holds(first[undecided], second[undecided], level)
        undecided = undecided[holds]
        # Who passes an even level is listed unless the next one holds it too.
        listed[undecided] = level % 2 == 0
    return listed


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a url; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, lower), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _keys(rules: Sequence[tuple[str, str, str]]) -> Column:
    """All rule keys that could fit a url, longest first; equally long ones by longer host."""
    labels = F.split("host", r"\.")
    most = max(host.count(".") + 1 for _, host, _ in rules)
    hosts = [F.when((F.size(labels) >= n) & (F.col("host") != ""), F.array_join(F.slice(labels, -n, n), ".")) for n in range(1, most + 1)]
    sizes = sorted({len(path) for _, _, path in rules})
    paths = [F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in sizes]
    keys = [F.when(h.isNotNull() & p.isNotNull(), F.struct((-F.length(h) - F.length(p)).alias("size"), (-F.length(h)).alias("host"), F.concat(h, p).alias("key"))) for h in hosts for p in paths]
    return F.transform(F.array_sort(F.array_compact(F.array(*keys))), lambda k: k["key"])


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Judge every page's url by the longest rule that fits: ``page_id, host, path, rule, verdict``.

    ``rules`` are ``(verdict, host, path)`` with verdict ``allow`` or ``block``.  A url
    that none fits has a null ``rule`` and is allowed; so are null urls and those
    without ``://``.  Repeated rows are judged each.
    """
    host, path = url_parts(F.col("url").cast("string"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("keys", _keys(rules))
    corpus = saved(parts.select(F.explode_outer("keys").alias("key")).where("key is not null").distinct(), "url-keys")
    cascades = []
    for verdict in ("block", "allow"):
        own = sorted({h + p for v, h, p in rules if v == verdict})
        listed = pages.sparkSession.createDataFrame([(key,) for key in own], "key string")
        others = corpus.join(F.broadcast(listed), "key", "left_anti")
        cascades.append((verdict, build_cascade(listed.select(*hashed(F.col("key"))), saved(others.select(*hashed(F.col("key"))), "url-hashes"))))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("keys")
            row = keys.value_parent_indices().to_numpy(zero_copy_only=False)
            first, second = (_as_hashes(batch.column(c).flatten().to_numpy(zero_copy_only=False)) for c in ("first", "second"))
            rule = np.full(len(batch), None, dtype=object)
            verdict = np.full(len(batch), "allow", dtype=object)
            hits = [(at, says) for says, levels in cascades for at in np.flatnonzero(is_listed(levels, first, second)).tolist()]
            flat = keys.flatten()
            for at, says in sorted(hits, reverse=True):  # the first key of a row, its longest, is set last
                rule[row[at]], verdict[row[at]] = flat[at].as_py(), says
            yield pa.record_batch(
                [batch.column("page_id"), batch.column("host"), batch.column("path"), pa.array(rule, pa.string()), pa.array(verdict, pa.string())],
                names=["page_id", "host", "path", "rule", "verdict"],
            )

    hashes = [F.transform("keys", lambda k: hashed(k)[0]).alias("first"), F.transform("keys", lambda k: hashed(k)[1]).alias("second")]
    kind = dict(pages.dtypes)["page_id"]
    return parts.select("*", *hashes).mapInArrow(judge, f"page_id {kind}, host string, path string, rule string, verdict string")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the urls of all pages."""
    return judge_urls(read(spark, folder, "pages"))
