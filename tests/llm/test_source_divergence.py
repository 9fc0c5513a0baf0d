"""Differences between sources against plain sums over all words."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from placerank.llm.source_divergence import gaps, skyband, source_divergence, word_shares

SCHEMA = "text string, lang string, source string, term string, value string"


def plain_divergence(rows, least: int, top: int) -> set[tuple]:
    """Every group's other sources and telling words, ranked, from ``(text, lang, source)`` rows."""
    words, docs = {}, {}
    for row in rows:
        text, lang, source = (v or "" for v in row)
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text)]
        words.setdefault((lang, source), Counter()).update(found)
        docs.setdefault(lang, Counter()).update(set(found))
    out = set()
    for lang, source in words:
        kept = [w for w, n in docs[lang].items() if n >= least]
        others = [s for g, s in words if g == lang]

        def shares(counts, kept=kept):
            total = sum(counts[w] for w in kept) + 2 * len(kept)
            return {w: 1 + 10**9 * (counts[w] + 2) // total for w in kept}

        p, q = shares(words[lang, source]), shares(sum((words[lang, s] for s in others), Counter()))
        pairs = []
        for other in set(others) - {source}:
            r = shares(words[lang, other])
            pairs.append((-sum((p[w] - r[w]) ** 2 // (p[w] + r[w]) for w in kept), other.encode()))
        terms = [(-((p[w] - q[w]) ** 2 // (p[w] + q[w])), w.encode()) for w in kept if words[lang, source][w] and p[w] > q[w]]
        for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            out |= {(lang, source, part, item.decode(), -value, n) for n, (value, item) in enumerate(ranked, 1)}
    return out


def test_equals_plain_sums(spark):
    draw = random.Random(8)
    vocabulary = [a + b for a in "Ba ko éL mu 言葉 so".split() for b in "den fol gur han jil".split()]
    rows = []
    for n in range(300):
        source = draw.choice(["a", "b", "é", None])
        liked = vocabulary[: 12 + 6 * (source == "a")] if draw.random() < 0.7 else vocabulary
        rows.append((draw.choice([" ", "-", "7"]).join(draw.choices(liked, k=draw.randint(0, 40))), draw.choice(["en", "de", None]), source))
    rows += [(None, "en", "silent"), ("", "fr", "a"), ("seldom", "fr", "b"), ("long " * 50_000, "en", "a")] + [("twice twice", "de", "b")] * 5
    for least, top in ((3, 5), (40, 2)):
        got = source_divergence(spark.createDataFrame([(*r, "mine", "mine") for r in rows], SCHEMA), least, top).collect()
        assert len(got) == len({tuple(r) for r in got})
        assert {tuple(r) for r in got} == plain_divergence(rows, least, top)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_skyband_keeps_points_that_few_dominate():
    draw = np.random.default_rng(2)
    times, in_lang, order = draw.integers(0, 30, 900), draw.integers(0, 30, 900), draw.permutation(900)
    above = (times[:, None] >= times) & (in_lang[:, None] <= in_lang) & (order[:, None] < order)
    assert sorted(skyband(times, in_lang, order, 4)) == np.flatnonzero(above.sum(axis=0) < 4).tolist()


def test_shares_are_exact_for_large_counts():
    counts, total = [0, 1, 10**12 + 7, 3 * 10**14], 7 * 10**14 + 11
    assert word_shares(np.array(counts), total).tolist() == [1 + 10**9 * (c + 2) // total for c in counts]
    assert gaps(np.array([10**9 + 1]), np.array([1])).tolist() == [10**18 // (10**9 + 2)]
