"""Toxicity scores against a plain vote, on long texts, and against observed shares.

All slurs are made up for these tests.
"""

from __future__ import annotations

from collections import Counter
from math import log, sqrt
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from placerank.llm import toxicity
from placerank.llm.text_hashing import LETTERS, runs

VOCABULARY = [f"{a}{b}" for a in ("bar", "lin", "mos", "tep", "vun", "gri", "sal", "ock") for b in ("a", "ende", "il", "oster", "um", "ython")]
SLURS = ["zorgling", "quabbler", "wexnorp"]


def plain_text(seed: int, words: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(VOCABULARY, words))


def terms(text: str | None) -> Counter:
    found = Counter()
    for _, words in runs(pa.array([text], pa.string()), LETTERS):
        found.update(toxicity.text_terms(words)[0].tolist())
    return found


def plain_scores(texts: dict[int, str | None], labels: dict[int, int], telling: set[int], similarity: float) -> dict[int, float]:
    """Compare every text with every example, term by term."""
    counts = {i: terms(t) for i, t in texts.items()}
    seen = Counter(term for i in labels for term in counts[i])
    weights, lengths = {}, {}
    for i, own in counts.items():
        weights[i] = {t: (1 + log(n)) * log(len(labels) / seen.get(t, 1)) for t, n in own.items()}
        lengths[i] = sqrt(sum(w * w for w in weights[i].values()))
    share = (sum(labels.values()) + 0.5) / (len(labels) + 1)
    without = [labels[i] for i in labels if not telling & counts[i].keys()]
    scores = {}
    for i in texts:
        shared = telling & counts[i].keys()
        if not shared:
            scores[i] = (sum(without) + share) / (len(without) + 1)
            continue
        near = [(sum(weights[i][t] * weights[j].get(t, 0) for t in shared) / lengths[i] / lengths[j], -j) for j in labels if shared & counts[j].keys()]
        near = sorted(near, reverse=True)[: toxicity.NEIGHBOURS]
        prior = similarity * len(near)
        toxic = sum(score * labels[-j] for score, j in near) + prior * share
        scores[i] = toxic / (sum(score for score, _ in near) + prior)
    return scores


def test_document_scores_equal_a_plain_vote(spark, tmp_path):
    texts = {i: plain_text(i, 20 + i % 50) + (f" {SLURS[i % 3]} {SLURS[i % 2]}" if i % 6 == 0 else "") for i in range(300)}
    texts |= {300: None, 301: "", 302: "Zorgling"}
    labels = {i: int(i % 6 == 0) for i in range(260)}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(list(labels.items()), "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {r.doc_id: r for r in toxicity.document_toxicity(spark, str(tmp_path)).collect()}

    kept_out = {i for i in texts if crc32(str(i).encode()) % 5 == 0}
    assert {i for i, r in found.items() if r.held_out} == kept_out
    learned = {i: label for i, label in labels.items() if i not in kept_out}
    index, _ = toxicity.learn(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string"), spark.createDataFrame(list(learned.items()), "doc_id long, toxic int")
    )
    expected = plain_scores(texts, learned, set(index.terms.tolist()), index.prior)
    assert {i: r.score for i, r in found.items()} == pytest.approx(expected, abs=1e-9)
    assert all(r.predicted == int(r.score >= 0.5) for r in found.values())
    assert all(found[i].predicted == labels[i] for i in labels)


def test_a_single_slur_does_not_make_a_long_clean_text_toxic(spark):
    examples = [(i, plain_text(i, 80) + (" zorgling wexnorp" if i % 8 == 0 else ""), int(i % 8 == 0)) for i in range(400)]
    # Words of its own, as the many subjects of a long text have.
    long_text = " ".join(f"{a}{b}{n}" for n in ("ix", "ova", "urt", "em", "ant", "osk", "ild", "ep") for a in VOCABULARY for b in VOCABULARY)
    queries = [(1000, long_text, None), (1001, long_text + " zorgling", None), (1002, plain_text(5, 80) + " zorgling wexnorp", None)]
    docs = spark.createDataFrame(examples + queries, "doc_id long, text string, toxic int")
    learned = toxicity.learn(docs, docs.where("toxic is not null").select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs.where("doc_id >= 1000"), learned).collect()}
    assert scores[1000] < 0.5 and scores[1001] < 0.5 <= scores[1002]


def test_scores_follow_the_observed_shares(spark):
    """A word that is toxic in nine of ten examples scores near 0.9, one in six of ten near 0.6."""
    draw = np.random.default_rng(2)
    rows = []
    for i in range(3000):
        word, share = [("zorgling", 0.9), ("quabbler", 0.6), ("", 0.02)][min(i % 10, 2)]
        rows.append((i, f"{plain_text(i, 12)} {word}", int(draw.random() < share), word))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, word string")
    learned = toxicity.learn(docs, docs.where("doc_id < 2000").select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs.where("doc_id >= 2000"), learned).collect()}
    for word in ("zorgling", "quabbler", ""):
        own = [(scores[i], toxic) for i, _, toxic, w in rows if w == word and i >= 2000]
        mean, observed = np.mean(own, axis=0)
        assert abs(mean - observed) < 0.1, word
