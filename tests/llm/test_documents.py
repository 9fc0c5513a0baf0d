"""Small invented texts with odd rows against plain versions of each document operator."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from placerank.llm import (
    benchmark_overlap, line_duplicates, near_duplicates, quality_sampling, secret_scan, source_mixing, tables, token_shards, toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string, score string"
WORDS = [a + b for a in "ba ko li mu re so ta vi".split() for b in "den fol gur han jil kes lom nap".split()]


def prose(seed: int, words: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=words)


def texts() -> dict[int, str | None]:
    base = prose(1, 120)
    copy, other = list(base), prose(2, 120)
    copy[60] = "changed"
    return {
        0: " ".join(base), 1: " ".join(copy), 2: " ".join(base).upper(), 3: " ".join(other), 4: None, 5: "", 6: " \n\t ",
        7: "two words", 8: "Two  Words", 9: " ".join(prose(3, 30_000)), 10: "x" * 100_000, 11: "é 😀 ñ",
    }


def frame(spark, rows: dict[int, str | None], source: str | None = "a"):
    """The documents with two more columns, named like columns of the operators' results."""
    return spark.createDataFrame([(i, t, None, source, None, "mine", "mine") for i, t in rows.items()], SCHEMA)


def plain_groups(rows: dict[int, str | None], size: int, percent: int) -> dict[int, int]:
    sets = {}
    for i, text in rows.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in rows}
    links = [(a, b) for a in rows for b in rows if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in rows:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicate_groups(spark, size, percent):
    rows = texts()
    found = near_duplicates.group_near_duplicates(frame(spark, rows), size, percent).collect()
    assert {r.doc_id: r.component_id for r in found} == plain_groups(rows, size, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_edited_copies_of_one_text_form_one_group(spark):
    # Each copy is like the master, which stands in the middle of the ids, but not like the other copies.
    master, rows = prose(80, 300), {}
    for i in range(121):
        copy = list(master)
        for k in random.Random(i).sample(range(5, 295), 0 if i == 60 else 7):
            copy[k] = f"edit{i}x{k}"
        rows[i] = " ".join(copy)
    found = near_duplicates.group_near_duplicates(frame(spark, rows), 3, 85).collect()
    assert {r.doc_id: r.component_id for r in found} == plain_groups(rows, 3, 85)
    assert {r.component_id for r in found if r.doc_id in (0, 60, 120)} == {0}


def test_signature_agreement_estimates_similarity():
    draw = np.random.default_rng(5)
    for size in (40, 4000):
        values = draw.integers(0, 1 << 63, size * 11 // 10, dtype=np.uint64) * np.uint64(2)
        a, b = near_duplicates.signatures([np.sort(values[:size]), np.sort(values[size // 10 :])])
        assert abs((a == b).mean() - 9 / 11) < 0.15


def test_mix_reaches_targets(spark):
    rows = [(i, " ".join(prose(i, 1 + i % 40)), None, s, None, "", "") for i, s in enumerate(["b", "a", None, "é"] * 200)]
    rows += [(900, None, None, "empty", None, "", ""), (901, " ", None, "b", None, "", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = source_mixing.mix_counts(docs).toPandas()
    sizes = got.groupby("source", dropna=False)["size"].sum()
    assert got["taken"].le(2 * got["size"]).all() and len(got) == len(rows)
    weight = {s: (5, 2, 1)[n % 3] for n, s in enumerate(["a", "b", "empty", "é", None])}
    low, high = 0.0, 1e9  # the level at which the capped shares use up the budget
    for _ in range(200):
        level = (low + high) / 2
        dealt = sum(min(2 * v, level * weight[k if isinstance(k, str) else None]) for k, v in sizes.items())
        low, high = (level, high) if dealt < 1.5 * sizes.sum() else (low, level)
    for source, own in got.groupby("source", dropna=False):
        target = min(2 * own["size"].sum(), high * weight[source if isinstance(source, str) else None])
        assert own["target"].iloc[0] == pytest.approx(target, abs=1e-3)
        assert abs(own["taken"].sum() - target) <= 20
    order = source_mixing.mix_order(docs).toPandas()
    assert order["finish_time"].is_monotonic_increasing
    assert order.groupby("doc_id").size().to_dict() == got[got["times"] > 0].set_index("doc_id")["times"].to_dict()


def test_mix_takes_each_repeated_row_on_its_own(spark):
    docs = frame(spark, {i: " ".join(prose(i, 20)) for i in range(8)})
    docs = docs.unionByName(docs.where("doc_id = 3")).unionByName(docs.where("doc_id = 3"))
    times = source_mixing.mix_order(docs).groupBy("doc_id").count().collect()
    mixed = source_mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert {tuple(r) for r in mixed.groupBy("doc_id").count().collect()} == {tuple(r) for r in times}


def test_repeated_lines(spark):
    rows = {
        0: "one two three four five six\n\nshort line", 1: "one two three four five six", 2: "one two CHANGED four five six\nshort line",
        3: "one two three four five six seven", 4: "two three four five six", 5: "one two other other five six", 6: None, 7: "",
        8: "同じ行です\n---\n}", 9: "同じ行です\n---\n}", 10: "short lines",
    }
    found = line_duplicates.repeated_lines(frame(spark, rows)).collect()
    assert {(r.doc_id, r.line_no, r.first_doc_id, r.edits) for r in found} == {(1, 0, 0, 0), (2, 0, 0, 1), (3, 0, 0, 1), (4, 0, 0, 1), (2, 1, 0, 0), (9, 0, 8, 0)}
    kept = {r.doc_id: r.text for r in line_duplicates.without_repeated_lines(frame(spark, rows)).collect()}
    assert kept == rows | {1: "", 2: "", 3: "", 4: "", 9: "---\n}"}


def test_toxicity_learns_from_examples(spark):
    # The slurs are made up.
    rows = {i: " ".join([*prose(i, 40), *(["zorgling", "quabbler"][i % 2 :] if i % 4 == 0 or i % 5 == 1 else [])]) for i in range(400)}
    rows |= {400: None, 401: ""}
    labels = spark.createDataFrame([(i, int("zorgling" in t or "quabbler" in t)) for i, t in list(rows.items())[:200]] + [(3000, None)], "doc_id long, toxic int")
    docs = frame(spark, rows)
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, toxicity.learn(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == ("zorgling" in (t or "") or "quabbler" in (t or "")) for i, t in rows.items())
    assert all(0 <= s <= 1 for s in scores.values())


def test_block_search_equals_full_search():
    import pandas as pd

    draw = np.random.default_rng(3)
    pairs = np.unique(draw.integers(0, [900, 40], (6000, 2)), axis=0)
    postings = pd.DataFrame({"doc_id": pairs[:, 0], "term": pairs[:, 1], "times": draw.integers(1, 5, len(pairs)), "length": 1 + draw.random(900)[pairs[:, 0]]})
    index = toxicity._index(np.arange(40, dtype=np.uint64), draw.random(40) + 0.5, postings, {i: i % 2 for i in range(900)})
    whole = np.zeros((len(index.ids), 40))
    for term in range(40):
        a, b = index.cut[term, 0], index.cut[term, -1]
        whole[index.place[a:b], term] = index.weight[a:b]
    for _ in range(20):
        terms = np.unique(draw.integers(0, 40, 6))
        query = index.vector(terms, np.ones(len(terms)), 1.0)
        best = np.sort(whole[:, terms] @ query)[::-1][: toxicity.NEIGHBOURS]
        assert np.allclose(index.nearest(terms, query)[1], best)


def test_resampling_prefers_the_target(spark):
    rows = {i: " ".join(prose(i, 50)) if i % 5 else "$$$ ### " * 40 for i in range(200)} | {200: None, 201: ""}
    docs = frame(spark, rows)
    drawn = {r.doc_id for r in quality_sampling.resample(docs, docs.where("doc_id % 5 = 1"), keep_percent=80).collect()}
    assert len(drawn) == 162 and not [i for i in drawn if i < 200 and i % 5 == 0]


def test_token_shards_round_trip(spark, monkeypatch):
    monkeypatch.setattr(token_shards, "SHARD_SEQUENCES", 7)
    rows = texts()
    out = token_shards.tokenized(frame(spark, rows)).toPandas()
    assert sorted(out["slot"]) == list(range(len(out)))
    assert (out["slot"] == out["shard"] * 7 + out["row"]).all() and (out["tokens"].str.len() == 2 * token_shards.SEQUENCE_TOKENS).all()
    pieces: dict[int, dict[int, np.ndarray]] = {}
    for r in out.itertuples():
        ids = np.frombuffer(r.tokens, dtype="<u2")
        for doc, at, a, b in zip(r.doc_ids, r.doc_starts, r.seq_starts, [*r.seq_starts[1:], r.n_tokens], strict=True):
            pieces.setdefault(doc, {})[at] = ids[a:b]
    encoder = token_shards.encoding(token_shards.load_ranks(spark, token_shards.default_vocabulary()))
    assert {i: encoder.decode(np.concatenate([p[k] for k in sorted(p)])[:-1].tolist()) for i, p in pieces.items()} == {i: t or "" for i, t in rows.items()}


@pytest.mark.parametrize("count", [1, 2, 5, 64, 1000])
def test_permutation(count):
    assert sorted(token_shards.permuted(np.arange(count), count, 9)) == list(range(count))


def test_secrets_equal_plain_search(spark):
    # All credentials here are made up.
    rows = {
        0: 'é😀 token = "abcdef123" and PASSWORD:short secret=token : abcdefgh', 1: "AKIA" + "Z" * 16 + " AKIAZZ " + "0123456789abcdef" * 2,
        2: None, 3: "", 4: "api_key=" + "a" * 40 + "\napikey : 'q.w-e_r=t'", 5: "token token passwd=1234567",
        6: "-----BEGIN RSA PRIVATE KEY-----",
    }
    found = {(r.doc_id, r.kind, r.start, r.end) for r in secret_scan.find_secrets(frame(spark, rows)).collect()}
    wanted = {
        (i, rule.kind, m.start(), m.end()) for i, text in rows.items() for rule in secret_scan.BASE_RULES + secret_scan.MORE_RULES
        for m in re.finditer(rule.pattern, text or "") if len(m.group(rule.group)) >= rule.at_least
    }
    assert found == wanted and len(found) == 8


def test_secrets_are_searched_in_few_texts_and_lower_case_is_made_once(spark, monkeypatch):
    # All credentials here are made up.  One text comes twice, and one has no document id.
    rows = [(1, "TOKEN=abcdef123"), (1, "TOKEN=abcdef123"), (None, "token=abcdef123"), (2, "İ to\u212aen=abcdef123 ken oke"), (3, "a token"), (4, None), (5, "f" * 30)]
    steps = {}

    def saved(df, label):
        out = tables.saved(df, label)
        steps[label] = df._jdf.queryExecution().optimizedPlan().toString(), out
        return out

    monkeypatch.setattr(secret_scan, "saved", saved)
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(tuple(r) for r in found.collect()) == [(1, "assign", 0, 15), (5, "hex", 0, 30)]
    plan = steps["postings"][0]
    assert "regexp" not in plan and "rlike" not in plan.lower() and plan.count("lower(") == 1
    assert sorted(r.doc_id for r in steps["likely_texts"][1].collect()) == [1, 1, 2, 3]


def test_benchmark_passages(spark):
    item, docs = prose(50, 40), {}
    changed = [w if n % 7 else "other" for n, w in enumerate(item)]
    for i, own in enumerate((item, changed, item[:8], item[5:25], [])):
        docs[i] = " ".join([*prose(60 + i, 80), *own, *prose(70 + i, 80)])
    docs |= {5: None, 6: "", 7: ", ".join(item).upper()}
    tests = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short"), (4, "")], "item_id long, text string")
    found = benchmark_overlap.benchmark_passages(frame(spark, docs), tests).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 1), (1, 1), (3, 1), (7, 1)}
    assert {r.doc_id: r.doc_start - r.item_start for r in found} == {0: 80, 1: 80, 3: 75, 7: 0}


def test_every_change_of_one_or_two_words_in_a_passage_is_found(spark):
    item, docs = prose(90, 13), {}
    for changed in [(), *combinations(range(13), 1), *combinations(range(13), 2), (0, 5, 9), (4, 8, 11)]:
        own = [f"x{n}" if n in changed else w for n, w in enumerate(item)]
        docs[len(docs)] = " ".join([*prose(200 + len(docs), 20), *own, *prose(400 + len(docs), 20)])
    tests = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: r.equal_words for r in benchmark_overlap.benchmark_passages(frame(spark, docs), tests).collect()}
    assert found == {0: 13} | {i: 12 for i in range(1, 14)} | {i: 11 for i in range(14, 92)}


def test_short_and_shared_items(spark):
    template = " ".join(prose(91, 30))
    items = [(i, f"{template} {' '.join(prose(1000 + i, 14))}") for i in range(2_000)]
    items += [(5_000, "one two three four five six"), (5_001, "Yes."), (5_002, " ".join(prose(92, 12)))]
    own = " ".join(prose(1500, 14))  # what item 500 says after the template
    docs = {
        0: f"so {template} end", 1: f"so {own} end", 2: "zero ONE two, three four five six seven", 3: "one two three four five", 4: "yes", 5: "yes yes",
        6: "a " + " ".join(prose(92, 12)), 7: " ".join(template.split()[-8:]) + " " + " ".join(prose(1700, 14)[:6]), 8: None,
    }
    tests = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_overlap.benchmark_passages(frame(spark, docs), tests).collect()}
    assert found == {(0, 0), (1, 500), (2, 5_000), (4, 5_001), (6, 5_002), (7, 700)}


def test_pipeline_on_odd_and_empty_tables(spark, tmp_path):
    docs = frame(spark, texts())
    spark.createDataFrame([(0, 1, 0), (3, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(0, " ".join(prose(2, 30)))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for table in (docs, docs.limit(0), docs.unionByName(docs).unionByName(docs)):
        now = table
        for name, step in corpus_pipeline.STAGES:
            now = step(spark, now, str(tmp_path))
            assert name == "token shards" or now.columns == docs.columns
            if name == "benchmark passages" and not table.isEmpty():
                assert sorted(r.doc_id for r in now.collect()) == [0, 4, 5, 6, 7, 9, 10, 11]
        now.collect()
