"""Groups of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from placerank.llm.similarity_join import similar_groups
from tests.llm.test_documents import frame, plain_groups, prose, texts


def edited(base: list[str], seed: int, edits: int) -> str:
    copy = list(base)
    for k in random.Random(seed).sample(range(len(copy)), edits):
        copy[k] = f"edit{seed}x{k}"
    return " ".join(copy)


@pytest.mark.parametrize(("size", "percent"), [(5, 80), (2, 60)])
def test_groups_equal_those_of_all_pairs(spark, size, percent):
    rows = texts()
    first, second, passage = prose(20, 150), prose(21, 90), prose(22, 60)
    rows |= {100 + i: edited(first, i, i % 6) for i in range(60)}
    rows |= {200 + i: edited(second, i, 1 + i % 3) for i in range(20)}
    # A passage that many documents share makes none of them similar.
    rows |= {300 + i: " ".join(passage + prose(400 + i, 80)) for i in range(40)}
    rows |= {350 + i: " ".join(first[: 150 - 6 * i]) for i in range(12)}
    found = similar_groups(frame(spark, rows), size, percent).collect()
    assert {r.doc_id: r.component_id for r in found} == plain_groups(rows, size, percent)
    sizes = {r.doc_id: r.n_shingles for r in found}
    assert (sizes[4], sizes[5], sizes[6], sizes[7]) == (0, 0, 0, 1)


def test_repeated_rows_rows_without_id_and_no_rows(spark):
    docs = frame(spark, {3: "one two three", 2: "one two three", 5: None})
    docs = docs.unionByName(docs).unionByName(docs.selectExpr("cast(null as long) doc_id", *docs.columns[1:]))
    assert sorted(tuple(r) for r in similar_groups(docs).collect()) == [(2, 1, 2), (2, 1, 2), (3, 1, 2), (3, 1, 2), (5, 0, 5), (5, 0, 5)]
    assert similar_groups(docs.where("doc_id > 9")).count() == 0
