"""Generic operators and column helpers against brute force."""

from __future__ import annotations

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from placerank.functions.listing_text import integer_value, price_value
from placerank.functions.numeric import round_half_even
from placerank.operators.ranking import global_position, top_k_per_group
from placerank.plans import listings


def test_salted_top_k_is_exact_with_a_hot_group(spark):
    rng = random.Random(3)
    # Groups made up for the test: group 0 holds most rows, limits differ per
    # group, and values repeat so the tie-break matters.
    rows = []
    for i in range(3000):
        g = 0 if i < 2000 else rng.randrange(1, 20)
        rows.append((g, i, rng.randrange(50), 5 if g == 0 else g % 4))
    df = spark.createDataFrame(rows, "g INT, id INT, v INT, lim INT")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = {(r["g"], r["rank"], r["id"]) for r in top_k_per_group(df, "g", order, F.col("lim"), 5, salt_buckets=7).collect()}

    want = set()
    by_group: dict[int, list] = {}
    for g, i, v, lim in rows:
        by_group.setdefault(g, []).append((-v, i, lim))
    for g, items in by_group.items():
        for rank, (_, i, lim) in enumerate(sorted(items)[: items[0][2]], start=1):
            want.add((g, rank, i))
    assert got == want


@pytest.mark.parametrize("x,want", [(2.0625, 2.062), (0.1875, 0.188), (1.0005, 1.0), (-2.0625, -2.062), (3.0, 3.0)])
def test_half_even_rounding(spark, x, want):
    got = spark.range(1).select(round_half_even(F.lit(x), 3).alias("r")).first()["r"]
    assert got == want


def python_int(text):
    s = text.strip()
    digits = s[1:] if s[:1] in "+-" else s
    return int(s) if digits.isascii() and digits.isdigit() and len(digits) <= 18 else None


def python_price(text):
    rest = text[1:].replace(",", "").strip()
    if not rest or "_" in rest or not rest.isascii():
        return None
    try:
        v = float(rest)
    except ValueError:
        return None
    return None if math.isnan(v) or math.isinf(v) else v


TEXT = st.one_of(
    st.text(alphabet="0123456789 +-,.$eE", max_size=12),
    st.from_regex(r"\$?[0-9]{1,3}(,[0-9]{3}){0,2}(\.[0-9]{1,2})?", fullmatch=True),
    st.text(max_size=6),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_number_text_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = df.select("t", integer_value("t").alias("i"), price_value("t").alias("p")).collect()
    for r in got:
        assert r["i"] == python_int(r["t"]), r["t"]
        want = python_price(r["t"])
        assert (r["p"] is None and want is None) or r["p"] == pytest.approx(want), r["t"]


def test_global_position_matches_a_sort(spark):
    rng = random.Random(5)
    # Rows made up for the test, spread over many partitions, with repeated
    # scores so the unique key decides ties.
    rows = [(i, float(rng.randrange(40))) for i in range(2500)]
    df = spark.createDataFrame(rows, "k BIGINT, score DOUBLE").repartition(13)
    got = {r["k"]: r["position"] for r in global_position(df, [F.col("score").desc(), F.col("k").asc()]).collect()}
    want = {k: i + 1 for i, (k, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == want


def test_top_listings_same_either_way(spark, odd):
    """Broadcasting the saved searches or shuffling them selects the same rows."""
    broadcast = {tuple(r) for r in listings.top_listings(spark, odd).collect()}
    shuffled = {tuple(r) for r in listings.top_listings(spark, odd, broadcast_max_searches=0).collect()}
    assert broadcast == shuffled and broadcast
