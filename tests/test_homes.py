"""Homes over time on small invented listings, and rankings of submitted forms."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from placerank.operators.skyline import unbeaten
from placerank.plans import homes, readings
from placerank.plans.submissions import rank_submitted_profiles
from placerank.sources.tables import SCHEMAS, Tables


def listing(id_, repost_of=None, created="2020-09-01 10:00", updated="2020-09-03 10:00", price=900.0, site="s", bedrooms=2, feet=800):
    return (id_, repost_of, "n", "u", created, updated, price, True, 0.0, 0.0, site, bedrooms, feet)


def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["listings"])


def test_reposts_in_circles_long_chains_and_through_unstored_ids(spark):
    rows = [listing(1, 3), listing(2, 1), listing(3, 2, price=None), listing(3, 2, price=700.0)]  # a circle
    rows += [listing(i, i - 1, price=float(i)) for i in range(101, 160)]  # a chain; 100 isn't stored
    rows += [listing(205, 200), listing(206, 200), listing(300, 300, price=None), listing(400)]
    random.Random(1).shuffle(rows)
    got = {r.first_id: tuple(r)[1:] for r in homes.repost_histories_of(table(spark, rows)).collect()}
    dates = ("2020-09-01 10:00", "2020-09-03 10:00")
    assert got == {
        1: (3, *dates, 700.0, 900.0), 101: (59, *dates, 101.0, 159.0), 205: (2, *dates, 900.0, 900.0),
        300: (1, *dates, None, None), 400: (1, *dates, 900.0, 900.0),
    }


def test_supply_per_day(spark):
    rows = [
        listing(1), listing(1, updated="2020-09-04"), listing(2, created="2020-09-03", updated="2020-09-03"),
        listing(3, created="2020-09-08", updated="2020-09-09"), listing(4, created="2020-09-08", updated="2020-09-07"),
        listing(5, created="2020-02-30"), listing(6, created="yesterday"), listing(1, site="t", updated="2020-09-01"),
    ]
    got = {(r.site, r.day.day): tuple(r)[2:] for r in homes.homes_on_offer_of(table(spark, rows)).collect()}
    assert got == {
        ("s", 1): (1, 1, 0), ("s", 2): (1, 0, 0), ("s", 3): (2, 1, 1), ("s", 4): (1, 0, 1), ("s", 8): (1, 1, 0), ("s", 9): (1, 0, 1), ("t", 1): (1, 1, 1),
    }


def test_price_against_the_last_week_with_postings(spark):
    rows = [listing(1, price=800.0), listing(2, price=1600.0), listing(3, created="2020-09-23", price=2400.0), listing(4, created="2020-09-23", bedrooms=3)]
    got = {r.id: (r.market_week, r.market_median, r.times_market) for r in homes.price_against_market_of(table(spark, rows)).collect()}
    assert got == {1: (None,) * 3, 2: (None,) * 3, 3: (date(2020, 8, 31), 1.5, 2.0), 4: (None,) * 3}


@pytest.mark.parametrize("days", [1, 10])
def test_rent_quantiles_come_from_the_summaries(spark, days, tmp_path):
    draw, rents = random.Random(3), {}
    for n in range(6_000):
        day = date(2020, 9, 1) + timedelta(draw.choice([0, 1, 2, 9, 10, 30]))
        rents.setdefault(day, []).append(float(draw.randint(101, 5_000)))
    rows = [listing(n, created=str(d), price=p, feet=2) for d, own in rents.items() for n, p in enumerate(own)]
    table(spark, rows).write.parquet(f"{tmp_path}/listings.parquet")
    got = homes.rent_trend(spark, str(tmp_path), days=days, summaries=f"{tmp_path}/summaries").collect()
    assert {r.day for r in got} == set(rents)
    assert spark.read.parquet(f"{tmp_path}/summaries").count() == len(rents)
    for r in got:
        span = [p for d, own in rents.items() if r.day - timedelta(days) < d <= r.day for p in own]
        assert r.n == len(span)
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            assert value in span
            assert sum(p <= value for p in span) >= (q - 0.01) * r.n and sum(p < value for p in span) <= (q + 0.01) * r.n


def test_estimated_rents(spark, sf001):
    stored = Tables(spark, sf001).listings
    got = homes.estimate_rents_of(stored).toPandas()
    assert len(got) == stored.count() and (got["estimate"] > 0).all()
    hidden = homes.estimate_rents_of(stored.withColumn("price", F.when(F.col("id") % 5 != 0, F.col("price")))).toPandas()
    assert sorted(hidden["estimate"].round(6)) == sorted(got["estimate"].round(6))
    known = got[got["price"] > 100]
    median = known[~known["held_out"]]["price"].median()
    held = known[known["held_out"]]
    error = (held["estimate"] / held["price"]).map(math.log).abs().mean()
    assert error < 0.96 * (median / held["price"]).map(math.log).abs().mean()


def test_rows_that_no_other_row_beats(spark):
    draw = random.Random(5)
    rows = [(i, *[draw.choice([None, 0.0, 1.0, 2.0, 3.0]) for _ in range(3)]) for i in range(200)] + [(900, 3.0, 3.0, 0.0), (901, 3.0, 3.0, 0.0)]
    values = {r[0]: [v or 0.0 for v in r[1:]] for r in rows}
    want = {i for i, v in values.items() if not any(w != v and all(a >= b for a, b in zip(w, v, strict=True)) for w in values.values())}
    df = spark.createDataFrame(rows, "id long, a double, b double, c double")
    assert {r.id for r in unbeaten(df.repartition(7), ["a", "b", "c"]).collect()} == want
    assert unbeaten(df.where("id < 0"), ["a", "b", "c"]).count() == 0


def test_a_complete_enough_station_is_needed(spark, sf001):
    loose, strict = (readings.choose_city_stations(spark, sf001, min_share=s).toPandas().set_index("city_id")["rank"] for s in (0.5, 0.8))
    assert (strict.fillna(99) >= loose.fillna(99)).all()
    with pytest.raises(ValueError, match="min_share"):
        readings.choose_city_stations(spark, sf001, min_share=0)
