"""One small case per rule the jobs keep on purpose, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from placerank.plans import climate, listings, readings, scoring


def test_page_count_rounds_down(spark):
    # Saved searches made up for the test.
    searches = spark.createDataFrame(
        [(1, "x", "a", "apa", "newest", 119), (2, "x", "b", "apa", "price_asc", 120),
         (3, "x", "c", "apa", "price_desc", 250)],
        "search_id BIGINT, site STRING, area STRING, category STRING, sort_by STRING, `limit` INT",
    )
    pages = {(r["search_id"], r["page"], r["offset"], r["url"]) for r in listings.page_manifest_of(searches).collect()}
    assert pages == {
        (2, 0, 0, "https://x.boards.example/search/b/apa?sort=priceasc"),
        (3, 0, 0, "https://x.boards.example/search/c/apa?sort=pricedsc"),
        (3, 1, 120, "https://x.boards.example/search/c/apa?s=120&sort=pricedsc"),
    }


@pytest.mark.parametrize("text,price", [
    ("$1,250", 1250.0), ("950", 50.0), ("$85", 85.0), ("$1,000.50", 1000.5), (None, None),
])
def test_price_drops_its_first_character(spark, text, price):
    feed = spark.createDataFrame(
        [("7", None, "n", "u", "2020-09-01 10:00", "2020-09-01 10:00", text, None, True, None, "s", "a", "apa",
          dt.datetime(2020, 9, 1))],
        listings.SCHEMAS["listing_feed"],
    )
    row = listings.clean_listing_feed_of(feed).first()
    assert row["price"] == price and row["id"] == 7


@pytest.mark.parametrize("text", ["$call", "$", "x", "$1.2.3"])
def test_unreadable_price_is_a_reject(spark, text):
    feed = spark.createDataFrame(
        [("07", None, "n", "u", "2020-09-01 10:00", "2020-09-01 10:00", text, None, True, None, "s", "a", "apa",
          dt.datetime(2020, 9, 1))],
        listings.SCHEMAS["listing_feed"],
    )
    assert listings.clean_listing_feed_of(feed).count() == 0
    reject = listings.feed_rejects_of(feed).first()
    assert (reject["stage"], reject["id"], reject["failed"]) == ("feed", "07", ["price"])


def test_normals_average_seasonal_extremes(spark):
    # Two winters of one station, made up for the test: the tmin normal is the
    # mean of each winter's lowest minimum, not the mean of daily minima.
    rows = [
        ("s", "2010-01-01", 0.0, -10.0, 5.0, 1.0), ("s", "2010-01-02", 2.0, 0.0, 4.0, 1.0),
        ("s", "2011-01-01", 4.0, -2.0, 9.0, None), ("s", "2011-01-02", 6.0, 2.0, 7.0, None),
    ]
    df = spark.createDataFrame(
        [(s, dt.date.fromisoformat(d), a, lo, hi, p) for s, d, a, lo, hi, p in rows],
        "station STRING, time DATE, tavg DOUBLE, tmin DOUBLE, tmax DOUBLE, prcp DOUBLE",
    )
    normals = climate.station_season_normals_of(climate.season_year_stats_of(df)).first()
    # Winter 2009/10: tavg 1, tmin -10, tmax 5, prcp 2; winter 2010/11: 5, -2, 9, 0.
    assert (normals["season"], normals["tavg"], normals["tmin"], normals["tmax"], normals["prcp"]) == (
        "Winter", 3.0, -6.0, 7.0, 1.0
    )


def test_unknown_bracket_stays_in_the_total(spark):
    # Income rows made up for the test: one known label and one upper-cased.
    income = spark.createDataFrame(
        [(1, "$200,000 or more", 60.0, 1), (1, "$200,000 OR MORE", 40.0, 1)],
        "zip BIGINT, bracket STRING, agi DOUBLE, returns BIGINT",
    )
    zips = spark.createDataFrame([(1, 5, "X")], "zip BIGINT, city_id BIGINT, state STRING")
    shares = {r["bracket"]: r["pct"] for r in scoring.income_by_city_of(income, zips).collect()}
    assert shares == {"$200,000 or more": 0.6, "$200,000 OR MORE": 0.4}
    score = scoring.score_income_of(income, zips).first()["income_score"]
    assert score == pytest.approx(0.6 * 6)


def test_income_chart_keeps_the_list_order(spark, sf001):
    names = [r["formatted_name"] for r in listings.Tables(spark, sf001).cities.orderBy(F.desc("city_id")).limit(3).collect()]
    chart = scoring.income_distribution(spark, sf001, names + ["Nowhere At All"])
    got = [r["formatted_name"] for r in chart.orderBy("position").collect()]
    assert got == names


def test_completing_readings_deals_out_the_days_once(spark, monkeypatch):
    # The stations and readings are made up.  One reading comes twice, one has no day, and station X isn't listed.
    stations = spark.createDataFrame([("A", 1.0, 1.0), ("B", 1.0, 1.001), ("C", 1.0, 3.0)], "station string, lat double, lon double")
    first, second, third = (dt.date(2015, 1, d) for d in (1, 2, 3))
    landed = dt.datetime(2015, 2, 1)
    rows = [
        ("A", first, 1.0, 0.0, 2.0, None, landed), ("A", third, 3.0, 1.0, 4.0, 0.5, landed),
        ("B", second, 7.0, None, 9.0, None, landed), ("B", second, 7.0, None, 9.0, None, landed), ("B", None, 8.0, 8.0, 8.0, 8.0, landed),
        ("X", first, 5.0, None, 5.0, 5.0, landed), (None, first, 6.0, 6.0, 6.0, 6.0, landed),
    ]
    daily = spark.createDataFrame(rows, "station string, time date, tavg double, tmin double, tmax double, prcp double, loaded_at timestamp")
    wanted = [
        ("A", first, 1.0, 0.0, 2.0, None, 0), ("A", second, 7.0, None, 9.0, None, 2), ("A", third, 3.0, 1.0, 4.0, 0.5, 0),
        ("B", second, 7.0, None, 9.0, None, 0), ("X", first, 5.0, None, 5.0, 5.0, 0),
    ]
    monkeypatch.setattr(readings, "ROWS_PER_TASK", 10)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        # The neighbours of too many stations for a broadcast are joined by shuffling.
        for broadcast_rows in (readings.BROADCAST_ROWS, 0):
            monkeypatch.setattr(readings, "BROADCAST_ROWS", broadcast_rows)
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
            done = readings.complete_daily_readings_of(daily, stations)
            if broadcast_rows:
                assert done._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
            assert sorted(tuple(r) for r in done.collect()) == wanted
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
