"""Completeness of station records per season."""

from __future__ import annotations

from datetime import date

from placerank.plans import climate


def test_days_count_once_and_empty_seasons_show(spark):
    # Readings made up for this test.
    rows = [("a", date(2020, 2, 28), 1.0), ("a", date(2020, 2, 28), None), ("a", date(2020, 2, 29), None),
            ("b", date(2020, 3, 1), 2.0), ("c", date(2020, 3, 5), 2.0), (None, date(2020, 3, 1), 1.0)]
    daily = spark.createDataFrame(rows, "station string, time date, tavg double").selectExpr(
        "*", "0D AS tmin", "0D AS tmax", "0D AS prcp")
    got = climate.station_coverage_of(daily, "2020-02-26", "2020-03-02").collect()
    assert sorted((r.station, r.season, r.days, r.reading_share, r.tavg_share) for r in got) == [
        ("a", "Spring", 2, 0.0, 0.0), ("a", "Winter", 4, 0.5, 0.25), ("b", "Spring", 2, 0.5, 0.5), ("b", "Winter", 4, 0.0, 0.0),
    ]


def test_default_window_has_forty_seasons(spark, odd):
    got = climate.station_coverage(spark, odd).groupBy("station").agg({"days": "sum", "season": "count"}).collect()
    assert got and {(r["sum(days)"], r["count(season)"]) for r in got} == {(3652, 40)}


def test_late_readings_count_from_the_close_of_their_season(spark):
    # Readings made up for the test: winter closes on 1 March.
    daily = spark.sql("""
        SELECT * FROM VALUES
          ("a", DATE "2012-02-29", TIMESTAMP "2012-03-01 00:00:00"), ("a", DATE "2011-12-01", TIMESTAMP "2012-03-04 12:00:00"),
          ("a", DATE "2012-02-29", TIMESTAMP "2012-02-29 23:59:59"), ("a", DATE "2012-03-01", TIMESTAMP "2012-03-05 00:00:00"),
          (NULL, DATE "2012-02-29", TIMESTAMP "2013-03-01 00:00:00") AS t(station, time, loaded_at)""")
    got = [(r.station, str(r.season_start), r.season, *r[3:]) for r in climate.late_readings_of(daily).collect()]
    assert got == [("a", "2011-12-01", "Winter", 2, 1.75, 3.5)]
