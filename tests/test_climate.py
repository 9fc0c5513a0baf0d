"""Climate building blocks: seasons, season-year statistics and the exact
nearest-station join against brute force."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from placerank.functions.seasons import season_name, season_start
from placerank.operators import nearest
from placerank.operators.nearest import nearest_stations
from placerank.plans import climate


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(a))


@pytest.mark.parametrize("day,start,name", [
    ("2009-12-01", "2009-12-01", "Winter"), ("2010-01-15", "2009-12-01", "Winter"),
    ("2010-02-28", "2009-12-01", "Winter"), ("2012-02-29", "2011-12-01", "Winter"),
    ("2010-03-01", "2010-03-01", "Spring"), ("2010-05-31", "2010-03-01", "Spring"),
    ("2010-06-01", "2010-06-01", "Summer"), ("2010-08-31", "2010-06-01", "Summer"),
    ("2010-09-01", "2010-09-01", "Fall"), ("2010-11-30", "2010-09-01", "Fall"),
    ("2010-12-31", "2010-12-01", "Winter"),
])
def test_season_buckets(spark, day, start, name):
    df = spark.createDataFrame([(dt.date.fromisoformat(day),)], "d DATE")
    r = df.select(season_start("d").alias("s")).select("s", season_name("s").alias("n")).first()
    assert (r["s"].isoformat(), r["n"]) == (start, name)


def test_season_year_stats_rules(spark):
    # Readings made up for the test: one winter spanning the new year, a
    # season whose precipitation is all missing, a repeated reading that
    # counts twice, and a dummy row with no station.
    rows = [
        ("s", "2010-12-05", 1.0, -2.0, 4.0, 1.0), ("s", "2011-01-10", 3.0, -6.0, 5.0, None),
        ("s", "2011-01-10", 3.0, -6.0, 5.0, None), ("s", "2011-02-20", None, -1.0, 9.0, 2.5),
        ("s", "2011-06-01", 20.0, 15.0, 25.0, None), (None, None, 9.0, 9.0, 9.0, 9.0),
    ]
    df = spark.createDataFrame(
        [(s, dt.date.fromisoformat(d) if d else None, a, lo, hi, p, None, None, None) for s, d, a, lo, hi, p in rows],
        "station STRING, time DATE, tavg DOUBLE, tmin DOUBLE, tmax DOUBLE, prcp DOUBLE, snow DOUBLE, wspd DOUBLE, "
        "loaded_at TIMESTAMP",
    )
    got = {
        r["season_start"].isoformat(): tuple(r)[2:]
        for r in climate.season_year_stats_of(climate.clean_daily_of(df)).collect()
    }
    assert got == {
        "2010-12-01": ("Winter", dt.date(2010, 12, 5), 7.0 / 3, -6.0, 9.0, 3.5),
        "2011-06-01": ("Summer", dt.date(2011, 6, 1), 20.0, 15.0, 25.0, 0.0),
    }


def test_nearest_stations_match_brute_force(spark):
    rng = random.Random(11)
    # Stations and points made up for the test, many near the poles and the
    # date line where grid cells wrap, plus two stations at one spot.
    def spot():
        kind = rng.random()
        if kind < 0.2:
            return rng.uniform(80, 90) * rng.choice([-1, 1]), rng.uniform(-180, 180)
        if kind < 0.4:
            return rng.uniform(-60, 60), rng.choice([rng.uniform(175, 180), rng.uniform(-180, -175)])
        if kind < 0.7:
            return rng.uniform(40, 41), rng.uniform(-75, -74)
        return rng.uniform(-90, 90), rng.uniform(-180, 180)

    stations = [(f"st{i:03d}", *spot()) for i in range(80)]
    stations.append(("st998", stations[0][1], stations[0][2]))
    stations.append(("st999", None, 10.0))
    points = [(i, *spot()) for i in range(60)] + [(60, stations[0][1], stations[0][2]), (61, None, 0.0)]
    k = 6
    st_df = spark.createDataFrame(stations, "station STRING, lat DOUBLE, lon DOUBLE")
    pt_df = spark.createDataFrame(points, "pid BIGINT, lat DOUBLE, lon DOUBLE")
    got = {}
    for r in nearest_stations(pt_df, ["pid"], st_df, k).collect():
        got.setdefault(r["pid"], []).append((r["rank"], r["station"], r["distance_km"]))

    usable = [s for s in stations if s[1] is not None]
    for pid, lat, lon in points:
        if lat is None:
            assert pid not in got
            continue
        want = sorted((haversine(lat, lon, s[1], s[2]), s[0]) for s in usable)[:k]
        have = sorted(got[pid])
        assert [h[0] for h in have] == list(range(1, k + 1))
        assert [h[1] for h in have] == [w[1] for w in want], pid
        for h, w in zip(have, want):
            assert h[2] == pytest.approx(w[0], abs=1e-6)


def test_few_candidates_among_crowded_stations(spark):
    rng = random.Random(5)
    # Made up for the test: 2,000 stations in one city, a hundred all over the globe.
    spots = [(rng.uniform(40.0, 40.3), rng.uniform(-74.3, -74.0)) for _ in range(2000)]
    spots += [(rng.uniform(-80, 80), rng.uniform(-180, 180)) for _ in range(100)]
    stations = [(f"st{i:04d}", *spot) for i, spot in enumerate(spots)]
    points = [(i, rng.uniform(40.0, 40.3), rng.uniform(-74.3, -74.0)) for i in range(200)]
    st = spark.createDataFrame(stations, "_sid STRING, _slat DOUBLE, _slon DOUBLE")
    pts = spark.createDataFrame(points, "pid BIGINT, _plat DOUBLE, _plon DOUBLE")
    met = nearest.candidates(nearest.start_levels(pts, ["pid"], st, 1, True), st, True).groupBy("pid").count()
    most = {r["pid"]: r["count"] for r in met.collect()}
    assert len(most) == len(points) and max(most.values()) <= 50

    st, pts = st.toDF("station", "lat", "lon"), pts.toDF("pid", "lat", "lon")
    for limit in (20_000, 0):  # broadcast, shuffle
        got = {r["pid"]: r["station"] for r in nearest_stations(pts, ["pid"], st, 1, broadcast_max_stations=limit).collect()}
        assert got == {p: min((haversine(lat, lon, s[1], s[2]), s[0]) for s in stations)[1] for p, lat, lon in points}


def test_fewer_stations_than_asked(spark):
    st_df = spark.createDataFrame([("a", 0.0, 0.0), ("b", 10.0, 10.0)], "station STRING, lat DOUBLE, lon DOUBLE")
    pt_df = spark.createDataFrame([(1, 1.0, 1.0)], "pid BIGINT, lat DOUBLE, lon DOUBLE")
    got = [(r["rank"], r["station"]) for r in nearest_stations(pt_df, ["pid"], st_df, 10).orderBy("rank").collect()]
    assert got == [(1, "a"), (2, "b")]


def test_climatology_window_is_inclusive(spark, sf001):
    daily = climate.scan_daily_range(spark, sf001)
    bounds = daily.agg(F.min("time"), F.max("time")).first()
    assert tuple(bounds) == (dt.date(2009, 12, 1), dt.date(2019, 11, 30))
