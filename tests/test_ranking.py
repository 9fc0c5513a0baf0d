"""Golden rankings on small tables built here, worked out by hand, plus the
ranking's decisions and laws on the sample tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from placerank.plans import scoring
from tests.conftest import folder

# Every table below is made up for the test: three cities and just enough
# rows to give each metric a clear order.
CITIES = [(1, "a", 0.0, 0.0, "s1", "A"), (2, "b", 1.0, 1.0, "s1", "B"), (3, "c", 2.0, 2.0, "s2", "C")]
# Rent (2 bedrooms): a 2000/1000*2 = 4, b 1500/1000*2 = 3, c 1000/1000*2 = 2.
# The b row with 0 square feet has no ratio and the 90-dollar row is dropped.
LISTINGS = [
    (1, 2000.0, "a", 2, 1000), (2, 1500.0, "b", 2, 1000), (3, 1000.0, "c", 2, 1000),
    (4, 1800.0, "b", 2, 0), (5, 90.0, "a", 2, 10), (6, 5000.0, "c", 3, 100),
]
ZIPS = [(10, 1, "X"), (20, 2, "X"), (30, 3, "X")]
# Income: a all in the top bracket (6), b all in the lowest (1), c half and half (3.5).
INCOME = [
    (10, "$200,000 or more", 100.0, 1), (20, "$1 under $25,000", 100.0, 1),
    (30, "$1 under $25,000", 50.0, 1), (30, "$200,000 or more", 50.0, 1),
]
# Survey: diversity 10/20/30, education 20/10/30, transit share 5/15/10.
SURVEY = [("a", 10.0, 20.0, 50.0, 5.0, 1.0, 1.0), ("b", 20.0, 10.0, 50.0, 15.0, 1.0, 1.0),
          ("c", 30.0, 30.0, 50.0, 10.0, 1.0, 1.0)]
# Seasonal normals.  Index = tavg + (tmin + tmax) / 2.  Summer (Cooler, so
# negated): a 40, b 60, c 40 -> normalised a 1, b 0, c 1.  Winter (Warmer):
# a 0, b 20, c 10 -> a 0, b 1, c 0.5.  Sums 1, 1, 1.5 -> weather a 0, b 0, c 1.
WEATHER = [
    ("a", "Summer", 20.0, 10.0, 30.0, 1.0), ("b", "Summer", 30.0, 20.0, 40.0, 1.0),
    ("c", "Summer", 20.0, 10.0, 30.0, 1.0), ("a", "Winter", 0.0, -10.0, 10.0, 1.0),
    ("b", "Winter", 10.0, 0.0, 20.0, 1.0), ("c", "Winter", 5.0, -5.0, 15.0, 1.0),
]


def frames(spark, extra_zips=(), extra_income=()):
    return dict(
        cities=spark.createDataFrame(CITIES, "city_id BIGINT, city STRING, lat DOUBLE, lon DOUBLE, station STRING, "
                                             "formatted_name STRING"),
        listings=spark.createDataFrame(LISTINGS, "id BIGINT, price DOUBLE, site STRING, bedrooms BIGINT, "
                                                 "square_feet BIGINT"),
        income=spark.createDataFrame(INCOME + list(extra_income), "zip BIGINT, bracket STRING, agi DOUBLE, "
                                                                  "returns BIGINT"),
        zip_codes=spark.createDataFrame(ZIPS + list(extra_zips), "zip BIGINT, city_id BIGINT, state STRING"),
        demographics=spark.createDataFrame(SURVEY, "city STRING, diversity DOUBLE, education DOUBLE, drove DOUBLE, "
                                                   "transit DOUBLE, walked DOUBLE, other DOUBLE"),
        weather=spark.createDataFrame(WEATHER, "city STRING, season STRING, tavg DOUBLE, tmin DOUBLE, tmax DOUBLE, "
                                               "prcp DOUBLE"),
    )


def test_constant_metric_adds_nothing(spark):
    # A metric equal for every city normalises to 0/0, which is NULL and adds
    # nothing: c = 0 + .5 + 1.25 + (none) + 1 + 3 = 5.75.
    metrics = scoring.city_metrics_of(**frames(spark)).withColumn("education", F.lit(7.0))
    scored = scoring.scored_of(metrics, ("Weather", "Commute", "Diversity"))
    rows = {r["city_id"]: r for r in scored.collect()}
    assert all(r["education"] is None for r in rows.values())
    assert rows[3]["score"] == 5.75


def test_zero_area_does_not_poison_rent(spark):
    rent = scoring.score_rentals_of(frames(spark)["listings"], frames(spark)["cities"], 2)
    assert {r["city_id"]: r["rental_score"] for r in rent.collect()} == {1: 4.0, 2: 3.0, 3: 2.0}


def test_normalised_metrics_laws(spark):
    normed = scoring.normalized_metrics(spark, folder("sf0.01"))
    for m in scoring.METRICS:
        lo, hi, distinct = normed.agg(F.min(m), F.max(m), F.countDistinct(m)).first()
        if distinct >= 2:
            assert lo == 0.0 and hi == 1.0, m
        if lo is not None:
            assert 0.0 <= lo <= hi <= 1.0, m
