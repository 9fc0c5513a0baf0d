"""Plan checks: filters and column choices reach the Parquet scan, no job
runs Python per row, and pages are read once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from placerank.operators.ranking import first_of_subgroups
from placerank.plans import climate, listings, scoring


def executed(df) -> str:
    """The physical plan, with scan details (filters, read schema) in full."""
    conf = df.sparkSession.conf
    old = conf.get("spark.sql.maxMetadataStringLength")
    conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        conf.set("spark.sql.maxMetadataStringLength", old)


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


LAZY_JOBS = [
    climate.scan_daily_range, climate.clean_daily, climate.season_year_stats, climate.station_season_normals,
    climate.climatology, scoring.filter_rentals, scoring.score_rentals, scoring.rental_scores_all_bedrooms,
    scoring.approx_rent_quantiles, scoring.score_income, scoring.income_distribution, scoring.city_demographics,
    scoring.score_weather, scoring.weather_scores_all_preferences, listings.clean_listing_feed,
    listings.page_manifest, listings.extract_listing_ids, listings.extract_housing_tokens,
    listings.extract_page_features, listings.page_rejects, listings.top_listings, listings.approx_distinct_postings,
]


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_python_per_row(spark, sf001, job):
    plan = executed(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_rank_all_profiles_stays_in_the_jvm(spark, sf001):
    plan = executed(scoring.rank_all_profiles(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_date_window_reaches_the_scan(spark, sf001):
    plan = executed(climate.scan_daily_range(spark, sf001))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time,2009-12-01), LessThanOrEqual(time,2019-11-30)" \
        in plan


def test_rent_scan_reads_only_what_it_needs(spark, sf001):
    plan = executed(scoring.score_rentals(spark, sf001))
    scan = next(line for line in plan.splitlines() if "listings.parquet" in line)
    assert "GreaterThan(price,100.0)" in scan and "EqualTo(bedrooms,2)" in scan
    assert "ReadSchema: struct<price:double,site:string,bedrooms:bigint,square_feet:bigint>" in scan


@pytest.mark.parametrize("job", [listings.extract_page_features, listings.page_rejects, listings.extract_listing_ids])
def test_pages_are_read_once(spark, sf001, job):
    plan = optimized(job(spark, sf001))
    assert sum("MapInArrow" in line for line in plan.splitlines()) == 1


def test_growing_tables_are_read_once_per_ranking(spark, sf001):
    """Grouped bounds read a materialised input, so the metric merge scans
    listings and income once each and reads the daily readings only through
    the checkpoint of the per-season table (never a second aggregation)."""
    plan = executed(scoring.city_metrics(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    count = {t: sum(f"/{t}.parquet" in line for line in scans) for t in ("listings", "income", "daily_weather")}
    assert count == {"listings": 1, "income": 1, "daily_weather": 0}


@pytest.mark.parametrize("job", [scoring.rank_cities, scoring.income_distribution, scoring.rank_all_profiles])
def test_positions_need_no_single_partition(spark, sf001, job):
    """Positions come from range-partitioned sorts or per-profile windows;
    no step gathers all rows into one task."""
    df = job(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    assert "SinglePartition" not in executed(df)


def test_rows_beyond_a_limit_are_cut_before_the_shuffle(spark):
    rows = spark.range(100).selectExpr("id % 3 AS g", "id")
    plan = executed(first_of_subgroups(rows, "g", [F.col("id")], F.lit(5), 5, 4, ["id"]))
    assert plan.rindex("WindowGroupLimit") > plan.index("Exchange hashpartitioning")
