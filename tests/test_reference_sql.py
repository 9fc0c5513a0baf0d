"""Every query with reference SQL returns exactly the SQL's rows (floats to
nine significant digits) on the sample tables and on the dirty tables."""

from __future__ import annotations

import pytest

from placerank.plans import cities, climate, homes, listings, readings, scoring, source_keys
from tests.oracle import assert_same_rows, assert_same_rows_in_duckdb, run_sql

CASES = [
    ("scan_daily_range", climate.scan_daily_range, climate.SCAN_DAILY_RANGE_SQL),
    ("clean_daily", climate.clean_daily, climate.CLEAN_DAILY_SQL),
    ("season_buckets", climate.season_buckets, climate.SEASON_BUCKETS_SQL),
    ("season_year_stats", climate.season_year_stats, climate.SEASON_YEAR_STATS_SQL),
    ("station_season_normals", climate.station_season_normals, climate.STATION_SEASON_NORMALS_SQL),
    ("climatology", climate.climatology, climate.BUILD_CLIMATOLOGY_SQL),
    ("nearest_stations", climate.nearest_stations, climate.NEAREST_STATIONS_SQL),
    ("nth_nearest_station", climate.nth_nearest_station, climate.NTH_NEAREST_STATION_SQL),
    ("climatology_by_nearest_station", climate.climatology_by_nearest_station,
     climate.CLIMATOLOGY_BY_NEAREST_STATION_SQL),
    ("listing_nearest_station", climate.listing_nearest_station, climate.LISTING_NEAREST_STATION_SQL),
    ("filter_rentals", scoring.filter_rentals, scoring.FILTER_RENTALS_SQL),
    ("rental_ratio_by_site", scoring.rental_ratio_by_site, scoring.RENTAL_RATIO_BY_SITE_SQL),
    ("score_rentals", scoring.score_rentals, scoring.SCORE_RENTALS_SQL),
    ("rental_scores_all_bedrooms", scoring.rental_scores_all_bedrooms, scoring.RENTAL_SCORES_ALL_BEDROOMS_SQL),
    ("approx_rent_quantiles", scoring.approx_rent_quantiles, scoring.APPROX_RENT_QUANTILES_SQL),
    ("income_by_city", scoring.income_by_city, scoring.INCOME_BY_CITY_SQL),
    ("income_weight_terms", scoring.income_weight_terms, scoring.INCOME_WEIGHT_TERMS_SQL),
    ("score_income", scoring.score_income, scoring.SCORE_INCOME_SQL),
    ("income_distribution", scoring.income_distribution, scoring.INCOME_DISTRIBUTION_SQL),
    ("city_demographics", scoring.city_demographics, scoring.CITY_DEMOGRAPHICS_SQL),
    ("city_season_means", scoring.city_season_means, scoring.CITY_SEASON_MEANS_SQL),
    ("season_weather_index", scoring.season_weather_index, scoring.SEASON_WEATHER_INDEX_SQL),
    ("score_weather", scoring.score_weather, scoring.SCORE_WEATHER_SQL),
    ("weather_scores_all_preferences", scoring.weather_scores_all_preferences,
     scoring.WEATHER_SCORES_ALL_PREFERENCES_SQL),
    ("city_metrics", scoring.city_metrics, scoring.CITY_METRICS_SQL),
    ("normalized_metrics", scoring.normalized_metrics, scoring.NORMALIZED_METRICS_SQL),
    ("weighted_metrics", scoring.weighted_metrics, scoring.WEIGHTED_METRICS_SQL),
    ("rank_cities", scoring.rank_cities, scoring.RANK_CITIES_SQL),
    ("top_city", scoring.top_city, scoring.TOP_CITY_SQL),
    ("unmatched_source_keys", source_keys.unmatched_source_keys, source_keys.UNMATCHED_SOURCE_KEYS_SQL),
    ("scan_listing_feed", listings.scan_listing_feed, listings.SCAN_LISTING_FEED_SQL),
    ("page_manifest", listings.page_manifest, listings.PAGE_MANIFEST_SQL),
    ("clean_listing_feed", listings.clean_listing_feed, listings.CLEAN_LISTING_FEED_SQL),
    ("top_listings", listings.top_listings, listings.TOP_LISTINGS_SQL),
    ("approx_distinct_postings", listings.approx_distinct_postings, listings.APPROX_DISTINCT_POSTINGS_SQL),
    ("repost_histories", homes.repost_histories, homes.REPOST_HISTORIES_SQL),
    ("homes_on_offer", homes.homes_on_offer, homes.HOMES_ON_OFFER_SQL),
    ("price_against_market", homes.price_against_market, homes.PRICE_AGAINST_MARKET_SQL),
    ("station_gaps", readings.station_gaps, readings.STATION_GAPS_SQL),
    ("choose_city_stations", readings.choose_city_stations, readings.CHOOSE_CITY_STATIONS_SQL),
    ("complete_daily_readings", readings.complete_daily_readings, readings.COMPLETE_DAILY_READINGS_SQL),
    ("score_crime", cities.score_crime, cities.SCORE_CRIME_SQL),
    ("rent_burden", cities.rent_burden, cities.RENT_BURDEN_SQL),
    ("unbeaten_cities", cities.unbeaten_cities, cities.UNBEATEN_CITIES_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, query, sql):
    assert_same_rows(query(spark, sf001), sf001, sql)


# Queries that read the demographics survey, which must name each city once.
READS_DEMOGRAPHICS = {
    "city_demographics", "city_metrics", "normalized_metrics", "weighted_metrics", "rank_cities", "top_city",
    "unbeaten_cities",
}


def _repeated_survey_slugs(root: str) -> list[str]:
    _, rows = run_sql(root, "SELECT city FROM demographics GROUP BY city HAVING count(*) > 1")
    return [r[0] for r in rows]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_dirty_tables(spark, odd, name, query, sql):
    """The same checks on the small tables with nulls, repeated rows and keys.

    Where the survey names a city twice, the queries that read it must fail
    rather than pick one of the rows.
    """
    repeated = _repeated_survey_slugs(odd)
    if name in READS_DEMOGRAPHICS and repeated:
        with pytest.raises(Exception, match="demographics holds more than one row"):
            query(spark, odd).collect()
    else:
        assert_same_rows(query(spark, odd), odd, sql)


def test_all_profiles_match_reference_sql(spark, sf001, tmp_path):
    """All 16,384 profiles x every city, compared in DuckDB."""
    assert_same_rows_in_duckdb(scoring.rank_all_profiles(spark, sf001), sf001, scoring.RANK_ALL_PROFILES_SQL,
                               str(tmp_path))
