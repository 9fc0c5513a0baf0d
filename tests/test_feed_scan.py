"""Each parameter of the feed scan works alone, and CSV keeps outer white space."""

from __future__ import annotations

import pytest

from placerank.plans import listings
from placerank.sources.delimited import read_inferred_csv, write_csv

COLUMNS = ("site", "area", "category")


@pytest.mark.parametrize("given", [(), ("site",), ("area",), ("category",), COLUMNS])
def test_scan_fills_absent_parameters_from_first_search(spark, sf001, given):
    searches = spark.read.parquet(f"{sf001}/searches.parquet").orderBy("search_id").collect()
    wanted = {c: searches[-1 if c in given else 0][c] for c in COLUMNS}
    found = listings.scan_listing_feed(spark, sf001, **{c: wanted[c] for c in given})
    feed = spark.read.parquet(f"{sf001}/listing_feed.parquet").select(*COLUMNS).collect()
    assert found.count() == sum(r.asDict() == wanted for r in feed)
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    plan = listings.scan_listing_feed(spark, sf001, **{c: wanted[c] for c in given})._jdf.queryExecution().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert all(f"EqualTo({c}," in plan for c in COLUMNS)


def test_page_reading_moves_no_pages(spark, sf001):
    assert "Exchange" not in listings.extract_listing_ids(spark, sf001)._jdf.queryExecution().executedPlan().toString()


def test_csv_keeps_outer_white_space(spark, tmp_path):
    write_csv(spark.createDataFrame([(1, " Padded Name ")], "id int, name string"), f"{tmp_path}/names")
    assert read_inferred_csv(spark, f"{tmp_path}/names").first().name == " Padded Name "
