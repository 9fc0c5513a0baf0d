"""Latest versions and distinct counts of feed postings."""

from __future__ import annotations

from datetime import datetime

from placerank.plans import listings
from placerank.sources.tables import SCHEMAS


FEED = SCHEMAS["listing_feed"]


# The postings of these tests are made up.
def row(id_, updated, fetched, price, name="n", repost=None):
    return (id_, repost, name, "u", "2020-09-01 10:00", updated, price, None, True, None, "s", "a", "apa", datetime(2020, 9, fetched))


def test_latest_version_wins(spark):
    feed = spark.createDataFrame([
        row("7", "2020-09-02 10:00", 5, "$900"), row("07", "2020-09-03 10:00", 4, None, " N "), row("x", "2020-09-09 10:00", 9, "$1"),
        row("8", "2020-09-02 10:00", 5, "$900"), row("8", "2020-09-02 10:00", 5, "$1,000"), row("8", "2020-09-02 10:00", 5, None),
        row("9", "2020-09-02 10:00", 5, "$5", "a"), row("9", "2020-09-02 10:00", 5, "$5", "a", "3"), row("9", "2020-09-02 10:00", 6, "$4"),
    ], FEED)
    got = listings.latest_listing_versions_of(feed)
    assert got.columns == ["id", "repost_of", "name", "url", "create_date", "last_updated", "price", "has_image",
                           "latitude", "longitude", "site", "fetched_at"]
    assert sorted((r.id, r.name, r.price, r.fetched_at.day) for r in got.collect()) == [(7, " N ", None, 4), (8, "n", 1000.0, 5), (9, "n", 4.0, 6)]


def test_distinct_postings_of_small_and_large_sites(spark, tmp_path):
    ids = spark.range(400_000).selectExpr("cast(id % 200000 as string) AS id", "'large' AS site")
    few = spark.range(3_000).selectExpr("cast(id % 1500 as string) AS id", "'small' AS site")
    feed = ids.union(few)
    feed.write.parquet(f"{tmp_path}/listing_feed.parquet")
    got = {r.site: (r.rows, r.distinct_ids) for r in listings.approx_distinct_postings(spark, str(tmp_path)).collect()}
    assert got["small"] == (3_000, 1_500)
    assert got["large"][0] == 400_000 and abs(got["large"][1] - 200_000) < 6_000


def test_price_changes_follow_updates(spark):
    feed = spark.createDataFrame([
        row("7", "2020-09-05 10:00", 6, "$900"), row("7", "2020-09-02 10:00", 2, "$900"), row("07", "2020-09-03 10:00", 3, "$950"),
        row("7", "2020-09-03 10:00", 3, "$950"), row("7", "2020-09-04 10:00", 4, None), row("8", "2020-09-01 10:00", 1, None),
        row("9", "2020-09-01 10:00", 1, "$5"), row("9", "2020-09-01 10:00", 1, "$5"),
    ], FEED)
    assert sorted(tuple(r) for r in listings.listing_price_changes_of(feed).collect()) == [
        (7, 1, 900.0, None, "2020-09-02 10:00"), (7, 2, 950.0, 900.0, "2020-09-03 10:00"),
        (7, 3, 900.0, 950.0, "2020-09-05 10:00"), (9, 1, 5.0, None, "2020-09-01 10:00"),
    ]


def test_stored_listings_take_newer_versions(spark):
    def stored(id_, updated):
        return (id_, None, "old", "u", "2020-09-01 09:00", updated, 1.0, False, 1.0, 2.0, "s", 2, 800)

    table = spark.createDataFrame(
        [stored(7, "2020-09-02 10:00"), stored(7, "2020-09-02 10:00"), stored(7, "2020-09-08 10:00"), stored(8, "2020-09-02 10:00"),
         stored(None, "2020-09-02 10:00")], SCHEMAS["listings"],
    )
    feed = spark.createDataFrame([row("7", "2020-09-02 10:00", 5, None), row("9", "2020-09-02 10:00", 5, "$9")], FEED)
    once = listings.updated_listings_of(table, feed)
    assert once.columns == table.columns
    got = sorted(tuple(r)[2:] + (r.id or 0,) for r in once.collect())
    new = ("n", "u", "2020-09-01 10:00", "2020-09-02 10:00", None, True, 0.0, 0.0, "s", 2, 800, 7)
    assert got[:2] == [new, new]
    assert sorted((r[-1], r[3]) for r in got[2:]) == [(0, "2020-09-02 10:00"), (7, "2020-09-08 10:00"), (8, "2020-09-02 10:00")]
    assert listings.updated_listings_of(once, feed).exceptAll(once).isEmpty()


def test_stored_table_is_replaced(spark, tmp_path):
    def stored(id_):
        return (id_, None, "old", "u", "2020-09-01 09:00", "2020-09-01 10:00", 1.0, False, 1.0, 2.0, "s", 2, 800)

    root, target = str(tmp_path), f"{tmp_path}/stored"
    spark.createDataFrame([stored(7), stored(8)], SCHEMAS["listings"]).write.parquet(f"{target}/run-1")
    spark.createDataFrame([stored(9)], SCHEMAS["listings"]).write.parquet(f"{root}/listings.parquet")
    spark.createDataFrame([row("7", "2020-09-02 10:00", 5, "$20"), row("9", "2020-09-02 10:00", 5, "$30")], FEED).write.parquet(f"{root}/listing_feed.parquet")
    prices = {r.id: r.price for r in listings.update_stored_listings(spark, root, target).collect()}
    assert prices == {7: 20.0, 8: 1.0}
    assert {r.id: r.price for r in listings.read_listing_table(spark, target).collect()} == prices
    assert {r.id: r.price for r in listings.update_stored_listings(spark, root, broadcast_max_versions=0).collect()} == {9: 30.0}
    assert spark.read.parquet(f"{root}/listings.parquet").first().price == 1.0
