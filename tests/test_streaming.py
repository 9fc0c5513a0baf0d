"""Streaming jobs: a stop and a restart on the same checkpoint must give the
batch result exactly - nothing dropped as late, nothing counted twice."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placerank.plans import climate, listings
from placerank.sources.tables import SCHEMAS, Tables
from placerank.streaming.ingest import LATE_PREFIX, run_listing_stream, streamed_ids
from placerank.streaming.weather import current_season_year_stats, run_weather_stream
from tests.oracle import as_multiset
from tests.test_ingest import expected_ingest


def land(df: DataFrame, arrival: str, folder: str, periods: list) -> None:
    """Write the rows of each arrival period as its own file, oldest first."""
    year = F.year(arrival)
    for lo, hi in periods:
        df.where((year >= lo) & (year < hi)).coalesce(1).write.mode("append").parquet(folder)


def years(df: DataFrame, arrival: str) -> tuple[int, int]:
    r = df.select(F.min(F.year(arrival)), F.max(F.year(arrival))).first()
    return r[0], r[1] + 1


@pytest.mark.parametrize("compact_every", [50, 3])
def test_weather_stream_resumes_and_matches_batch(spark, sf001, tmp_path, compact_every):
    daily = Tables(spark, sf001).daily_weather
    lo, hi = years(daily, "loaded_at")
    mid = (lo + hi) // 2
    land_dir, out, ck = (str(tmp_path / p) for p in ("land", "stats", "checkpoint"))

    # First delivery: the older half of the arrivals, one file a year.
    land(daily, "loaded_at", land_dir, [(y, y + 1) for y in range(lo, mid)])
    run_weather_stream(spark, land_dir, out, ck, max_files_per_trigger=1, compact_every=compact_every)
    partial = as_multiset(current_season_year_stats(spark, out).collect())

    # The rest lands later, late and revised readings included; the restarted
    # query picks up from its checkpoint.
    land(daily, "loaded_at", land_dir, [(y, y + 1) for y in range(mid, hi)])
    run_weather_stream(spark, land_dir, out, ck, max_files_per_trigger=1, compact_every=compact_every)
    final = current_season_year_stats(spark, out)

    batch = climate.season_year_stats(spark, sf001)
    assert final.columns == batch.columns
    assert as_multiset(final.collect()) == as_multiset(batch.collect())
    assert partial != as_multiset(batch.collect()), "the second delivery should change some seasons"
    assert os.path.isdir(os.path.join(out, "snapshots")) == (compact_every == 3)


def test_a_repeated_batch_of_readings_counts_once(spark, tmp_path):
    # The readings are made up: three files, one season.
    land_dir, out, ck = (str(tmp_path / p) for p in ("land", "stats", "checkpoint"))
    for day, tavg, prcp in ((1, 2.0, None), (2, None, 4.0), (3, 7.0, 1.0)):
        row = ("S", date(2015, 7, day), tavg, 1.0, 9.0 + day, prcp, None, None, datetime(2015, 8, day))
        spark.createDataFrame([row], SCHEMAS["daily_weather"]).coalesce(1).write.mode("append").parquet(land_dir)

    def stats() -> list[tuple]:
        run_weather_stream(spark, land_dir, out, ck, max_files_per_trigger=1, compact_every=2)
        return [tuple(r) for r in current_season_year_stats(spark, out).collect()]

    want = [("S", date(2015, 6, 1), "Summer", date(2015, 7, 1), 4.5, 1.0, 12.0, 5.0)]
    assert stats() == want
    # The last batch was written, but the run stopped before it was marked as done.
    for name in ("2", ".2.crc"):
        (tmp_path / "checkpoint" / "commits" / name).unlink()
    assert stats() == want
    # The changes are all that a batch starts from.
    assert not (tmp_path / "checkpoint" / "state").exists()


def rejects_of(spark, work: str):
    return as_multiset(spark.read.option("recursiveFileLookup", "true").parquet(f"{work}/listing_rejects").collect())


def test_postings_wait_for_their_page(spark, tmp_path):
    # The postings and pages are made up.
    feed_dir, pages_dir, target, work, ck = (str(tmp_path / p) for p in ("feed", "pages", "listings", "work", "checkpoint"))
    searches = spark.createDataFrame([(1, "s", "a", "apa", "newest", 120)], SCHEMAS["searches"])
    url = listings.page_manifest_of(searches).first().url

    def post(*ids: str) -> None:
        when = datetime(2020, 9, 1)
        rows = [(i, None, "n", "u", "2020-09-01 10:00", "2020-09-01 10:00", "$900", None, True, None, "s", "a", "apa", when) for i in ids]
        spark.createDataFrame(rows, SCHEMAS["listing_feed"]).coalesce(1).write.mode("append").parquet(feed_dir)

    def publish(listing_id: str, housing: str = "2br") -> None:
        html = f'<a data-id="{listing_id}"></a><p class="result-meta"><span class="housing">{housing}</span></p>'
        spark.createDataFrame([(url, datetime(2020, 9, 1), html)], SCHEMAS["listing_pages"]).coalesce(1).write.mode("append").parquet(pages_dir)

    def stored() -> list[int]:
        run_listing_stream(spark, feed_dir, pages_dir, searches, target, work, ck)
        return sorted(r.id for r in listings.read_listing_table(spark, target).collect())

    post("1", "2", "3", "x")
    publish("1")
    assert stored() == [1]
    publish("2")
    publish("3", "xbr")  # no number of bedrooms
    assert stored() == [1, 2]
    assert stored() == [1, 2]
    # A run that stops before its late postings are written leaves them to the next one.
    late = next(p for p in (tmp_path / "listings").iterdir() if p.name.startswith(LATE_PREFIX) and p.name > LATE_PREFIX + "00000000")
    for file in late.iterdir():
        file.unlink()
    assert stored() == [1, 2]
    post("2", "4")
    publish("3")
    publish("4")
    assert stored() == [1, 2, 3, 4]
    assert len(rejects_of(spark, work)) == 2


def test_pages_are_read_together_when_the_feed_goes_file_by_file(spark, tmp_path):
    # The postings and pages are made up.
    feed_dir, pages_dir, target, work, ck = (str(tmp_path / p) for p in ("feed", "pages", "listings", "work", "checkpoint"))
    searches = spark.createDataFrame([(1, "s", "a", "apa", "newest", 120)], SCHEMAS["searches"])
    url, when = listings.page_manifest_of(searches).first().url, datetime(2020, 9, 1)
    for i in ("1", "2", "3"):
        post = (i, None, "n", "u", "2020-09-01 10:00", "2020-09-01 10:00", "$900", None, True, None, "s", "a", "apa", when)
        spark.createDataFrame([post], SCHEMAS["listing_feed"]).coalesce(1).write.mode("append").parquet(feed_dir)
        html = f'<a data-id="{i}"></a><p class="result-meta"><span class="housing">2br</span></p>'
        spark.createDataFrame([(url, when, html)], SCHEMAS["listing_pages"]).coalesce(1).write.mode("append").parquet(pages_dir)
    run_listing_stream(spark, feed_dir, pages_dir, searches, target, work, ck, max_files_per_trigger=1)
    assert sorted(r.id for r in streamed_ids(spark, target).collect()) == [1, 2, 3]
    assert len(os.listdir(f"{work}/pages")) == 1
    assert len([p for p in os.listdir(target) if p.startswith("stream-batch-")]) == 3


def test_a_micro_batch_is_read_once_and_meets_only_its_own_pages(spark, tmp_path, monkeypatch):
    # The postings and pages are made up: one comes twice, one has no id, one has no page.
    feed_dir, pages_dir, target, work, ck = (str(tmp_path / p) for p in ("feed", "pages", "listings", "work", "checkpoint"))
    searches = spark.createDataFrame([(1, "s", "a", "apa", "newest", 120)], SCHEMAS["searches"])
    url, when = listings.page_manifest_of(searches).first().url, datetime(2020, 9, 1)
    for ids in (["1", "1", None], [" 2", "9"], ["3"]):
        posts = [(i, None, "n", "u", "2020-09-01 10:00", "2020-09-01 10:00", "$900", None, True, None, "s", "a", "apa", when) for i in ids]
        spark.createDataFrame(posts, SCHEMAS["listing_feed"]).coalesce(1).write.mode("append").parquet(feed_dir)
    html = "".join(f'<a data-id="{i}"></a><p class="result-meta"><span class="housing">2br</span></p>' for i in ("1", "2", "3", "4", "x"))
    spark.createDataFrame([(url, when, html)], SCHEMAS["listing_pages"]).write.parquet(pages_dir)
    met = []

    def ingest_into(feed, features, target, part, *rest, **options):
        if part.startswith("stream-batch-"):
            assert feed.storageLevel.useDisk and not feed.storageLevel.useMemory
            met.append(sorted(r["_page_id"] for r in features.collect()))
        return listings.ingest_into(feed, features, target, part, *rest, **options)

    monkeypatch.setattr("placerank.streaming.ingest.ingest_into", ingest_into)
    run_listing_stream(spark, feed_dir, pages_dir, searches, target, work, ck, max_files_per_trigger=1)
    assert sorted(met) == [["1"], ["2"], ["3"]]
    assert sorted(r.id for r in listings.read_listing_table(spark, target).collect()) == [1, 1, 3]
    waiting = spark.read.option("recursiveFileLookup", "true").parquet(f"{work}/waiting")
    assert sorted(r.id for r in waiting.collect()) == [" 2", "9"]


def test_listing_stream_resumes_without_appending_twice(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    feed = t.listing_feed
    run = str(tmp_path)
    land_dir = os.path.join(run, "landing")
    target = os.path.join(run, "listings")
    work, ck = os.path.join(run, "work"), os.path.join(run, "checkpoint")

    months = F.date_trunc("month", "fetched_at")
    firsts = sorted(r[0] for r in feed.select(months.alias("m")).distinct().collect())
    half = firsts[len(firsts) // 2]
    # The pages land in two files, and each run reads only the new one.
    pages_dir = os.path.join(run, "pages")
    even = F.pmod(F.xxhash64("url"), F.lit(2)) == 0
    t.listing_pages.where(even).coalesce(1).write.parquet(pages_dir)
    feed.where(months < F.lit(half)).coalesce(1).write.mode("append").parquet(land_dir)
    run_listing_stream(spark, land_dir, pages_dir, t.searches, target, work, ck, base=t.listings)
    first_ids = {r[0] for r in streamed_ids(spark, target).collect()}

    # The other pages land after many of their postings, which waited for them.
    t.listing_pages.where(~even).coalesce(1).write.mode("append").parquet(pages_dir)
    feed.where(months >= F.lit(half)).coalesce(1).write.mode("append").parquet(land_dir)
    run_listing_stream(spark, land_dir, pages_dir, t.searches, target, work, ck, base=t.listings)
    table = listings.read_listing_table(spark, target)
    read = [spark.read.parquet(f"{work}/pages/{p}").count() for p in sorted(os.listdir(f"{work}/pages"))]
    assert read == [t.listing_pages.where(even).count(), t.listing_pages.where(~even).count()]
    rejected = spark.read.option("recursiveFileLookup", "true").parquet(f"{work}/page_rejects")
    assert as_multiset(rejected.collect()) == as_multiset(listings.page_rejects(spark, sf001).collect())
    assert rejects_of(spark, work) == as_multiset(listings.listing_rejects(spark, sf001).collect())

    new_rows, _ = expected_ingest("sf0.01")
    want_ids = {r[0] for r in new_rows}
    got_ids = {r[0] for r in streamed_ids(spark, target).collect()}
    assert first_ids and first_ids < got_ids
    assert got_ids == want_ids
    # An id appended by an earlier micro-batch is never appended again later.
    per_batch = (
        table.select("id", F.regexp_extract(F.col("_metadata.file_path"), r"/(stream-\w+-\d+)/", 1).alias("b"))
        .groupBy("id").agg(F.countDistinct("b").alias("batches"))
    )
    assert per_batch.where(F.col("batches") > 1).count() == 0
