"""Rental-listing ingest: type the feed, read result pages, append unseen postings.

Flow
----
1. ``listing_feed`` rows are typed into listing columns; rows whose id,
   repost id or price text does not read as a number go to rejects.
2. Each saved search expands into the result-page URLs it reads
   (``floor(limit / 120)`` pages); the fetched pages of those URLs are read
   for listing ids and the bedroom/area text of each result block.
3. Typed feed rows meet page features on the exact id text.
4. Rows whose integer id the stored listing table lacks are appended; rows
   whose bedrooms or area text is not an integer go to rejects instead.

Pages are read where they lie, in Arrow batches, and never move between tasks; the
only shuffles are the anti join of the page features against the stored ids and
their join with the feed, both keyed on the posting id, which spreads evenly.
"""

from __future__ import annotations

from functools import reduce
from math import isqrt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placerank.functions.listing_text import (
    bedrooms_token,
    failed_columns,
    geotag_part,
    integer_fails,
    integer_value,
    price_fails,
    price_value,
    square_feet_token,
)
from placerank.functions.result_pages import PARTS_SCHEMA, read_pages
from placerank.operators.ranking import top_k_per_group
from placerank.sources.delimited import replace_table
from placerank.sources.tables import LISTING_COLUMNS, SCHEMAS, Tables
from placerank.workspace import materialize, new_run_dir

PAGE_SIZE = 120
BOARD_DOMAIN = "boards.example"
# Sort option of a saved search -> the token its result-page URL carries.
SORT_TOKENS = {"newest": "date", "price_asc": "priceasc", "price_desc": "pricedsc"}

JOINED_COLUMNS = [
    "id", "repost_of", "name", "url", "create_date", "last_updated", "price", "has_image",
    "latitude", "longitude", "site", "bedrooms", "square_feet",
]
REJECT_SCHEMA = "stage STRING, id STRING, site STRING, url STRING, failed ARRAY<STRING>"


# ----------------------------------------------------------------------------
# Feed typing
# ----------------------------------------------------------------------------

def typed_feed_of(feed: DataFrame, *more: str) -> DataFrame:
    """Every feed row typed into listing columns, with the feed columns ``more``, plus ``_failed``, the names of
    the columns whose text does not read as a number (empty when clean)."""
    return feed.select(
        F.col("id").alias("id_text"),
        integer_value("id").alias("id"),
        integer_value("repost_of").alias("repost_of"),
        "name",
        "url",
        F.col("datetime").alias("create_date"),
        "last_updated",
        price_value("price").alias("price"),
        F.col("where").alias("where_"),
        "has_image",
        geotag_part("geotag", 0).alias("latitude"),
        geotag_part("geotag", 1).alias("longitude"),
        "site",
        "area",
        "category",
        *more,
        failed_columns(
            [("id", integer_fails("id")), ("repost_of", integer_fails("repost_of")), ("price", price_fails("price"))]
        ).alias("_failed"),
    )


def clean_listing_feed_of(feed: DataFrame, *more: str) -> DataFrame:
    typed = typed_feed_of(feed, *more)
    return typed.where(F.size("_failed") == 0).drop("_failed")


def well_typed(feed: DataFrame) -> DataFrame:
    """The feed's rows that can be typed, as they were delivered."""
    fails = [integer_fails("id"), integer_fails("repost_of"), price_fails("price")]
    return feed.where(F.col("id").isNotNull() & ~reduce(lambda a, b: a | b, fails))


def feed_rejects_of(feed: DataFrame) -> DataFrame:
    typed = typed_feed_of(feed)
    return typed.where(F.size("_failed") > 0).select(
        F.lit("feed").alias("stage"), F.col("id_text").alias("id"), "site", "url", F.col("_failed").alias("failed")
    )


# ----------------------------------------------------------------------------
# Result pages
# ----------------------------------------------------------------------------

def page_manifest_of(searches: DataFrame, domain: str = BOARD_DOMAIN) -> DataFrame:
    """One row per saved search and result page it reads, ``PAGE_SIZE`` postings a page."""
    n_pages = F.floor(F.col("limit") / PAGE_SIZE).cast("int")
    token = F.element_at(
        F.create_map(*[x for k, v in SORT_TOKENS.items() for x in (F.lit(k), F.lit(v))]), F.col("sort_by")
    )
    pages = searches.where(n_pages > 0).select(
        "search_id", "site", "area", "category", token.alias("_token"),
        F.explode(F.sequence(F.lit(0), n_pages - 1)).alias("page"),
    )
    base = F.concat(
        F.lit("https://"), F.col("site"), F.lit(f".{domain}/search/"), F.col("area"), F.lit("/"),
        F.col("category"), F.lit("?"),
    )
    offset = F.col("page") * PAGE_SIZE
    query = F.when(F.col("page") == 0, F.concat(F.lit("sort="), F.col("_token"))).otherwise(
        F.concat(F.lit("s="), offset.cast("string"), F.lit("&sort="), F.col("_token"))
    )
    return pages.select(
        "search_id", F.col("page").cast("int"), offset.cast("int").alias("offset"), F.concat(base, query).alias("url")
    )


def page_parts_of(pages: DataFrame) -> DataFrame:
    """Per page row: its data-id values and each result block's housing tokens."""
    return pages.select("url", "fetched_at", "html").mapInArrow(read_pages, PARTS_SCHEMA)


def extract_listing_ids_of(pages: DataFrame) -> DataFrame:
    return page_parts_of(pages).select("url", "fetched_at", F.posexplode("ids").alias("pos", "data_id"))


def extract_housing_tokens_of(pages: DataFrame) -> DataFrame:
    blocks = page_parts_of(pages).select("url", "fetched_at", F.posexplode("blocks").alias("block", "tokens"))
    return blocks.select("url", "fetched_at", "block", F.posexplode("tokens").alias("tok", "token"))


def _block_features(tokens: Column) -> Column:
    return F.struct(bedrooms_token(tokens).alias("bedrooms"), square_feet_token(tokens).alias("square_feet"))


def read_pages_of(pages: DataFrame) -> DataFrame:
    """Each page row read once: ``url, fetched_at``, the counts ``ids`` and
    ``blocks``, and ``pairs``, the i-th id with the i-th block's bedrooms and
    area text (NULL when the counts differ).  Holds no markup, so it is small
    enough to write once and derive both features and rejects from."""
    parts = page_parts_of(pages)
    pairs = F.arrays_zip(F.col("ids").alias("id"), F.transform("blocks", _block_features).alias("f"))
    return parts.select(
        "url", "fetched_at",
        F.size("ids").cast("int").alias("ids"),
        F.size("blocks").cast("int").alias("blocks"),
        F.when(F.size("ids") == F.size("blocks"), pairs).alias("pairs"),
    )


def features_of_read_pages(read: DataFrame) -> DataFrame:
    """``url, fetched_at, id, bedrooms, square_feet`` of pages whose counts agree."""
    return read.select("url", "fetched_at", F.explode("pairs").alias("z")).select(
        "url", "fetched_at", F.col("z.id").alias("id"), F.col("z.f.bedrooms").alias("bedrooms"),
        F.col("z.f.square_feet").alias("square_feet"),
    )


def rejects_of_read_pages(read: DataFrame) -> DataFrame:
    """``url, fetched_at, ids, blocks`` of pages whose counts differ."""
    return read.where(F.col("ids") != F.col("blocks")).select("url", "fetched_at", "ids", "blocks")


def extract_page_features_of(pages: DataFrame) -> DataFrame:
    """Listing id paired with its block's bedrooms and area text, by position.

    Pages whose id and block counts differ yield nothing (see page rejects):
    their ``pairs`` is NULL.
    """
    return features_of_read_pages(read_pages_of(pages))


def page_rejects_of(pages: DataFrame) -> DataFrame:
    """Pages whose id and block counts differ."""
    counts = page_parts_of(pages).select("url", "fetched_at", F.size("ids").alias("ids"), F.size("blocks").alias("blocks"))
    return counts.where(F.col("ids") != F.col("blocks"))


# ----------------------------------------------------------------------------
# Joining, rejecting, appending
# ----------------------------------------------------------------------------

def page_table_of(pages: DataFrame) -> DataFrame:
    """``read_pages_of(pages)`` computed once and checkpointed, so later joins
    neither read the markup again nor move it between tasks."""
    return materialize(read_pages_of(pages))


def manifest_features_of(read: DataFrame, searches: DataFrame) -> DataFrame:
    """Page features (``_page_id, bedrooms, square_feet``) of the read pages
    whose URL a saved search reads; pages of other URLs are ignored.  The
    manifest meets the small feature rows, never the page markup."""
    urls = page_manifest_of(searches).select("url").distinct()
    return features_of_read_pages(read).join(urls, "url", "left_semi").select(
        F.col("id").alias("_page_id"), "bedrooms", "square_feet"
    )


def manifest_page_features_of(pages: DataFrame, searches: DataFrame) -> DataFrame:
    """Page features of the pages the saved searches read."""
    return manifest_features_of(page_table_of(pages), searches)


def join_features_of(feed: DataFrame, features: DataFrame) -> DataFrame:
    """Typed feed rows joined to page features on the exact id text; keeps the
    raw id text for reporting.  Every matching pair is a row."""
    clean = clean_listing_feed_of(feed)
    return clean.join(features, clean["id_text"] == features["_page_id"]).select("id_text", *JOINED_COLUMNS)


def join_listing_features_of(feed: DataFrame, pages: DataFrame, searches: DataFrame) -> DataFrame:
    return join_features_of(feed, manifest_page_features_of(pages, searches)).select(*JOINED_COLUMNS)


def unseen_rows_of(feed: DataFrame, features: DataFrame, stored: DataFrame) -> DataFrame:
    """Typed feed rows with page features whose integer id is not among the ids of
    ``stored``, with ``_failed``: the page columns whose text is not an integer.

    The narrow page features are compared with the stored ids, before the wide feed
    rows join them: equal id text means equal integers.
    """
    fails = failed_columns([("bedrooms", integer_fails("bedrooms")), ("square_feet", integer_fails("square_feet"))])
    ids = stored.select(F.col("id").alias("_stored_id")).where(F.col("_stored_id").isNotNull())
    unseen = features.join(ids, integer_value("_page_id") == F.col("_stored_id"), "left_anti")
    return join_features_of(feed, unseen).withColumn("_failed", fails)


def insert_rejects_of(unseen: DataFrame) -> DataFrame:
    """Unseen rows whose bedrooms or area text is not an integer."""
    return unseen.where(F.size("_failed") > 0).select(
        F.lit("insert").alias("stage"), F.col("id_text").alias("id"), "site", "url", F.col("_failed").alias("failed")
    )


def new_listing_rows_of(unseen: DataFrame) -> DataFrame:
    """Unseen rows whose bedrooms and area text are integers (or absent)."""
    return unseen.where(F.size("_failed") == 0).select(*JOINED_COLUMNS)


def as_stored_listings(rows: DataFrame) -> DataFrame:
    """The 13 stored listing columns with bedrooms and area as integers."""
    return rows.select(
        *[
            integer_value(c).alias(c) if c in ("bedrooms", "square_feet") else F.col(c)
            for c in LISTING_COLUMNS
        ]
    )


# ----------------------------------------------------------------------------
# Jobs over a folder of tables
# ----------------------------------------------------------------------------

def scan_listing_feed(
    spark: SparkSession, root: str, site: str | None = None, area: str | None = None, category: str | None = None
) -> DataFrame:
    """Feed postings of one site, area and category.

    What is not given is taken from the saved search with the smallest id; without
    saved searches, nothing is found then.  The values are literals, so the
    filters reach the Parquet scan.
    """
    t = Tables(spark, root)
    wanted = {"site": site, "area": area, "category": category}
    if None in wanted.values():
        first = t.searches.orderBy("search_id").select(*wanted).first()
        wanted = {c: v if v is not None else first and first[c] for c, v in wanted.items()}
    feed = t.listing_feed
    for column, value in wanted.items():
        feed = feed.where(F.col(column) == F.lit(value))
    return feed


def clean_listing_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every well-typed feed row in listing columns, with its raw id text."""
    return clean_listing_feed_of(Tables(spark, root).listing_feed)


def page_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Result-page URLs of every saved search."""
    return page_manifest_of(Tables(spark, root).searches)


def extract_listing_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every data-id value of each fetched page, in document order."""
    return extract_listing_ids_of(Tables(spark, root).listing_pages)


def extract_housing_tokens(spark: SparkSession, root: str) -> DataFrame:
    """White-space tokens of the housing text of every result block."""
    return extract_housing_tokens_of(Tables(spark, root).listing_pages)


def extract_page_features(spark: SparkSession, root: str) -> DataFrame:
    """Listing ids paired with bedrooms and area text from their result blocks."""
    return extract_page_features_of(Tables(spark, root).listing_pages)


def page_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Fetched pages whose ids and result blocks cannot be paired one to one."""
    return page_rejects_of(Tables(spark, root).listing_pages)


def join_listing_features(spark: SparkSession, root: str) -> DataFrame:
    """Typed feed rows with bedrooms and area text from the searches' pages."""
    t = Tables(spark, root)
    return join_listing_features_of(t.listing_feed, t.listing_pages, t.searches)


def listing_rejects_of(feed: DataFrame, pages: DataFrame, searches: DataFrame, listings: DataFrame) -> DataFrame:
    unseen = unseen_rows_of(feed, manifest_page_features_of(pages, searches), listings)
    return feed_rejects_of(feed).unionByName(insert_rejects_of(unseen))


def listing_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows that cannot take the stored listing types, with failing columns."""
    t = Tables(spark, root)
    return listing_rejects_of(t.listing_feed, t.listing_pages, t.searches, t.listings)


def new_listing_rows(spark: SparkSession, root: str) -> DataFrame:
    """Joined feed rows whose integer id is not yet stored."""
    t = Tables(spark, root)
    features = manifest_page_features_of(t.listing_pages, t.searches)
    return new_listing_rows_of(unseen_rows_of(t.listing_feed, features, t.listings))


def read_listing_table(spark: SparkSession, path: str) -> DataFrame:
    """The listing table at ``path``: every Parquet file below it.

    Each ingest run writes its rows into its own sub-folder, so a run can be
    replaced as a unit (see ``ingest_into``).
    """
    return spark.read.schema(SCHEMAS["listings"]).option("recursiveFileLookup", "true").parquet(path)


def among_postings(rows: DataFrame, row_id: Column, feed: DataFrame, broadcast_max_ids: int = 5_000_000) -> DataFrame:
    """The rows whose integer id ``row_id`` a posting of the feed could have.

    When the feed holds at most ``broadcast_max_ids`` rows (so as many ids, 8 bytes each),
    its ids are broadcast and the rows are filtered while they are scanned, so that
    a small feed never shuffles a huge table.  With a larger feed all rows are returned.
    """
    # The feed's row count bounds its distinct ids and costs no shuffle.
    if feed.count() > broadcast_max_ids:
        return rows
    candidates = clean_listing_feed_of(feed).select(F.col("id").alias("_feed_id")).distinct()
    return rows.join(F.broadcast(candidates), row_id == F.col("_feed_id"), "left_semi")


def stored_ids_among(stored: DataFrame, feed: DataFrame, broadcast_max_ids: int = 5_000_000) -> DataFrame:
    """The stored listing ids that the feed could collide with.

    A left anti join can only broadcast its right side, so checking a small
    batch against a huge listing table would shuffle every stored id.  Here only
    colliding ids move, and the anti join that follows is small against small.
    Larger feeds compare against all stored ids in a shuffle join.
    """
    return among_postings(stored.select("id").where(F.col("id").isNotNull()), F.col("id"), feed, broadcast_max_ids)


def stored_listings(spark: SparkSession, target: str, part: str, base: DataFrame | None = None) -> DataFrame:
    """The listing table as it stands for an ingest of ``part``: ``base`` (a
    read-only stored table, if any) plus every row under ``target`` except an
    earlier attempt of ``part``.  A ``target`` that does not exist yet holds
    nothing (the first run)."""
    pieces = [] if base is None else [base.select(*LISTING_COLUMNS)]
    try:
        written = read_listing_table(spark, target)
    except AnalysisException:
        written = None
    if written is not None:
        pieces.append(written.where(~F.col("_metadata.file_path").contains(f"/{part}/")).select(*LISTING_COLUMNS))
    if not pieces:
        return spark.createDataFrame([], SCHEMAS["listings"])
    return reduce(lambda a, b: a.unionByName(b), pieces)


def ingest_into(
    feed: DataFrame, features: DataFrame, target: str, part: str, work_dir: str, broadcast_max_ids: int = 5_000_000,
    base: DataFrame | None = None,
) -> DataFrame:
    """Ingest ``feed`` into the listing table at ``target`` as sub-folder ``part``.

    The stored table is ``base`` (read-only, never copied) plus the rows
    already under ``target`` (see ``stored_listings``).  New rows are
    computed against it, leaving out any earlier attempt of the same
    ``part``, so re-running a part rewrites the same rows instead of adding
    them twice.  The unseen joined rows are
    written once to ``work_dir`` with their failing columns; the appended
    rows and the rejects (with the feed's own rejects) are both read from
    there, so the feed is joined and compared with the stored ids once.
    Returns the rows of ``target/part``.
    """
    spark = feed.sparkSession
    stored = stored_listings(spark, target, part, base)
    seen = stored_ids_among(stored, feed, broadcast_max_ids)
    staged = f"{work_dir}/unseen/{part}"
    unseen_rows_of(feed, features, seen).write.mode("overwrite").parquet(staged)
    unseen = spark.read.parquet(staged)
    feed_rejects_of(feed).unionByName(insert_rejects_of(unseen)).write.mode("overwrite").parquet(
        f"{work_dir}/listing_rejects/{part}"
    )
    as_stored_listings(new_listing_rows_of(unseen)).write.mode("overwrite").parquet(f"{target}/{part}")
    return spark.read.schema(SCHEMAS["listings"]).parquet(f"{target}/{part}")


def write_page_table(pages: DataFrame, work_dir: str, part: str = "all") -> DataFrame:
    """Read every page once into the sub-folder ``part`` of ``work_dir/pages`` and
    write the pages whose ids and blocks do not pair to that of
    ``work_dir/page_rejects``; returns the page table of the part."""
    spark = pages.sparkSession
    read_pages_of(pages).write.mode("overwrite").parquet(f"{work_dir}/pages/{part}")
    read = spark.read.parquet(f"{work_dir}/pages/{part}")
    rejects_of_read_pages(read).write.mode("overwrite").parquet(f"{work_dir}/page_rejects/{part}")
    return read


def ingest_listings(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Append unseen feed postings, with page features, to the listing table.

    The stored listing table of ``root`` is read, never modified or copied;
    the appended rows go to ``target`` (default: a fresh folder under the
    session's work folder), one sub-folder per run, and postings already in
    ``target`` count as stored, so running again on the same input appends
    nothing.  Rejects and page rejects are written to the run's work folder.
    Returns the appended rows.
    """
    t = Tables(spark, root)
    run_dir = new_run_dir(spark, "ingest_listings")
    target = target or f"{run_dir}/listings"
    features = manifest_features_of(write_page_table(t.listing_pages, run_dir), t.searches)
    part = "run-" + run_dir.rsplit("-", 1)[-1]
    return ingest_into(t.listing_feed, features, target, part, run_dir, base=t.listings)


def top_listings(spark: SparkSession, root: str, broadcast_max_searches: int = 1_000_000) -> DataFrame:
    """The first ``limit`` postings of every saved search in its sort order.

    Feed rows meet their search on (site, area, category), and one site may
    hold a large share of the feed.  Up to ``broadcast_max_searches`` saved
    searches (about 60 bytes each) are broadcast, so the crowded key costs no
    shuffle; beyond that it is a shuffle join whose crowded partition adaptive
    execution splits.  Each search is then selected in two rounds (see
    ``top_k_per_group``): within groups of scan tasks, as many groups as there are
    tasks in each, and over all.
    """
    t = Tables(spark, root)
    feed = t.listing_feed
    tasks = feed.rdd.getNumPartitions()
    clean = clean_listing_feed_of(feed).withColumn("_task", F.spark_partition_id())
    searches = t.searches.select("search_id", "site", "area", "category", "sort_by", "limit")
    n_searches, most = searches.agg(F.count(F.lit(1)), F.coalesce(F.max("limit"), F.lit(0))).first()
    if n_searches <= broadcast_max_searches:
        searches = F.broadcast(searches)
    rows = clean.join(searches, ["site", "area", "category"]).select(
        "search_id", "sort_by", "limit", "id", "price", "create_date", "last_updated", "_task"
    )
    order = [
        F.when(F.col("sort_by") == "newest", F.col("create_date")).desc_nulls_last(),
        F.when(F.col("sort_by") == "price_asc", F.col("price")).asc_nulls_last(),
        F.when(F.col("sort_by") == "price_desc", F.col("price")).desc_nulls_last(),
        F.col("id").asc_nulls_last(),
        F.col("last_updated").desc_nulls_last(),
        F.col("price").asc_nulls_last(),
    ]
    ranked = top_k_per_group(
        rows, "search_id", order, F.col("limit"), most, salt_buckets=max(1, isqrt(tasks)), salt_of=["_task"]
    )
    return ranked.select("search_id", F.col("rank").cast("int"), "id", "price", "create_date", "last_updated")


def approx_distinct_postings(spark: SparkSession, root: str, log_entries: int = 14) -> DataFrame:
    """Rows and distinct posting ids per feed site, in one scan.

    Ids are counted by theta sketches of ``2 ** log_entries`` hashes, merged across
    partitions: exact up to about that many ids, within about 1 % beyond.
    """
    sketch = F.theta_sketch_agg(F.concat(F.lit("#"), F.col("id")), log_entries)  # empty texts are not counted
    return Tables(spark, root).listing_feed.groupBy("site").agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias("distinct_ids")
    )


def latest_listing_versions_of(feed: DataFrame) -> DataFrame:
    """The latest version of each posting among well-typed feed rows.

    Versions share an integer id.  The last updated one wins, then the last fetched,
    then the dearest; the other columns settle what is left, so reruns agree.
    """
    order = [
        "last_updated", "fetched_at", "price", "repost_of", "name", "url", "create_date", "has_image", "latitude",
        "longitude", "site",
    ]
    latest = clean_listing_feed_of(feed, "fetched_at").groupBy("id").agg(F.max(F.struct(*order)).alias("v"))
    columns = [c for c in JOINED_COLUMNS[1:] if c in order]
    return latest.select("id", *[F.col(f"v.{c}").alias(c) for c in [*columns, "fetched_at"]])


def latest_listing_versions(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of each posting in the feed, whose price may have changed since it was stored."""
    return latest_listing_versions_of(Tables(spark, root).listing_feed)


def listing_price_changes_of(feed: DataFrame) -> DataFrame:
    """The successive prices of each posting among well-typed feed rows, in the order of its updates.

    Returns ``id, step, price, previous_price, changed_at``: step 1 is the first known
    price, and each change adds a step.  Versions without a price don't count.
    """
    versions = clean_listing_feed_of(feed, "fetched_at").where(F.col("price").isNotNull())
    updates = Window.partitionBy("id").orderBy("last_updated", "fetched_at", "price")
    changes = (
        versions.select("id", "price", "last_updated", "fetched_at")
        .withColumn("previous_price", F.lag("price").over(updates))
        .where(F.col("previous_price").isNull() | (F.col("previous_price") != F.col("price")))
    )
    return changes.select(
        "id", F.row_number().over(updates).alias("step"), "price", "previous_price",
        F.col("last_updated").alias("changed_at"),
    )


def listing_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """The successive prices of every posting in the feed."""
    return listing_price_changes_of(Tables(spark, root).listing_feed)


def updated_listings_of(listings: DataFrame, feed: DataFrame, broadcast_max_versions: int = 1_000_000) -> DataFrame:
    """Stored listings with the feed's latest version of each, unless that is older.

    Every stored row stays one row.  Bedrooms and area, which the feed lacks, are kept,
    and postings that aren't stored are left to the ingest.  Up to ``broadcast_max_versions``
    versions (a few hundred bytes each) are sent to every executor, so that a small feed
    doesn't shuffle the stored table.
    """
    latest = materialize(latest_listing_versions_of(feed).drop("fetched_at"))
    carried = [c for c in latest.columns if c != "id"]
    versions = latest.select(F.col("id").alias("_id"), F.struct(*carried).alias("_new"))
    if latest.count() <= broadcast_max_versions:
        versions = F.broadcast(versions)
    renewed = F.col("_new.last_updated") >= F.col("last_updated")
    return listings.join(versions, F.col("id") == F.col("_id"), "left").select(
        *[F.when(renewed, F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) if c in carried else c for c in LISTING_COLUMNS]
    )


def update_stored_listings(
    spark: SparkSession, root: str, target: str | None = None, broadcast_max_versions: int = 1_000_000
) -> DataFrame:
    """Bring the stored listings up to date with the feed; return the new table.

    ``target`` is the folder of the stored table to replace, which is also the one
    that is updated.  The result is written in full beside it, in the run's folder,
    before the table is replaced from there: a job that fails leaves one of the two whole.
    Without ``target`` the listings of ``root`` are updated, and the new table stays in the
    run's folder.
    """
    t = Tables(spark, root)
    stored = t.listings if target is None else read_listing_table(spark, target)
    run_dir = new_run_dir(spark, "update_stored_listings")
    updated_listings_of(stored, t.listing_feed, broadcast_max_versions).write.parquet(f"{run_dir}/listings")
    new = read_listing_table(spark, f"{run_dir}/listings")
    return new if target is None else replace_table(new, target)


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB) over views named like the tables.
# ----------------------------------------------------------------------------

PAGE_MANIFEST_SQL = """
SELECT search_id, CAST(page AS INT) AS page, CAST(page * 120 AS INT) AS "offset",
       'https://' || site || '.boards.example/search/' || area || '/' || category || '?' ||
       CASE WHEN page = 0 THEN 'sort=' ELSE 's=' || CAST(page * 120 AS VARCHAR) || '&sort=' END ||
       CASE sort_by WHEN 'newest' THEN 'date' WHEN 'price_asc' THEN 'priceasc'
                    WHEN 'price_desc' THEN 'pricedsc' END AS url
FROM (SELECT *, unnest(range(0, CAST(floor("limit" / 120) AS BIGINT))) AS page FROM searches)
"""

SCAN_LISTING_FEED_SQL = """
SELECT f.* FROM listing_feed f
JOIN (SELECT site, area, category FROM searches ORDER BY search_id LIMIT 1) s
  ON f.site = s.site AND f.area = s.area AND f.category = s.category
"""

APPROX_DISTINCT_POSTINGS_SQL = """
SELECT site, count(*) AS rows, count(DISTINCT id) AS distinct_ids FROM listing_feed GROUP BY site
"""

# Number text as the feed typing reads it: an optionally signed integer, or a
# decimal with optional exponent, with surrounding white space allowed.
_INTEGER_SQL = r"'^\s*[+-]?[0-9]+\s*$'"
_DECIMAL_SQL = r"'^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$'"
_PRICE_REST_SQL = "replace(substr(price, 2), ',', '')"

CLEAN_LISTING_FEED_SQL = f"""
SELECT id AS id_text, CAST(trim(id) AS BIGINT) AS id, CAST(trim(repost_of) AS BIGINT) AS repost_of,
       name, url, datetime AS create_date, last_updated,
       CAST(trim({_PRICE_REST_SQL}) AS DOUBLE) AS price, "where" AS where_, has_image,
       CASE WHEN geotag IS NULL THEN 0.0 ELSE geotag[1] END AS latitude,
       CASE WHEN geotag IS NULL THEN 0.0 ELSE geotag[2] END AS longitude,
       site, area, category
FROM listing_feed
WHERE regexp_matches(id, {_INTEGER_SQL})
  AND (repost_of IS NULL OR regexp_matches(repost_of, {_INTEGER_SQL}))
  AND (price IS NULL OR regexp_matches({_PRICE_REST_SQL}, {_DECIMAL_SQL}))
"""

TOP_LISTINGS_SQL = f"""
WITH ranked AS (
  SELECT s.search_id, s."limit", f.id, f.price, f.create_date, f.last_updated,
         row_number() OVER (
           PARTITION BY s.search_id
           ORDER BY CASE WHEN s.sort_by = 'newest' THEN f.create_date END DESC NULLS LAST,
                    CASE WHEN s.sort_by = 'price_asc' THEN f.price END ASC NULLS LAST,
                    CASE WHEN s.sort_by = 'price_desc' THEN f.price END DESC NULLS LAST,
                    f.id ASC NULLS LAST, f.last_updated DESC NULLS LAST, f.price ASC NULLS LAST) AS rank
  FROM searches s JOIN ({CLEAN_LISTING_FEED_SQL}) f
    ON f.site = s.site AND f.area = s.area AND f.category = s.category)
SELECT search_id, CAST(rank AS INT) AS rank, id, price, create_date, last_updated
FROM ranked WHERE rank <= "limit"
"""
