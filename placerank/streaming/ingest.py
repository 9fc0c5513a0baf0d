"""Continuous listing ingest with Structured Streaming.

Feed files landing in a folder are read as a stream; every micro-batch runs
the batch ingest (typing, page features, anti join against the stored ids)
against the listing table as it stands when the batch runs.

Exactly-once: micro-batch ``n`` writes its rows into its own sub-folder of the
listing table, ``stream-batch-<n>``, and computes them against the table
without that sub-folder.  When a restart replays the last, uncommitted batch,
its folder is rewritten with the same rows rather than appended to, and the
query's checkpoint keeps every committed batch from running again.  Ids never
expire, so there is no watermark and no row is ever dropped as late.

Result pages are a stream of their own, read before the feed: each run parses only
the page files that landed since the last one and adds them to a table without
markup.  The page features of that table are what every micro-batch joins.

A posting's page may land long after the posting.  Postings without a page wait, however
long it takes: each micro-batch writes down its own, and when new pages have been read,
all that wait are ingested again, as a part of their own named after the newest pages.
"""

from __future__ import annotations

import re

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placerank.functions.listing_text import integer_fails, integer_value
from placerank.plans.listings import (
    among_postings,
    ingest_into,
    manifest_features_of,
    read_listing_table,
    read_pages_of,
    well_typed,
    write_page_table,
)
from placerank.sources.tables import SCHEMAS

BATCH_PREFIX = "stream-batch-"
#: Folders of postings that had to wait for their page.
LATE_PREFIX = "stream-late-"


def batch_folder(batch_id: int) -> str:
    return f"{BATCH_PREFIX}{batch_id:08d}"


def read_landed_pages(
    spark: SparkSession, pages_dir: str, work_dir: str, checkpoint: str, max_files_per_trigger: int
) -> DataFrame:
    """Parse the page files that are new in ``pages_dir``; return the table of all pages read so far."""

    def read_micro_batch(batch: DataFrame, batch_id: int) -> None:
        write_page_table(batch, work_dir, batch_folder(batch_id))

    pages = (
        spark.readStream.schema(SCHEMAS["listing_pages"])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(pages_dir)
    )
    query = (
        pages.writeStream.foreachBatch(read_micro_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    # The schema comes from the reader of pages itself.
    return read_files(spark, f"{work_dir}/pages", read_pages_of(spark.createDataFrame([], SCHEMAS["listing_pages"])).schema)


def read_files(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """All Parquet files below ``path``; no rows if there are none yet."""
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def last_part(files: DataFrame, prefix: str) -> int:
    """The highest number among the folders called ``prefix`` that hold files of ``files``; -1 without any."""
    return max((int(n) for path in files.inputFiles() for n in re.findall(rf"/{prefix}(\d+)/", path)), default=-1)


def ingest_waiting(
    spark: SparkSession, read: DataFrame, searches: DataFrame, target: str, work_dir: str, base: DataFrame | None
) -> None:
    """Ingest the waiting postings whose page is among those read since this was last done.

    The folder written tells which pages are done.  A run that is stopped before leaves
    no such folder, so the next one does the same pages again.
    """
    newest, done = last_part(read, BATCH_PREFIX), last_part(read_files(spark, target, SCHEMAS["listings"]), LATE_PREFIX)
    if newest <= done:
        return
    number = F.regexp_extract(F.col("_metadata.file_path"), rf"/{BATCH_PREFIX}(\d+)/", 1).cast("long")
    waiting = read_files(spark, f"{work_dir}/waiting", SCHEMAS["listing_feed"])
    ingest_into(waiting, manifest_features_of(read.where(number > done), searches), target, f"{LATE_PREFIX}{newest:08d}", work_dir, base=base)


def run_listing_stream(
    spark: SparkSession,
    feed_dir: str,
    pages_dir: str,
    searches: DataFrame,
    target: str,
    work_dir: str,
    checkpoint: str,
    max_files_per_trigger: int = 100,
    base: DataFrame | None = None,
    max_page_files_per_trigger: int = 100,
) -> None:
    """Ingest every feed file available in ``feed_dir`` and stop.

    ``pages_dir`` is the folder (or a pattern) where files of result pages land.  All of them
    are read before the feed, so ``max_page_files_per_trigger`` doesn't depend on how much of
    the feed a micro-batch takes (``max_files_per_trigger``).

    ``target`` is the folder micro-batches append to; ``base``, when given, is
    a read-only stored listing table whose ids also count as seen.
    ``checkpoint`` holds the queries' checkpoints and ``work_dir`` the pages read so
    far and the postings that wait for theirs (keep both folders to resume), staged
    rows, rejects per micro-batch and the page features of this run.
    """
    features_path = f"{work_dir}/page_features"
    read = read_landed_pages(spark, pages_dir, work_dir, f"{checkpoint}/pages", max_page_files_per_trigger)
    ingest_waiting(spark, read, searches, target, work_dir, base)
    manifest_features_of(read, searches).write.mode("overwrite").parquet(features_path)

    def ingest_micro_batch(batch: DataFrame, batch_id: int) -> None:
        part = batch_folder(batch_id)
        # A micro-batch can't leave out columns when its files are read, so they are read once, and
        # so are the features of all pages.  What is kept lies on disk and takes no memory from the joins.
        batch = batch.persist(StorageLevel.DISK_ONLY)
        features = among_postings(spark.read.parquet(features_path), integer_value("_page_id"), batch).persist(StorageLevel.DISK_ONLY)
        try:
            ingest_into(batch, features, target, part, work_dir, base=base)
            # A page whose numbers can't be read doesn't end the waiting: another may follow.
            paired = features.where(~integer_fails("bedrooms") & ~integer_fails("square_feet"))
            waiting = well_typed(batch).join(paired, F.col("id") == F.col("_page_id"), "left_anti")
            waiting.write.mode("overwrite").parquet(f"{work_dir}/waiting/{part}")
        finally:
            features.unpersist()
            batch.unpersist()

    feed = (
        spark.readStream.schema(SCHEMAS["listing_feed"])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(feed_dir)
    )
    query = (
        feed.writeStream.foreachBatch(ingest_micro_batch)
        .option("checkpointLocation", f"{checkpoint}/feed")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def streamed_ids(spark: SparkSession, target: str) -> DataFrame:
    """Distinct integer ids the stream has appended to the listing table."""
    table = read_listing_table(spark, target)
    return (
        table.where(F.col("_metadata.file_path").rlike(f"/({BATCH_PREFIX}|{LATE_PREFIX})"))
        .select("id")
        .distinct()
    )
