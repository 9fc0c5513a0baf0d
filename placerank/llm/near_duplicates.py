"""Groups of near-identical documents by one-permutation MinHash.

A document's set of word shingles is hashed once.  The hash range is cut into
bins and the smallest hash of each bin is the signature (one-permutation
hashing); an empty bin copies a filled one that it draws at random, the same
draw for every document (optimal densification).  Runs of bins form bands, and
documents equal in a band share a bucket.  In each bucket the document with the
fullest buckets is paired with the others, so a bucket of n documents gives less than
n pairs.  Buckets that links don't join to one group get further such hubs, and what
is left is compared by its rarest shingles, which finds every missing link.  Pairs are
confirmed on the full shingle sets, and confirmed links are followed to whole groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placerank.llm.tables import one_row_each, read, rows_with, saved, small
from placerank.llm.text_hashing import mix, runs, shingle_sets
from placerank.operators.components import connected_components

BAND_BINS = 5
BANDS = 50
BINS = BAND_BINS * BANDS

#: For each bin, all bins in the random order in which an empty one looks for a filled one.
_DRAWS = np.random.default_rng(11).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The densified one-permutation signature of each non-empty sorted set of hashes."""
    sizes = np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    row = np.repeat(np.arange(len(sets)), sizes)
    bins = ((values >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    cell = row * BINS + bins
    lowest = np.ones(len(cell), dtype=bool)
    np.not_equal(cell[1:], cell[:-1], out=lowest[1:])
    found = np.zeros(len(sets) * BINS, dtype=np.uint64)
    filled = np.zeros(len(found), dtype=bool)
    found[cell[lowest]], filled[cell[lowest]] = values[lowest], True
    out, empty = found.copy(), np.flatnonzero(~filled)
    for draw in range(BINS):
        if not len(empty):
            break
        source = empty // BINS * BINS + _DRAWS[empty % BINS, draw]
        ready = filled[source]
        out[empty[ready]] = found[source[ready]]
        empty = empty[~ready]
    return out.reshape(len(sets), BINS)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature; different bands never share keys."""
    parts = signature.reshape(len(signature), BANDS, BAND_BINS)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2])
    for k in range(BAND_BINS):
        keys = mix(keys + parts[:, :, k])
    return keys.astype(np.int64)


def _sign(length: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words in runs(batch.column(1)):
                sets = shingle_sets(words, length)
                sizes = np.array([len(s) for s in sets], dtype=np.int64)
                marks = np.array([mix(s).sum(dtype=np.uint64) for s in sets], dtype=np.uint64).astype(np.int64)
                some = np.flatnonzero(sizes)
                keys = np.zeros((0, BANDS), dtype=np.int64)
                if len(some):
                    keys = band_keys(signatures([sets[i] for i in some]))
                ends = np.concatenate([[0], np.cumsum((sizes > 0) * BANDS)]).astype(np.int32)
                yield pa.record_batch(
                    [batch.column(0).slice(row, len(sets)), pa.array(sizes), pa.array(marks),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel()))],
                    names=["doc_id", "n_shingles", "set_mark", "bands"],
                )

    return sign


def _set_rows(length: int):
    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words in runs(batch.column(1)):
                sets = shingle_sets(words, length)
                ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                yield pa.record_batch(
                    [batch.column(0).slice(row, len(sets)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).astype(np.int64)))],
                    names=["doc_id", "shingles"],
                )

    return sets_of


def group_near_duplicates(docs: DataFrame, shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``min_percent`` or more.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id, n_shingles, component_id, kept``.
    ``component_id`` is the smallest ``doc_id`` that can be reached over links,
    and ``kept`` marks that document.

    Texts with fewer than ``shingle_words`` words form a single shingle.  Null
    and blank texts have none and are linked with nothing.  Repeated rows give
    repeated results.  Rows without a ``doc_id`` take no part.
    """
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    signed = saved(
        narrow.mapInArrow(_sign(shingle_words), "doc_id long, n_shingles long, set_mark long, bands array<long>"), "signatures"
    )
    # Equal sets are one class from here on, however many documents share them.
    classes = saved(
        signed.where("n_shingles > 0").groupBy("set_mark", "n_shingles").agg(F.min("doc_id").alias("first_id")), "classes"
    )
    banded = signed.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").select(
        "doc_id", F.explode("bands").alias("band")
    )
    roots = connected_components(_links(banded, one_row_each(narrow, "doc_id"), shingle_words, min_percent))
    grouped = classes.join(
        roots.select(F.col("node").alias("first_id"), "component"), "first_id", "left"
    ).select("set_mark", "n_shingles", F.coalesce("component", "first_id").alias("component"))
    return (
        signed.select("doc_id", "n_shingles", "set_mark")
        .join(grouped, ["set_mark", "n_shingles"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def _links(banded: DataFrame, texts: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """Confirmed links that join all similar documents that share a bucket: ``hub, doc_id``.

    ``banded`` has a row ``doc_id, band`` for each document and bucket.
    """
    sizes = saved(banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1"), "buckets")
    members = saved(banded.join(small(sizes), "band").withColumn("component", F.col("doc_id")), "members")
    links, before = None, None
    while True:
        busy = saved(members.groupBy("doc_id").agg(F.sum("size").alias("near")), "busy")
        hubs = saved(
            members.join(small(busy), "doc_id").groupBy("band")
            .agg(F.max_by(F.struct("doc_id", "component"), F.struct("near", -F.col("doc_id"))).alias("hub")), "hubs"
        )
        starred = members.join(small(hubs), "band")
        found = _confirmed(_pairs(starred, F.col("hub.doc_id"), F.col("hub.component")), texts, shingle_words, min_percent)
        links = saved(found if links is None else links.unionByName(found), "confirmed")
        roots = connected_components(links).withColumnRenamed("node", "doc_id").withColumnRenamed("component", "root")
        # A hub has met its whole bucket, so only the other members can still lack a link.
        rest = (
            starred.where("doc_id != hub.doc_id").join(small(roots), "doc_id", "left")
            .select("band", "doc_id", F.coalesce("root", "doc_id").alias("component"))
        )
        rest = saved(rest, "rest")
        parts = rest.groupBy("band", "component").agg(F.count("*").alias("part"))
        split = parts.groupBy("band").agg(F.sum("part").alias("size"), F.sum(F.col("part") * F.col("part")).alias("joined"))
        split = saved(split.where("size * size > joined"), "split")
        left = split.agg(F.sum((F.col("size") * F.col("size") - F.col("joined")) / 2)).first()[0]
        if not left:
            return links
        members = saved(rest.join(small(split.select("band", "size")), "band"), "members")
        if before is not None and left > before / 2:
            open_ended = saved(members.select("doc_id", "component").distinct(), "open")
            # First the fullest document of each part is compared with those of the others.  That joins
            # most parts of a text with many copies, and joined documents need no comparison.
            centres = open_ended.join(small(busy), "doc_id").groupBy("component").agg(F.max_by("doc_id", F.struct("near", -F.col("doc_id"))).alias("doc_id"))
            centred = _confirmed(_sharing_rare_shingles(saved(centres, "centres"), texts, shingle_words, min_percent), texts, shingle_words, min_percent)
            links = saved(links.unionByName(centred), "confirmed")
            roots = connected_components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("root"))
            open_ended = saved(
                open_ended.join(small(roots), "doc_id", "left").select("doc_id", F.coalesce("root", "doc_id").alias("component")), "open"
            )
            every = _sharing_rare_shingles(open_ended, texts, shingle_words, min_percent)
            return links.unionByName(_confirmed(every, texts, shingle_words, min_percent))
        before = left


def _sharing_rare_shingles(members: DataFrame, texts: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """All pairs of ``members`` (``doc_id, component``) that can be similar enough and aren't joined yet.

    Sets that share ``min_percent`` of their union differ in so few shingles that they
    have one in common among the rarest of each, so common passages pair nothing.  What
    they can share from that shingle on must suffice as well.
    """
    sets = rows_with(texts, "doc_id", members).mapInArrow(_set_rows(shingle_words), "doc_id long, shingles array<long>")
    each = saved(sets.select("doc_id", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")).distinct(), "shingles")
    common = each.groupBy("shingle").agg(F.count("*").alias("seen")).where("seen > 1")
    shared = each.join(common, "shingle").withColumn("others", F.count("*").over(Window.partitionBy("doc_id")))
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy("seen", "shingle")) + F.col("size") - F.col("others")
    rare = shared.withColumn("rank", rank).where(F.col("rank") <= F.col("size") - F.ceil(F.col("size") * min_percent / 100) + 1)
    rare = saved(rare.select("doc_id", "shingle", "size", "rank").join(small(members.select("doc_id", "component")), "doc_id"), "rare")
    other = rare.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("doc_id", "size", "rank", "component")])
    most = 1 + F.least(F.col("size") - F.col("rank"), F.col("other_size") - F.col("other_rank"))
    fitting = most * (100 + min_percent) >= (F.col("size") + F.col("other_size")) * min_percent
    return _pairs(rare.join(other, "shingle").where(F.col("doc_id") < F.col("other_doc_id")).where(fitting), F.col("other_doc_id"), F.col("other_component"))


def _pairs(met: DataFrame, hub: Column, component: Column) -> DataFrame:
    """The distinct pairs of documents that no link joins yet."""
    apart = met.where(F.col("component") != component)
    return saved(apart.select(F.least(hub, "doc_id").alias("hub"), F.greatest(hub, "doc_id").alias("doc_id")).distinct(), "pairs")


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    members = saved(pairs.select(F.explode(F.array("hub", "doc_id")).alias("doc_id")).distinct(), "members")
    sets = saved(
        rows_with(texts, "doc_id", members).mapInArrow(_set_rows(shingle_words), "doc_id long, shingles array<long>"), "sets"
    )
    own = sets.select("doc_id", "shingles")
    hub = sets.select(F.col("doc_id").alias("hub"), F.col("shingles").alias("hub_shingles"))
    shared = F.size(F.array_intersect("shingles", "hub_shingles"))
    return (
        pairs.join(own, "doc_id").join(hub, "hub")
        .select("hub", "doc_id", shared.alias("shared"), (F.size("shingles") + F.size("hub_shingles")).alias("sizes"))
        .where(F.col("shared") * 100 >= (F.col("sizes") - F.col("shared")) * min_percent)
        .select("hub", "doc_id")
    )


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """Drop every document but the first of each near-duplicate group; columns stay as they are.

    Of rows that repeat a ``doc_id`` one stays.  Rows without a ``doc_id`` stay.
    """
    dropped = saved(group_near_duplicates(docs).where("not kept").select("doc_id"), "dropped")
    return one_row_each(rows_with(docs, "doc_id", dropped, keep=False), "doc_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, 85 % similar."""
    return group_near_duplicates(read(spark, folder, "documents"), shingle_words=3, min_percent=85)
