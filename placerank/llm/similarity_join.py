"""Exact groups of similar documents by a token-group matrix.

Documents are partitioned into groups of similar ones, and a matrix keeps the union
of each group's shingles.  How many shingles of a document stand in the union bounds
what it can share with any member, so only groups that reach the needed overlap are
opened and compared member by member.

Most documents never get that far: of any two similar ones, the smallest hashes agree
to a large part, so a document whose smallest hashes hardly occur elsewhere has no
partner.  A leader is compared with all members of its group first.  Members it is
linked to need no further links among each other, and a group that its leader holds
together isn't opened at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placerank.llm.tables import one_row_each, read, rows_with, saved, small
from placerank.llm.text_hashing import mix, runs, shingle_sets
from placerank.operators.components import connected_components

#: The head of a set holds its smallest hashes: this many per cent more of them than
#: two similar sets can differ in.
HEAD_SPARE = 15


def _lists(sets: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).astype(np.int64)))


def _heads(length: int, share: int):
    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words in runs(batch.column(1)):
                sets = shingle_sets(words, length)
                marks = np.array([mix(s).sum(dtype=np.uint64) for s in sets], dtype=np.uint64).astype(np.int64)
                yield pa.record_batch(
                    [batch.column(0).slice(row, len(sets)), pa.array([len(s) for s in sets], pa.int64()), pa.array(marks),
                     _lists([s[: len(s) * share // 100 + 1] for s in sets])],
                    names=["doc_id", "n_shingles", "set_mark", "head"],
                )

    return heads


def _whole_sets(length: int):
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words in runs(batch.column(1)):
                sets = shingle_sets(words, length)
                yield pa.record_batch([batch.column(0).slice(row, len(sets)), _lists(sets)], names=["doc_id", "shingles"])

    return whole


def _similar(shared: Column, sizes: Column, percent: int) -> Column:
    """Whether two sets with ``sizes`` shingles in total and ``shared`` in common share ``percent`` of their union."""
    return shared * (100 + percent) >= sizes * percent


def similar_groups(docs: DataFrame, shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """Link documents whose shingle sets share ``min_percent`` of their union; follow links to groups.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id, n_shingles, component_id``, the last being
    the smallest ``doc_id`` that can be reached over links.  No link is missed.

    Texts with fewer than ``shingle_words`` words form a single shingle.  Null and
    blank texts have none and are linked with nothing.  Very long texts are compared
    whole.  Repeated rows give repeated results, and an empty table an empty one.
    Rows without a ``doc_id`` take no part.
    """
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    signed = saved(
        narrow.mapInArrow(_heads(shingle_words, 100 - min_percent + HEAD_SPARE), "doc_id long, n_shingles long, set_mark long, head array<long>"),
        "heads",
    )
    # Equal sets are one class from here on, however many documents share them.
    classes = saved(signed.where("n_shingles > 0").groupBy("set_mark", "n_shingles").agg(F.min("doc_id").alias("first_id")), "classes")
    firsts = one_row_each(signed.join(small(classes.select(F.col("first_id").alias("doc_id"))), "doc_id", "left_semi"), "doc_id")
    links = _links(_profiles(firsts, narrow, shingle_words, min_percent), min_percent)
    roots = connected_components(links)
    grouped = classes.join(small(roots.select(F.col("node").alias("first_id"), "component")), "first_id", "left").select(
        "set_mark", "n_shingles", F.coalesce("component", "first_id").alias("component")
    )
    return (
        signed.select("doc_id", "n_shingles", "set_mark")
        .join(grouped, ["set_mark", "n_shingles"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )


def _profiles(firsts: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The documents that can have a partner: ``doc_id, size, ranked, own, family``.

    ``ranked`` lists the shingles that other documents have too, rarest first, and
    ``own`` counts the rest.  ``family`` is the group that the document belongs to.
    """
    heads = firsts.select("doc_id", "n_shingles", F.explode("head").alias("shingle"))
    known = heads.groupBy("shingle").agg(F.count("*").alias("seen")).where("seen > 1").select("shingle")
    open_ended = (
        heads.join(known, "shingle").groupBy("doc_id", "n_shingles").agg(F.count("*").alias("met"))
        .where(F.col("met") > F.floor(F.col("n_shingles") * HEAD_SPARE / 100)).select("doc_id")
    )
    chosen = one_row_each(rows_with(texts, "doc_id", saved(open_ended, "open")), "doc_id")
    sets = saved(chosen.mapInArrow(_whole_sets(shingle_words), "doc_id long, shingles array<long>"), "sets")
    each = sets.select("doc_id", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    seen = each.groupBy("shingle").agg(F.count("*").alias("seen")).where("seen > 1")
    ranked = each.join(seen, "shingle").groupBy("doc_id", "size").agg(F.sort_array(F.collect_list(F.struct("seen", "shingle"))).alias("ranked"))
    # Most shingles of a copy are as frequent as its text has copies; the smallest hash
    # among those names the group, so that neither edits nor common passages do.
    usual = F.element_at("ranked", (F.size("ranked") / 2).cast("int") + 1)["seen"]
    typical = F.filter("ranked", lambda s: (s["seen"] * 2 >= F.col("usual")) & (s["seen"] <= F.col("usual") * 2))
    return saved(
        ranked.where(F.size("ranked") * 100 >= F.col("size") * percent)
        .withColumn("usual", usual)
        .select("doc_id", "size", "ranked", (F.col("size") - F.size("ranked")).alias("own"), F.array_min(F.transform(typical, lambda s: s["shingle"])).alias("family")),
        "profiles",
    )


def _links(profiles: DataFrame, percent: int) -> DataFrame:
    """Links that join all similar documents: ``doc_id, other``."""
    held = profiles.select("doc_id", "size", "own", "family", F.explode("ranked.shingle").alias("shingle"))
    matrix = saved(held.groupBy("family", "shingle").agg(F.count("*").alias("holders")), "matrix")
    families = saved(profiles.groupBy("family").agg(F.count("*").alias("members"), F.min("size").alias("least")), "families")

    # The leader is the member nearest to the set of shingles that most members have.
    in_most = F.when(F.col("holders") * 2 > F.col("members"), 1).otherwise(-1)
    nearness = held.join(matrix, ["family", "shingle"]).join(small(families), "family").groupBy("family", "doc_id", "size", "own").agg(F.sum(in_most).alias("fit"))
    leaders = saved(
        nearness.groupBy("family").agg(F.max_by(F.struct("doc_id", "size"), F.struct(F.col("fit") - F.col("own"), -F.col("doc_id"))).alias("leader"))
        .select("family", F.col("leader.doc_id").alias("leader"), F.col("leader.size").alias("leader_size")),
        "leaders",
    )
    led = held.join(small(leaders), "family")
    of_leader = led.where("doc_id = leader").select("family", "shingle")
    starred = saved(
        led.where("doc_id != leader").join(of_leader, ["family", "shingle"])
        .groupBy("doc_id", "leader", "size", "leader_size").agg(F.count("*").alias("shared"))
        .where(_similar(F.col("shared"), F.col("size") + F.col("leader_size"), percent)).select("doc_id", F.col("leader").alias("other")),
        "starred",
    )

    # What is left are links between documents of different stars: first between their
    # centres, which joins most stars of a text with many copies, then between all.
    home = F.coalesce("other", "doc_id")
    placed = profiles.join(small(starred), "doc_id", "left").withColumn("star", home).drop("other")
    between = _across(placed.where("doc_id = star"), matrix, families, percent)
    links = starred.unionByName(between)
    if not between.isEmpty():
        roots = connected_components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("other"))
        placed = profiles.join(small(roots), "doc_id", "left").withColumn("star", home).drop("other")
    return links.unionByName(_across(placed, matrix, families, percent))


def _across(placed: DataFrame, matrix: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """All links between documents of different stars: ``doc_id, other``.

    ``placed`` holds profiles with their ``star``.  Similar sets have a shingle in
    common among the rarest of each, which finds the groups to look at; the matrix
    then bounds what a document can share with any member of such a group.
    """
    rare = (
        placed.select("doc_id", "size", "own", "family", "star", F.posexplode("ranked.shingle").alias("at", "shingle"))
        .withColumn("rank", F.col("own") + F.col("at") + 1)
        .where(F.col("rank") <= F.col("size") - F.ceil(F.col("size") * percent / 100) + 1)
    )
    rare = saved(rare.select("doc_id", "size", "rank", "family", "star", "shingle"), "rare")
    probes = rare.select("family", "shingle").distinct().withColumnRenamed("family", "other_family")
    met = saved(rare.join(probes, "shingle").select("doc_id", "size", "family", "star", "other_family").distinct(), "met")
    held = placed.select("doc_id", F.explode("ranked.shingle").alias("shingle"))
    columns = matrix.select(F.col("family").alias("other_family"), "shingle", "holders")
    reached = (
        met.join(held, "doc_id").join(columns, ["other_family", "shingle"])
        .where((F.col("family") != F.col("other_family")) | (F.col("holders") > 1))
        .groupBy("doc_id", "size", "family", "star", "other_family").agg(F.count("*").alias("bound"))
        .join(small(families.select(F.col("family").alias("other_family"), "least")), "other_family")
        .where(_similar(F.col("bound"), F.col("size") + F.col("least"), percent))
    )
    reached = saved(reached.select("doc_id", "family", "star", "other_family"), "reached")
    # Two groups in which a single star is left have no links to add.
    low, high = F.least("family", "other_family"), F.greatest("family", "other_family")
    split = reached.groupBy(low.alias("low"), high.alias("high")).agg(F.min("star").alias("first"), F.max("star").alias("last"))
    split = saved(split.where("first < last").select("low", "high"), "split")
    opened = reached.join(small(split), (low == F.col("low")) & (high == F.col("high")), "left_semi").select("doc_id", "other_family")
    one = saved(rare.join(small(opened), "doc_id"), "opened")
    two = one.select(
        "shingle", F.col("family").alias("other_family"), F.col("other_family").alias("family"),
        *[F.col(c).alias(f"other_{c}") for c in ("doc_id", "size", "rank", "star")],
    )
    most = 1 + F.least(F.col("size") - F.col("rank"), F.col("other_size") - F.col("other_rank"))
    apart = (F.col("doc_id") < F.col("other_doc_id")) & (F.col("star") != F.col("other_star"))
    pairs = saved(
        one.join(two, ["shingle", "family", "other_family"])
        .where(apart & _similar(most, F.col("size") + F.col("other_size"), percent))
        .select("doc_id", F.col("other_doc_id").alias("other")).distinct(),
        "pairs",
    )
    sets = placed.select("doc_id", "size", F.col("ranked.shingle").alias("shingles"))
    other = sets.select(*[F.col(c).alias(f"other_{c}") for c in sets.columns])
    shared = F.size(F.array_intersect("shingles", "other_shingles"))
    confirmed = (
        pairs.join(sets, "doc_id").join(other, F.col("other") == F.col("other_doc_id"))
        .where(_similar(shared, F.col("size") + F.col("other_size"), percent))
    )
    return saved(confirmed.select("doc_id", "other"), "confirmed")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of similar documents of the documents table: five-word shingles, 80 % of the union."""
    return similar_groups(read(spark, folder, "documents"))
