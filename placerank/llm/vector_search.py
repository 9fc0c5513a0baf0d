"""Nearest neighbours by counting hash collisions.

Each vector is projected on random lines, and each line keeps its vectors sorted by
that single number.  A search opens a window around the query's own number on every
line, and a vector in many of the windows is probably near: only those that collide
often enough are compared in full.  The windows widen step by step (virtual
rehashing) until the neighbours found are closer than what a wider one could add.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placerank.llm.tables import read

LINES = 48
#: A vector is compared in full once it lies in this share of the windows.
COLLISION_SHARE = 0.54
#: Windows widen by this factor, from this half-width on (unit vectors lie up to 2 apart).
WIDEN = 1.5
FIRST_WIDTH = 0.5
#: Stop once the window's half-width is this many times the distance of the last
#: neighbour; vectors nearer than that one have then nearly surely collided enough.
ENOUGH = 1.05
#: Vectors that a task holds while the queries pass by.
BLOCK_VECTORS = 16384


class Lines:
    """A block of vectors, sorted along random lines."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.sizes = np.sqrt((vectors * vectors).sum(axis=1))
        self.unit = vectors / self.sizes[:, None]
        self.lines = np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1], LINES))
        along = self.unit @ self.lines
        self.order = np.argsort(along, axis=0, kind="stable").T.copy()
        self.sorted = np.take_along_axis(along.T, self.order, axis=1)

    def search(self, query_id: int, query: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` nearest found, by cosine and then id, without the query's own row."""
        size = np.sqrt((query * query).sum())
        at = (query / size) @ self.lines
        hits = np.zeros(len(self.ids), dtype=np.int32)
        done = np.zeros(len(self.ids), dtype=bool)
        done[self.ids == query_id] = True
        low = high = np.array([np.searchsorted(line, x) for line, x in zip(self.sorted, at, strict=True)])
        found, score, width = np.zeros(0, dtype=np.int64), np.zeros(0), FIRST_WIDTH
        while True:
            wider = [
                (np.searchsorted(line, x - width), np.searchsorted(line, x + width, side="right"))
                for line, x in zip(self.sorted, at, strict=True)
            ]
            for line, a, b, (left, right) in zip(self.order, low, high, wider, strict=True):
                hits[line[left:a]] += 1
                hits[line[b:right]] += 1
            low, high = np.array(wider).T
            new = np.flatnonzero((hits >= COLLISION_SHARE * LINES) & ~done)
            if len(new):
                done[new] = True
                cosine = (self.vectors[new] * query).sum(axis=1) / (self.sizes[new] * size)
                found, score = np.append(found, new), np.append(score, cosine)
                best = np.lexsort((self.ids[found], -score))[:count]
                found, score = found[best], score[best]
            if done.all() or len(found) == count and width >= ENOUGH * np.sqrt(max(0.0, 2 - 2 * score[-1])):
                return self.ids[found], score
            width *= WIDEN


def _searcher(count: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, ids, held, lines = None, [], [], None
        for batch in batches:
            for key, rows in batch.groupby(["block", "length"]):
                if key != at:
                    at, ids, held, lines = key, [], [], None
                own, asked = rows[~rows["asked"]], rows[rows["asked"]]
                if len(own):
                    ids.append(own["vec_id"].to_numpy())
                    held.append(np.stack(own["embedding"].to_numpy()))
                if not held or not len(asked):
                    continue
                if lines is None:
                    lines = Lines(np.concatenate(ids), np.concatenate(held))
                out = []
                for query_id, query in zip(asked["vec_id"].tolist(), asked["embedding"], strict=True):
                    near, score = lines.search(query_id, np.asarray(query), count)
                    out.append(pd.DataFrame({"query_id": query_id, "vec_id": near, "score": score}))
                yield pd.concat(out)

    return search


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = 5) -> DataFrame:
    """The ``count`` nearest of ``vectors`` to each of ``queries`` by cosine.

    Both have ``vec_id`` and ``embedding`` (an array of numbers).  Returns ``query_id,
    rank, vec_id, score``, nearest first, ties to the smaller id; a query is no
    neighbour of its own.  Scores are exact; now and then a neighbour is missed.

    Vectors that are null, zero or empty or hold a null or non-finite component take
    no part, nor do rows without an id.  Vectors of another length than the query's
    are no neighbours.  Where an id repeats, its rows count as separate neighbours.
    """
    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
        sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
        return rows.where(F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False))).withColumn("length", F.size("embedding"))

    vectors, queries = usable(vectors), usable(queries)
    blocks = 1 + vectors.count() // BLOCK_VECTORS
    # Each vector goes to one block.  Each query goes to all of them, after the block's vectors.
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    rows = vectors.select("*", block, F.lit(False).alias("asked")).unionByName(queries.select("*", everywhere, F.lit(True).alias("asked")))
    placed = rows.repartitionById(blocks, F.col("block")).sortWithinPartitions("block", "length", "asked")
    found = placed.mapInPandas(_searcher(count), "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest neighbours of every fiftieth vector among all others."""
    vectors = read(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
