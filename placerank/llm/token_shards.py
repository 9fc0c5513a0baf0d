"""Token ids in training order, in shards of an equal number of equal sequences.

Texts become token ids, which are packed into sequences of a fixed length.  A keyed
permutation gives every sequence its place in the training order: a Feistel network
shuffles the numbers below a power of four, and a result beyond the last sequence is
shuffled again until it falls inside (cycle walking).  The order needs no stored
shuffle: the key and the number of sequences say where each one stands.

All shards but the last hold the same number of sequences, the stride.  Sequence ``slot``
lies in shard ``slot // stride`` as row ``slot % stride``, so a reader that stopped at any
slot can go on from there.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placerank.llm.tables import read, saved, small
from placerank.llm.text_hashing import mix
from placerank.workspace import new_run_dir

#: How the tokenizer's vocabulary expects texts to be split.
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
SEQUENCE_TOKENS = 1024
#: The stride is a multiple of this many sequences (16 MB), and grows once there would be too many shards.
SHARD_SEQUENCES = 8192
MAX_SHARDS = 20_000
ROUNDS = 6

PACKED = "part int, number long, doc_ids array<long>, doc_starts array<long>, seq_starts array<int>, n_tokens int, tokens binary"


def load_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Read a vocabulary of lines ``base64 rank``, by Spark if the path names a store."""
    if "://" in path:
        lines = [row.value for row in spark.read.text(path).collect()]
    else:
        with open(path) as file:
            lines = file.read().splitlines()
    return {base64.b64decode(word): int(rank) for word, rank in (line.split() for line in lines if line)}


def encoding(ranks: dict[bytes, int]):
    import tiktoken

    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _packer(ranks: dict[bytes, int]):
    end, kind = max(ranks.values()) + 1, np.uint16 if len(ranks) < 1 << 16 else np.uint32

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, part, number = encoding(ranks), TaskContext.get().partitionId(), 0
        tokens = np.full(SEQUENCE_TOKENS, end, dtype=kind)
        used, segments, rows = 0, [], []

        def close():
            nonlocal used, segments, number
            rows.append((part, number, *map(list, zip(*segments, strict=True)), used, tokens.tobytes()))
            tokens[:], used, segments, number = end, 0, [], number + 1

        def flush():
            out = pa.record_batch(
                [pa.array(column, kind) for column, kind in zip(
                    zip(*rows, strict=True),
                    (pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int32(), pa.binary()),
                    strict=True)],
                names=["part", "number", "doc_ids", "doc_starts", "seq_starts", "n_tokens", "tokens"],
            )
            rows.clear()
            return out

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.array([*encoder.encode_ordinary(text.as_py() or ""), end], dtype=kind)
                done = 0
                while done < len(ids):
                    segments.append((doc, done, used))
                    step = min(len(ids) - done, SEQUENCE_TOKENS - used)
                    tokens[used : used + step] = ids[done : done + step]
                    done, used = done + step, used + step
                    if used == SEQUENCE_TOKENS:
                        close()
                    if len(rows) == 1024:
                        yield flush()
        if used:
            close()
        if rows:
            yield flush()

    return pack


def permuted(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """Shuffle ``0 .. count - 1``: each number's place in the order that ``key`` gives."""
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key % (1 << 63)))
    out = numbers.astype(np.uint64)
    outside = np.arange(len(out))
    while len(outside):
        left, right = out[outside] >> half, out[outside] & mask
        for k in keys:
            left, right = right, left ^ (mix(right + k) & mask)
        out[outside] = left << half | right
        outside = outside[out[outside] >= np.uint64(count)]
    return out.astype(np.int64)


def shard_stride(count: int) -> int:
    """How many of ``count`` sequences each shard holds: at most ``MAX_SHARDS`` shards are needed."""
    return SHARD_SEQUENCES * max(1, -(-count // (SHARD_SEQUENCES * MAX_SHARDS)))


def write_token_shards(docs: DataFrame, vocabulary: str, path: str, key: int = 0) -> DataFrame:
    """Write the token ids of all texts to ``path`` and return the written rows.

    ``docs`` needs ``doc_id`` and ``text``; ``vocabulary`` is a file of lines ``base64
    rank``.  Each row is one sequence of ``SEQUENCE_TOKENS`` ids, two bytes each (four
    from 65,536 words on), little-endian: ``slot, row, n_tokens, tokens, doc_ids,
    doc_starts, seq_starts, shard``; see ``shard_stride`` for the rows of a shard.  The lists say which documents a sequence holds,
    from which of their tokens on, and where in the sequence.  The id after the last
    one of the vocabulary ends every text and fills the last sequences.

    Null and empty texts become that end mark alone.  Repeated rows are written as
    often as they come.  Without rows nothing is written.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    packed = texts.mapInArrow(_packer(load_ranks(spark, vocabulary)), PACKED)
    packed = saved(packed, "sequences", compression="zstd")
    parts = saved(packed.groupBy("part").agg(F.count("*").alias("sequences")), "parts")
    count = parts.agg(F.sum("sequences")).first()[0] or 0
    before = F.sum("sequences").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))

    @F.pandas_udf("long")
    def slot(number):
        import pandas as pd

        return pd.Series(permuted(number.to_numpy(), count, key))

    placed = packed.join(small(saved(starts, "starts")), "part").withColumn("slot", slot(F.col("before") + F.col("number")))
    stride = shard_stride(count)
    placed = placed.select(
        "slot", (F.col("slot") % stride).cast("int").alias("row"), "n_tokens", "tokens", "doc_ids", "doc_starts", "seq_starts",
        F.floor(F.col("slot") / stride).cast("long").alias("shard"),
    )
    shards = max(1, -(-count // stride))
    (
        placed.repartitionByRange(shards, "shard").sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard").option("compression", "zstd").parquet(path)
    )
    return spark.read.schema(placed.schema).parquet(path)


def default_vocabulary() -> str:
    """The many-language vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def tokenized(docs: DataFrame) -> DataFrame:
    """Write the documents' token shards to a fresh folder in the shared work folder; return the rows."""
    return write_token_shards(docs, default_vocabulary(), new_run_dir(docs.sparkSession, "token-shards"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token shards of all documents."""
    return tokenized(read(spark, folder, "documents"))
