"""From raw documents to token shards in training order, in five steps.

Each step takes ``(spark, docs, folder)``, where ``folder`` holds the other tables
(``labels``, ``benchmark``), and returns a DataFrame.  ``run`` writes every step's
result as Parquet and gives the next one the written rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placerank.llm.benchmark_overlap import without_benchmark_passages
from placerank.llm.near_duplicates import keep_one_of_each_group
from placerank.llm.source_mixing import mixed_documents
from placerank.llm.tables import read, saved
from placerank.llm.token_shards import tokenized
from placerank.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that resemble the ones labelled toxic."""
    return without_toxic(docs, read(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-identical ones."""
    return keep_one_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the test sets."""
    return without_benchmark_passages(docs, read(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take the sources' documents in the wanted proportions, some of them twice."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token ids in training order."""
    return tokenized(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("token shards", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all steps over the documents of ``folder``."""
    docs = read(spark, folder, "documents")
    for _, step in STAGES[:-1]:
        docs = saved(step(spark, docs, folder), "corpus")
    return STAGES[-1][1](spark, docs, folder)
