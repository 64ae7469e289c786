"""From raw documents to a sharded training corpus.

Each stage takes what the one before it kept, as a table on shared storage, and
its decisions take effect: rejected documents, near copies and documents with
benchmark items go; the mix repeats or drops documents to meet the sources'
weights; the last stage adds each document's shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentgrid.llm.decontamination import clean_documents
from talentgrid.llm.mixing import mixed_documents
from talentgrid.llm.near_duplicates import distinct_documents
from talentgrid.llm.quality import kept_documents
from talentgrid.llm.sharding import shard_documents
from talentgrid.llm.staging import staged
from talentgrid.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return kept_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return distinct_documents(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return clean_documents(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixed_documents(docs)


def place_on_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return shard_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", place_on_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's `documents` table."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
