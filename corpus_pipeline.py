"""Prepare a training corpus: drop toxic texts and near copies, remove benchmark leaks, mix, shuffle.

Every stage is a function of (spark, docs, tables_dir) that returns a DataFrame; its result is
written as Parquet and read back as the next stage's ``docs``.  All stages but the last return the
columns of ``documents``.  ``tables_dir`` holds the tables as ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm import decontamination, mixing, shards, simhash, toxicity
from stratus.session import new_run_dir
from stratus.sources.files import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity grammar scores below one half."""
    grammar = toxicity.learn_grammar(docs, read_table(spark, tables_dir, "labels"))
    return docs.filter(toxicity.toxicity(F.col("text"), grammar) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of SimHash near-duplicates."""
    return simhash.keep_first_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    return decontamination.without_overlaps(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it."""
    return mixing.mixed_documents(docs)


def shuffle_to_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with their ``shard`` and ``slot`` in a uniform shuffle."""
    return shards.shuffle_into_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("sharding", shuffle_to_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to what the one before it wrote."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
