"""A training corpus from raw documents, in five stages.

Toxic documents go, one document of each class of near-duplicates stays,
documents with benchmark passages go, the sources are mixed to their target
weights, and the result is written as token files in mixing order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refundguard.llm import decontamination, mixing, near_duplicates, token_files, toxicity
from refundguard.llm.tables import read_table, saved


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return toxicity.remove_toxic(spark, docs, read_table(spark, folder, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_duplicates.keep_one_per_class(spark, docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontamination.decontaminate(spark, docs, read_table(spark, folder, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.mix(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return token_files.encoded_index(spark, docs, keep_order=True)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("benchmark_decontamination", without_benchmarks),
    ("source_mixing", mixed_sources),
    ("token_files", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a table folder; each result is
    written and read again before the next. Returns the index of the token
    files."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(spark, stage(spark, docs, folder), f"corpus-{name}")
    return docs
