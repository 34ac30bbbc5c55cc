"""Prepare a document corpus for training: filter, remove near-duplicates, and pack.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame. ``run`` writes every stage's result as
Parquet and reads it again for the next, so a failed run loses one stage at most. All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulage.llm import language_id, quality_rules, simhash_dedup, vector_packing
from haulage.llm.texts import read_table
from haulage.session import scratch_path


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or don't compress like prose."""
    return quality_rules.keep_good(docs)


def language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language isn't clear."""
    return language_id.keep_known(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash_dedup.keep_one(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' pieces in training sequences."""
    return vector_packing.pack(docs)


STAGES = [("quality rules", quality), ("language", language), ("near-duplicates", near_duplicates), ("packing", packing)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed pieces of everything that the stages keep of ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
