"""Prepares the documents table for training: filters, removes duplicates and leaks, and packs the rest.

Each stage takes (spark, docs, root) and returns a DataFrame. All but the last return the columns of
documents. `run` writes each stage's result to the shared work folder and reads it back as the next
one's input, so that a lost executor costs a re-read of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from giftwright.llm import decontamination, packing, quality_rules, repeated_text, simhash
from giftwright.session import stored


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return quality_rules.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.one_per_group(docs)


def repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Takes out text that occurs earlier, and documents of which nothing is left."""
    return repeated_text.keep_first_text(docs)


def leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Packs the documents into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("repeated text", repeats),
    ("benchmark leaks", leaks),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
