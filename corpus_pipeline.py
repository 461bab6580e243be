"""Clean a document corpus in five stages and mix its sources for training.

Each stage takes (spark, docs, folder) and returns documents; `folder` holds the tables that a stage
needs beside them. `run` stores every stage's result in the shared folder before the next one reads
it, so a lost executor repeats part of one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shoplake.llm import decontaminate, mixing, ngram_join, pseudonyms, quality_rules
from shoplake.llm.queries import pseudonym_key
from shoplake.llm.textbatch import free_name
from shoplake.session import shared_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality_rules.keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word n-grams."""
    return ngram_join.drop_similar(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def replace_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put pseudonyms in the place of personal data."""
    kinds = free_name("private_kinds", docs.columns)
    return pseudonyms.replace_private(docs, pseudonym_key(spark), kinds=kinds).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of words."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality rules", keep_good),
    ("similar documents", keep_one_of_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("private data", replace_private_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over `folder`/documents.parquet."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
