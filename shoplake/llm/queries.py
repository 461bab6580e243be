"""The corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import bpe, decontaminate, katz, mixing, ngram_join, pseudonyms, quality_classifier, quality_rules, repeats
from shoplake.session import shared_dir
from shoplake.sources.tables import HadoopFS

#: Names the session setting with the secret key of pseudonyms.
KEY_SETTING = "shoplake.pseudonym.key"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality for every document, with the held-out fold marked."""
    return quality_classifier.classify_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, base rules and the calibrated verdict for every document."""
    return quality_rules.apply_rules(_table(spark, folder, "documents"), _table(spark, folder, "labels"), keep=["doc_id"])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    plan = mixing.plan_copies(_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each document and benchmark item that it contains."""
    found = decontaminate.find_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", F.explode("items").alias("item_id"))


def pseudonym_key(spark: SparkSession) -> bytes:
    """The key that the session sets, else one drawn at random once and kept in the shared folder.

    So values stay linked between jobs that share the folder, and only who can read it can undo them.
    """
    key = spark.conf.get(KEY_SETTING, None)
    if key:
        return key.encode()
    path = f"{shared_dir(spark)}/pseudonym-key"
    files = HadoopFS(spark, path)
    if not files.exists(path):
        files.publish_text(path, secrets.token_hex(32))
    return files.read_text(path).encode()


def private_data_replaced(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with personal data replaced by pseudonyms."""
    return pseudonyms.replace_private(_table(spark, folder, "documents"), pseudonym_key(spark), keep=["doc_id", "text"])


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word n-grams agree to 90 % or more."""
    return ngram_join.similar_groups(_table(spark, folder, "documents"), size=3, percent=90)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without the byte strings that earlier ones have too."""
    cut = repeats.remove_repeats(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely a word model finds each document."""
    return katz.score_held_out(_table(spark, folder, "documents"))


def tokens_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, and the text that they decode to, as digests.

    The vocabulary is byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return bpe.round_trip(_table(spark, folder, "documents"), vocabulary)
