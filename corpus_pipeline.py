"""Corpus preparation in stages: each stage's result is written to storage and read again by the next one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.llm import bpe, decontaminate, langid, secrets, simhash
from ledgerlark.session import checkpoint_root, run_folder
from ledgerlark.sources.tables import read_table

LEAST_LANGUAGE_SCORE = 0.3  # below it no language has a say in a text


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those in which no language reaches the least score."""
    found = langid.predict(docs, langid.fit(docs.select("text", "lang")), tuple(docs.columns))
    kept = found.where((F.col("lang_pred") != langid.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return kept.select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.keep_one(docs, f"{run_folder(spark, 'near-duplicates')}/documents")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    checkpoint_root(spark)
    return decontaminate.remove(docs, read_table(spark, folder, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return secrets.redact(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, for training."""
    return bpe.encode_ids(docs, bpe.read_ranks())


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result."""
    docs, target = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
