"""Queries over a folder of corpus tables: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.llm import (
    alignment,
    bpe,
    decontaminate,
    langid,
    licences,
    neighbours,
    quality,
    secrets,
    simhash,
    surrogates,
    urls,
)
from ledgerlark.session import checkpoint_root
from ledgerlark.sources.tables import read_table

URL_RULES = [
    urls.Rule("org", "/", allow=True),
    urls.Rule("example.org", "/es/", allow=False),
    urls.Rule("example.org", "/en/1", allow=False),
    urls.Rule("com", "/fr/", allow=True),
    urls.Rule("com", "/de/", allow=False),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    checkpoint_root(spark)  # operators cut their lineage there
    return read_table(spark, folder, name)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    return bpe.round_trip(_table(spark, folder, "documents"), bpe.read_ranks())


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the pattern matches, and all spans."""
    found = secrets.scan(_table(spark, folder, "documents"))

    def count(kind: str):
        return F.size(F.filter(F.split("base_spans", ","), lambda s: s.startswith(f"{kind}:"))).cast("long")

    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed, and by which rule."""
    return urls.judge(spark, _table(spark, folder, "pages"), URL_RULES)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.group(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages that documents contain, word for word or with other values."""
    found = decontaminate.find(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.drop("key")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, predicted by a model that a third of the documents had no part in."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)))
    return langid.predict(docs, langid.fit(docs.where("not held_out")), ("doc_id", "held_out"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors to each vector whose id is divisible by 20."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return licences.scan(_table(spark, folder, "documents"))


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced.

    The key comes from the session setting ``spark.ledgerlark.surrogateKey``; without it surrogates are repeatable but
    not secret.
    """
    key = spark.conf.get("spark.ledgerlark.surrogateKey", "unset")
    return surrogates.replace(_table(spark, folder, "documents"), key)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line statistics of every document, and whether it is worth keeping."""
    return quality.judge(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers cut every document, and how usual each document's token pairs are in the whole corpus."""
    aligned = alignment.align(_table(spark, folder, "documents"), alignment.read_vocabularies())
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return alignment.with_counts(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
