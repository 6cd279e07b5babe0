"""Topic-level queries: scans from committed offsets, totals, lag and retention."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.operators import deadletters as dl
from ledgerlark.operators import migration, topology
from ledgerlark.session import ensure_utc, run_folder
from ledgerlark.sources import records
from ledgerlark.sources.tables import TRANSACTIONS_TOPIC, read_table

DEFAULT_AS_OF = dt.datetime(2026, 3, 11, tzinfo=dt.timezone.utc)
TOPIC_TABLES = ["txn_log", "alert_log", "dead_letters"]


def all_topics(spark: SparkSession, folder: str) -> DataFrame:
    """The three topic logs taken together."""
    ensure_utc(spark)
    logs = [read_table(spark, folder, t) for t in TOPIC_TABLES]
    out = logs[0]
    for log in logs[1:]:
        out = out.unionByName(log)
    return out


def topic_scan_from_offsets(spark: SparkSession, folder: str, group: str = "fraud-detector") -> DataFrame:
    """Transactions-log records from the group's committed offsets (all where it never committed)."""
    log = records.distinct_records(read_table(spark, folder, "txn_log"))
    return dl.pending_records(log, read_table(spark, folder, "committed_offsets"), group).select(
        *[f.name for f in records.ENVELOPE_SCHEMA.fields])


def topic_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per topic as the sum of partition end offsets."""
    return topology.topic_totals(all_topics(spark, folder))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Consumer lag per group and partition from end offsets and committed offsets."""
    return topology.consumer_lag(all_topics(spark, folder), read_table(spark, folder, "committed_offsets"))


def retention_filter(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Topic records still inside their topic's retention at ``as_of``."""
    kept = topology.apply_retention(all_topics(spark, folder).select("topic", "partition", "offset", "timestamp"),
                                    as_of)
    return kept.dropDuplicates(["topic", "partition", "offset"])


def migrate_topic(log: DataFrame, committed: DataFrame, out_dir: str, target: str, partitions: int) -> DataFrame:
    """Write a topic's records and its groups' committed offsets for a new version of the topic.

    ``log`` and ``committed`` are those of the old topic.  ``<out_dir>/records`` has the layout of topic logs,
    ``<out_dir>/committed_offsets`` that of committed offsets, and ``<out_dir>/positions`` tells which record went where.
    Returns the new topic's records with their old positions.
    """
    spark, log = log.sparkSession, records.distinct_records(log)
    migration.new_positions(log, committed, partitions).write.mode("overwrite").parquet(f"{out_dir}/positions")
    positions = spark.read.parquet(f"{out_dir}/positions")
    (log.join(positions, ["partition", "offset"])
     .select(F.lit(target).alias("topic"), F.col("new_partition").alias("partition"), F.col("new_offset").alias("offset"),
             "timestamp", "key", "value", "headers")
     .write.mode("overwrite").parquet(f"{out_dir}/records"))
    migration.new_committed(positions, committed, target, partitions).write.mode("overwrite").parquet(
        f"{out_dir}/committed_offsets")
    moved = (spark.read.parquet(f"{out_dir}/records").drop("topic")
             .withColumnsRenamed({"partition": "new_partition", "offset": "new_offset"}))
    return positions.join(moved, ["new_partition", "new_offset"]).select(
        "partition", "offset", "new_partition", "new_offset", "timestamp", "key", "value", "headers")


def topic_migration(spark: SparkSession, folder: str, target: str = "bank.transactions.v2",
                    partitions: int = 12) -> DataFrame:
    """Move the transactions topic to a new version with more partitions."""
    ensure_utc(spark)
    committed = read_table(spark, folder, "committed_offsets").where(F.col("topic") == TRANSACTIONS_TOPIC)
    return migrate_topic(read_table(spark, folder, "txn_log"), committed, run_folder(spark, "migration"), target, partitions)
