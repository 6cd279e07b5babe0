"""Loading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRANSACTIONS_TOPIC = "bank.transactions.v1"
ALERTS_TOPIC = "bank.fraud-alerts.v1"
NOTIFICATIONS_TOPIC = "bank.notifications.v1"
TRANSACTIONS_DLQ = "bank.transactions.v1.dlq"
ALERTS_DLQ = "bank.fraud-alerts.v1.dlq"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder: ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_spread(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The same for work that takes long per row: a table too small to keep all cores busy is dealt out to them first."""
    table, cores = read_table(spark, folder, name), spark.sparkContext.defaultParallelism
    return table.repartition(cores) if table.rdd.getNumPartitions() < cores else table
