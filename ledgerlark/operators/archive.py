"""An archive of transactions that outlives the topic's retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.sources.records import AMOUNT, TRANSACTION_SCHEMA
from ledgerlark.sources.sinks import read_sink

DAY_FILES = 16  # a day's transactions go to as many tasks
PAYLOAD = [*TRANSACTION_SCHEMA.fieldNames(), "geo_region"]
ARCHIVE_COLUMNS = [*PAYLOAD, "event_date", "partition", "offset"]
ARCHIVE_SCHEMA = (f"txn_id string, account_id string, amount {AMOUNT.simpleString()}, currency string, type string, "
                  "channel string, merchant_id string, event_time timestamp, metadata map<string,string>, "
                  "geo_region string, partition int, offset bigint, event_date date")


def first_records(transactions: DataFrame) -> DataFrame:
    """Per transaction id, the whole record with the smallest position."""
    rest = [c for c in ARCHIVE_COLUMNS if c != "txn_id"]
    return (transactions.groupBy("txn_id").agg(F.min_by(F.struct(*rest), F.struct("partition", "offset")).alias("r"))
            .select("txn_id", "r.*").select(*ARCHIVE_COLUMNS))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archived transactions, one row each."""
    return first_records(read_sink(spark, path, ARCHIVE_SCHEMA))


def archive_transactions(transactions: DataFrame, path: str) -> None:
    """Add a piece of the log to the archive at ``path``, partitioned by event date.

    Only records that the archive lacks are added: new transactions, and earlier records of known ones, which
    ``read_archive`` then prefers.  So pieces may overlap, come in any order and be archived again.
    """
    known = read_sink(transactions.sparkSession, path, ARCHIVE_SCHEMA).groupBy("txn_id").agg(
        F.min(F.struct("partition", "offset")).alias("archived"))
    added = (first_records(transactions).join(known, "txn_id", "left")
             .filter(F.col("archived").isNull() | (F.struct("partition", "offset") < F.col("archived")))
             .select(*ARCHIVE_COLUMNS))
    (added.repartition("event_date", F.pmod(F.xxhash64("txn_id"), F.lit(DAY_FILES)))
     .write.mode("append").partitionBy("event_date").parquet(path))
