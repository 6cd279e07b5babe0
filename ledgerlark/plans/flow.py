"""The whole way of a payment record: detector, notifier and dead letters on each other's output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.operators import rules
from ledgerlark.plans.detector import run_detector
from ledgerlark.plans.notifier import OUTCOME_SCHEMA, ingest_batch
from ledgerlark.session import ensure_utc, run_folder
from ledgerlark.sources import records
from ledgerlark.sources.sinks import read_keyed, read_sink
from ledgerlark.sources.tables import read_spread, read_table


def run_flow(log: DataFrame, accounts: DataFrame, out_dir: str) -> DataFrame:
    """Run the detector on a transactions log and the notifier on its alerts; tell what became of every record.

    Alerts, notifications and dead letters are written below ``out_dir`` in the layout of topic logs.  Running it again
    on the same log rewrites the same records.
    """
    spark = log.sparkSession
    decoded = run_detector(log, f"{out_dir}/detector")
    alerts = read_keyed(spark, f"{out_dir}/detector/alerts", records.POSITION, records.ENVELOPE_SCHEMA)
    markers = spark.createDataFrame([], "consumer_group string, event_id string")
    ingest_batch(alerts, markers, accounts, f"{out_dir}/notifier", batch_id=0)

    by_velocity = F.col("offset") % 2 == 1
    taken = (read_sink(spark, f"{out_dir}/notifier/outcomes", OUTCOME_SCHEMA)
             .groupBy("partition", rules.source_offset(F.col("offset")).alias("offset"))
             .agg(F.max(F.when(~by_velocity, F.col("outcome"))).alias("amount_alert"),
                  F.max(F.when(by_velocity, F.col("outcome"))).alias("velocity_alert")))
    fate = (F.when(F.col("empty"), F.lit("NULL_VALUE")).when(F.col("ok"), F.lit("DECODED"))
            .otherwise(F.lit("UNDECODABLE")))
    return (records.distinct_records(decoded).select("partition", "offset", "txn_id", fate.alias("fate"))
            .join(taken, ["partition", "offset"], "left"))


def payment_flow(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every transaction record: decoded or not, and how the notifier took each alert it raised."""
    ensure_utc(spark)
    return run_flow(read_spread(spark, folder, "txn_log"), read_table(spark, folder, "accounts"),
                    run_folder(spark, "payment-flow"))
