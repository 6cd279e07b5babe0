"""Producer delivery, load and soak reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.operators import latency, reports
from ledgerlark.plans.detector import decoded_transactions
from ledgerlark.session import ensure_utc, run_folder
from ledgerlark.sources import records
from ledgerlark.sources.sinks import read_sink, write_batch
from ledgerlark.sources.tables import read_table


def _sends(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, folder, "producer_sends")


def delivery_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Sent versus received transactions: lost, duplicated and unexpected ones."""
    received = records.distinct_records(decoded_transactions(spark, folder)).filter(F.col("ok")).select("txn_id")
    return reports.delivery_reconciliation(_sends(spark, folder), received)


def delivery_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Succeeded and failed sends per minute with running totals."""
    return reports.delivery_counters(_sends(spark, folder))


def staged_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per load stage: throughput and p99 acknowledgement latency against 200 ms."""
    return reports.staged_load_report(_sends(spark, folder))


def soak_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per soak run and metric: trend after a 30-minute warm-up."""
    return reports.soak_drift_report(read_table(spark, folder, "soak_samples"))


def latency_history(spark: SparkSession, folder: str) -> DataFrame:
    """p50 and p99 of producer sends by hour, by day and in all, from hourly summaries that are stored run by run."""
    sends, path = _sends(spark, folder), f"{run_folder(spark, 'latency')}/hours"
    first, last = sends.agg(F.min("sent_at"), F.max("sent_at")).first()
    if first is not None:
        half = (first + (last - first) / 2).replace(minute=0, second=0, microsecond=0)
        for run, part in enumerate([F.col("sent_at") < half, F.col("sent_at") >= half]):
            write_batch(latency.summarise_hours(sends.where(part)), path, run)
    return latency.latency_spans(read_sink(spark, path, latency.SUMMARY_SCHEMA), reports.LATENCY_TARGET_MS)
