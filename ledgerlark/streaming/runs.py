"""Streaming jobs run end to end over a folder of tables.

Each run releases the log into a fresh source folder in two steps and runs
the stream after each, so the second run restarts from the first run's
checkpoint exactly as a restarted job would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.operators import rules
from ledgerlark.plans.detector import read_alert_sink
from ledgerlark.plans.notifier import OUTCOME_COLUMNS, OUTCOME_SCHEMA
from ledgerlark.session import ensure_utc, run_folder
from ledgerlark.sources.sinks import read_keyed
from ledgerlark.sources.tables import read_table
from ledgerlark.streaming import alerts, jobs
from ledgerlark.streaming.source import run_to_end, stage_log_slices

SLICES = 6


def _in_two_releases(log: DataFrame, source: str, run) -> None:
    """Release slices 0..k-1, run; release the rest, run again from the checkpoint."""
    half = SLICES // 2
    stage_log_slices(log, source, SLICES, 0, half)
    run()
    stage_log_slices(log, source, SLICES, half, SLICES - half)
    run()


def fraud_detector_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The detector as a checkpointed stream; returns the alerts written at the end."""
    ensure_utc(spark)
    out = run_folder(spark, "detector-stream")
    _in_two_releases(read_table(spark, folder, "txn_log"), f"{out}/source",
                     lambda: run_to_end(jobs.start_detector(spark, f"{out}/source", out, f"{out}/_checkpoints/detector")))
    return read_alert_sink(spark, f"{out}/alerts")


def velocity_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Velocity alerts from a stateful stream with durable per-key history."""
    ensure_utc(spark)
    out = run_folder(spark, "velocity-stream")
    _in_two_releases(read_table(spark, folder, "txn_log"), f"{out}/source",
                     lambda: run_to_end(jobs.start_velocity_stream(spark, f"{out}/source", out,
                                                                   f"{out}/_checkpoints/velocity")))
    return read_alert_sink(spark, f"{out}/alerts").filter(F.col("rule_name") == F.lit(rules.VELOCITY_RULE))


def notifier_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The notifier as a checkpointed stream; returns every delivery's outcome."""
    ensure_utc(spark)
    out = run_folder(spark, "notifier-stream")
    markers = read_table(spark, folder, "processed_events")
    accounts = read_table(spark, folder, "accounts")
    _in_two_releases(read_table(spark, folder, "alert_log"), f"{out}/source",
                     lambda: run_to_end(jobs.start_notifier(spark, f"{out}/source", markers, accounts, out,
                                                            f"{out}/_checkpoints/notifier")))
    return read_keyed(spark, f"{out}/outcomes", ["partition", "offset"], OUTCOME_SCHEMA).select(*OUTCOME_COLUMNS)


def account_cdc_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous upsert of account changes; returns the final accounts table."""
    ensure_utc(spark)
    out = run_folder(spark, "accounts-stream")
    changes = read_table(spark, folder, "account_changes")
    snapshot = read_table(spark, folder, "accounts")
    source = f"{out}/source"
    # Changes arrive in arbitrary order: slice them by a hash, not by position.
    sliced = changes.withColumn("slice", F.pmod(F.xxhash64("position", "op"), F.lit(SLICES)).cast("int"))
    half = SLICES // 2

    def release(lo: int, hi: int) -> None:
        (sliced.filter((F.col("slice") >= lo) & (F.col("slice") < hi))
         .write.mode("append").partitionBy("slice").parquet(source))

    def run() -> None:
        run_to_end(jobs.start_account_sync(spark, source, snapshot, out, f"{out}/_checkpoints/accounts"))

    release(0, half)
    run()
    release(half, SLICES)
    run()
    return jobs.current_accounts(jobs.account_store(spark, f"{out}/accounts", snapshot).read())


def alert_lifecycle_stream(spark: SparkSession, folder: str) -> DataFrame:
    """When each alert became pending, fired and ended, from a stream of samples released in order of time."""
    ensure_utc(spark)
    out = run_folder(spark, "alert-stream")
    samples = read_table(spark, folder, "metric_samples")
    half = samples.agg(F.timestamp_micros(F.expr("(min(unix_micros(ts)) + max(unix_micros(ts))) div 2"))).first()[0]
    for part in (samples.where(F.col("ts") < F.lit(half)), samples.where(F.col("ts") >= F.lit(half))):
        part.write.mode("append").parquet(f"{out}/source")
        run_to_end(alerts.start_alerting(spark, f"{out}/source", out, f"{out}/_checkpoints/alerts"))
    return alerts.lifecycles(spark, out)
