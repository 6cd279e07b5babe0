"""The fraud detector over the transactions log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.functions.text import epoch_millis
from ledgerlark.operators import deadletters as dl
from ledgerlark.operators import backfill, reports, rules
from ledgerlark.operators.archive import archive_transactions, read_archive
from ledgerlark.operators.backtest import backtest
from ledgerlark.operators.features import transaction_features as features_of
from ledgerlark.session import ensure_utc, run_folder
from ledgerlark.sources.sinks import read_keyed, write_batch
from ledgerlark.sources import avro, records
from ledgerlark.sources.tables import ALERTS_TOPIC, TRANSACTIONS_DLQ, TRANSACTIONS_TOPIC, read_spread, read_table

DECODED_COLUMNS = ["topic", "partition", "offset", "record_ts", "key", "value", "ok", "txn_id", "account_id",
                   "amount", "currency", "type", "channel", "merchant_id", "event_time", "metadata", "error"]


def decoded_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded transactions log (all records, good and bad, with every column)."""
    ensure_utc(spark)
    return records.decode_transactions(read_spread(spark, folder, "txn_log"))


def judged_transactions(spark: SparkSession, folder: str, *more: str) -> DataFrame:
    """Every record of the log, decoded, with the columns that the rules need and ``more``, written once and read back."""
    return _written_once(decoded_transactions(spark, folder), *more)


def _written_once(decoded: DataFrame, *more: str | Column) -> DataFrame:
    """Decoded records with the columns that the rules need and ``more``, written and read back.

    Both rules, and the velocity rule twice, read them; decoding takes longer than all of these reads.  ``empty`` tells
    records without a value from undecodable ones.
    """
    spark = decoded.sparkSession
    path, empty = f"{run_folder(spark, 'transactions')}/decoded", F.col("value").isNull().alias("empty")
    decoded.select(*rules.RULE_COLUMNS, *more, empty).write.parquet(path)
    return spark.read.parquet(path)


def decode_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Every transactions-topic record typed as a Transaction, one row per position."""
    return records.distinct_records(decoded_transactions(spark, folder)).select(*DECODED_COLUMNS)


def amount_threshold_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded transactions strictly above the default threshold."""
    return (rules.amount_threshold_hits(decoded_transactions(spark, folder))
            .select("partition", "offset", "txn_id", "account_id", "amount", "currency", "type", "channel"))


def amount_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Amount-rule alerts with default parameters."""
    return rules.amount_alerts(decoded_transactions(spark, folder)).select(*rules.ALERT_COLUMNS)


def velocity_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Velocity decision for every keyed transaction (limit 5, window 60 s)."""
    return (rules.velocity_flags(judged_transactions(spark, folder))
            .select("key", "partition", "offset", "t_ms", "history_size", "fires"))


def velocity_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Velocity-rule alerts (limit 5, window 60 s)."""
    return rules.velocity_alerts(judged_transactions(spark, folder)).select(*rules.ALERT_COLUMNS)


def fraud_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """All fraud alerts: amount and velocity, bag union."""
    return rules.fraud_alerts(judged_transactions(spark, folder)).select(*rules.ALERT_COLUMNS)


def customers_to_notify(spark: SparkSession, folder: str) -> DataFrame:
    """Which customers must be notified, for which rule, on which channel."""
    alerts = rules.fraud_alerts(judged_transactions(spark, folder))
    return rules.customers_to_notify(alerts, read_table(spark, folder, "accounts"))


def encode_alert_records(spark: SparkSession, folder: str) -> DataFrame:
    """Alert records keyed by the input key, ready for the alerts topic."""
    alerts = rules.fraud_alerts(judged_transactions(spark, folder))
    return records.encode_alert_records(alerts, ALERTS_TOPIC)


def schema_evolution_read(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions of both producer versions read into the newer reader schema."""
    decoded = records.distinct_records(decoded_transactions(spark, folder))
    return records.read_with_defaults(decoded).select("partition", "offset", "ok", "txn_id", "geo_region", "version")


def run_detector(envelope: DataFrame, out_dir: str, batch_id: int = 0, threshold=rules.DEFAULT_THRESHOLD,
                 window_ms: int = 60_000, limit: int = 5, failed_at=None) -> DataFrame:
    """The detector job over one batch of transaction records.

    Writes alert records keyed by the input key to ``<out_dir>/alerts`` and
    dead letters (undecodable records and null values, with the eight
    headers) to ``<out_dir>/dead_letters``, each as the batch's partition and
    in the layout of topic logs, so the notifier and the replay can read them.
    Every input record is decoded, quarantined or dead-lettered as a
    processing failure.  Rerunning a batch id rewrites the same rows.  A
    failed dead-letter write fails the job.  Returns the decoded records, with
    the columns that the rules need and ``empty`` for those without a value.
    """
    failed_at = failed_at or dl.DEFAULT_CLOCK
    decoded = _written_once(records.decode_transactions(envelope), *dl.failure_columns())
    bad = records.distinct_records(decoded.where("not ok"))
    letters = (dl.dead_letters(dl.undecodable(bad), "fraud-detector", failed_at)
               .unionByName(dl.dead_letters(dl.null_values(bad), "fraud-detector", failed_at)))
    write_batch(dl.letter_records(letters, TRANSACTIONS_DLQ), f"{out_dir}/dead_letters", batch_id)
    alerts = rules.fraud_alerts(decoded, threshold, window_ms, limit)
    write_batch(rules.alert_records(alerts, ALERTS_TOPIC), f"{out_dir}/alerts", batch_id)
    return decoded


def read_alert_sink(spark: SparkSession, path: str) -> DataFrame:
    """Alerts written by the detector, decoded back from their records, with the transaction record's position."""
    decoded = records.decode_alerts(read_keyed(spark, path, records.POSITION, records.ENVELOPE_SCHEMA))
    return decoded.select("alert_id", "txn_id", "account_id", "rule_name", "severity", "detected_at", "details",
                          "partition", rules.source_offset(F.col("offset")).alias("offset"))


def rule_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """What other thresholds, limits and windows would have flagged; the log is decoded once and kept for all."""
    decoded = records.distinct_records(decoded_transactions(spark, folder)).filter("ok")
    path = f"{run_folder(spark, 'backtest')}/transactions"
    decoded.select("key", "partition", "offset", epoch_millis(F.col("record_ts")).alias("t_ms"), "txn_id",
                   "account_id", "amount").write.parquet(path)
    return backtest(spark.read.parquet(path))


def transaction_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the log's transactions by event date and return the archive."""
    path = f"{run_folder(spark, 'archive')}/transactions"
    decoded = decoded_transactions(spark, folder).filter("ok")
    archive_transactions(decoded.withColumn("geo_region", records.geo_region())
                         .withColumn("event_date", F.to_date("event_time")), path)
    return read_archive(spark, path)


def fraud_detector_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Run the detector job over the whole log and return the alerts it wrote."""
    ensure_utc(spark)
    out_dir = run_folder(spark, "detector")
    run_detector(read_spread(spark, folder, "txn_log"), out_dir, batch_id=0)
    return read_alert_sink(spark, f"{out_dir}/alerts")


def daily_fraud_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fraud team's daily report over the whole log and return it."""
    judged = judged_transactions(spark, folder, "currency", "event_time")
    first = F.min_by(F.struct("account_id", "amount", "channel", "currency", "event_time"), F.struct("partition", "offset"))
    transactions = (judged.where("ok").groupBy("txn_id").agg(first.alias("t")).select("txn_id", "t.*")
                    .withColumn("event_date", F.to_date("event_time")))
    report = reports.daily_fraud_report(transactions, rules.fraud_alerts(judged))
    path = f"{run_folder(spark, 'fraud-report')}/days"
    report.write.parquet(path)
    return spark.read.schema(report.schema).parquet(path)


def backfill_alerts(called_for: DataFrame, log: DataFrame, path: str) -> DataFrame:
    """Append the alerts that ``log`` lacks to the topic's records at ``path`` and return them.

    ``log`` is the alerts topic as it stands, with what earlier runs appended.
    """
    present = records.decode_alerts(log).where("ok")
    missing, staged = backfill.missing_alerts(called_for, present), run_folder(log.sparkSession, "backfill")
    missing.write.parquet(f"{staged}/missing")  # what is appended must not change what is missing
    missing = log.sparkSession.read.schema(missing.schema).parquet(f"{staged}/missing")
    backfill.appended_records(missing, log, ALERTS_TOPIC).write.mode("append").parquet(path)
    return missing


def alert_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """After an outage of the detector: publish the alerts that the log calls for and the topic lacks."""
    called_for = rules.fraud_alerts(judged_transactions(spark, folder))
    log = read_spread(spark, folder, "alert_log").select(*records.ENVELOPE_SCHEMA.names)
    return backfill_alerts(called_for, log, f"{run_folder(spark, 'alerts-topic')}/appended").select(
        "rule_name", "txn_id", "alert_id", "account_id", "severity", "detected_at", "details", "partition", "offset")


def transaction_features(spark: SparkSession, folder: str) -> DataFrame:
    """Write the training table for a fraud model, one row per transaction, and return it."""
    run = run_folder(spark, "features")
    first = F.min_by(F.struct("account_id", "event_time", "amount", "currency", "merchant_id"),
                     F.struct("partition", "offset"))
    (decoded_transactions(spark, folder).where("ok").groupBy("txn_id").agg(first.alias("t")).select("txn_id", "t.*")
     .write.parquet(f"{run}/transactions"))
    alerts = records.decode_alerts(read_spread(spark, folder, "alert_log")).where("ok")
    found = features_of(spark.read.parquet(f"{run}/transactions"), alerts)
    found.write.parquet(f"{run}/features")
    return spark.read.schema(found.schema).parquet(f"{run}/features")


def avro_records(spark: SparkSession, folder: str, schema_id: int = 1) -> DataFrame:
    """Write the log's transactions as records in Avro's binary encoding, and return what reading them back gives.

    Records that cannot be read back go to the run's ``unreadable`` table, with their bytes and the reason.
    """
    run = run_folder(spark, "avro")
    good = records.distinct_records(decoded_transactions(spark, folder)).where("ok")
    records.topic_records(good, TRANSACTIONS_TOPIC, F.col("partition"), F.col("offset"), F.col("record_ts"), F.col("key"),
                          avro.avro_value(schema_id)).write.parquet(f"{run}/records")
    written = spark.read.schema(records.ENVELOPE_SCHEMA).parquet(f"{run}/records")
    avro.read_avro(written.select(*records.POSITION, "key", "value"), schema_id).write.parquet(f"{run}/read")
    found = spark.read.parquet(f"{run}/read")
    found.where(F.col("error").isNotNull()).select(*records.POSITION, "key", "value", "error").write.parquet(
        f"{run}/unreadable")
    return found.where(F.col("error").isNull()).select("partition", "offset", "value", *avro.FIELDS)
