"""The notifier over the alerts log: ingestion, notifications and rejects."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.operators import deadletters as dl
from ledgerlark.operators import changelog, ingest, recovery
from ledgerlark.operators.topology import topic_totals as _topic_totals
from ledgerlark.session import ensure_utc, run_folder
from ledgerlark.sources import records
from ledgerlark.sources.sinks import read_keyed, read_sink, write_batch
from ledgerlark.sources.store import KeyedStore
from ledgerlark.sources.tables import (
    ALERTS_DLQ,
    ALERTS_TOPIC,
    NOTIFICATIONS_TOPIC,
    TRANSACTIONS_TOPIC,
    read_spread,
    read_table,
)

DECODED_COLUMNS = ["topic", "partition", "offset", "record_ts", "key", "value", "ok", "alert_id", "txn_id",
                   "account_id", "rule_name", "severity", "detected_at", "details", "error"]
OUTCOME_COLUMNS = ["partition", "offset", "alert_id", "account_id", "outcome", "customer_id"]
OUTCOME_SCHEMA = ("partition int, offset bigint, alert_id string, account_id string, outcome string, "
                  "customer_id string, batch_id bigint")
DEFAULT_CLOCK = dt.datetime(2026, 3, 11, tzinfo=dt.timezone.utc)


def decoded_alerts(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return records.decode_alerts(read_spread(spark, folder, "alert_log"))


def _deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.deliveries(decoded_alerts(spark, folder))


def _outcomes(spark: SparkSession, folder: str, group: str = ingest.DEFAULT_GROUP) -> DataFrame:
    return ingest.ingest_outcomes(_deliveries(spark, folder), read_table(spark, folder, "processed_events"),
                                  read_table(spark, folder, "accounts"), group)


def decode_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Every alerts-topic record typed as a FraudAlert, one row per position."""
    return records.distinct_records(decoded_alerts(spark, folder)).select(*DECODED_COLUMNS)


def first_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Per alert id, its first delivery and its delivery count."""
    return ingest.first_delivery(_deliveries(spark, folder)).select(
        "alert_id", "partition", "offset", "record_ts", "account_id", "deliveries")


def ingest_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Every alert delivery labelled INGESTED, DUPLICATE or REJECTED for group notifier."""
    return _outcomes(spark, folder).select(*OUTCOME_COLUMNS)


def enrich_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct alert with its owning customer and account status."""
    return ingest.enrich_alerts(ingest.first_delivery(_deliveries(spark, folder)),
                                read_table(spark, folder, "accounts"))


def unknown_account_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rejects table, unmarked alerts whose account is unknown, and return it."""
    rejects = ingest.unknown_account_alerts(_outcomes(spark, folder))
    path = f"{run_folder(spark, 'rejects')}/alerts"
    rejects.write.parquet(path)
    return spark.read.schema(rejects.schema).parquet(path)


def notification_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored notifications: one per newly ingested alert."""
    return ingest.notification_rows(_outcomes(spark, folder), DEFAULT_CLOCK)


def notification_events(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one event per notification, keyed by customer id, and return the events."""
    return notification_records(spark, folder).select(
        "topic", F.col("key").cast("string").alias("key"), "notification_id", "customer_id", "alert_id", "channel",
        "created_at")


def notification_records(spark: SparkSession, folder: str) -> DataFrame:
    """Publish notifications as records with key and value bytes, and return what reading them back gives.

    Records that cannot be read back go to the run's ``unreadable`` table, with their bytes and the reason.
    """
    run = run_folder(spark, "notifications")
    rows = ingest.notification_rows(_outcomes(spark, folder), DEFAULT_CLOCK, "partition", "offset")
    write_batch(ingest.notification_records(rows, NOTIFICATIONS_TOPIC), f"{run}/records", 0)
    decoded = records.decode_notifications(
        read_keyed(spark, f"{run}/records", records.POSITION, records.ENVELOPE_SCHEMA))
    write_batch(decoded.filter(~F.col("ok")).select(*records.POSITION, "key", "value", "error"), f"{run}/unreadable", 0)
    return decoded.filter("ok").select("alert_id", *records.POSITION, "key", "value", "notification_id",
                                       "customer_id", "channel", "created_at")


def notification_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per alert id, deliveries received and notifications created."""
    return ingest.notification_counts(_outcomes(spark, folder))


def account_alert_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's ten most recent stored alerts, newest first."""
    return ingest.account_alert_history(ingest.first_delivery(_deliveries(spark, folder)),
                                        read_table(spark, folder, "accounts"), k=10, high_only=False)


def smoke_check(spark: SparkSession, folder: str) -> DataFrame:
    """End-to-end smoke figures: topic totals, notifications, alerts notified more than once."""
    totals = _topic_totals(read_table(spark, folder, "txn_log").unionByName(read_table(spark, folder, "alert_log")))
    topic_rows = totals.select(
        F.when(F.col("topic") == TRANSACTIONS_TOPIC, F.lit("txn_topic_messages"))
         .when(F.col("topic") == ALERTS_TOPIC, F.lit("alert_topic_messages")).alias("check"),
        F.col("messages").alias("value")).filter(F.col("check").isNotNull())
    counts = ingest.notification_counts(_outcomes(spark, folder))
    figures = counts.agg(F.sum("notifications").alias("notifications"),
                         F.count(F.when(F.col("notifications") > 1, F.lit(1))).alias("multi_notified"))
    note_rows = figures.select(F.explode(F.array(
        F.struct(F.lit("notifications").alias("check"), F.coalesce(F.col("notifications"), F.lit(0)).cast("bigint").alias("value")),
        F.struct(F.lit("multi_notified").alias("check"), F.col("multi_notified").cast("bigint").alias("value")),
    )).alias("r")).select("r.*")
    expected = F.array(*[F.lit(c) for c in ["txn_topic_messages", "alert_topic_messages", "notifications",
                                            "multi_notified"]])
    checks = F.explode(expected)
    all_checks = spark.range(1).select(checks.alias("check"))
    merged = all_checks.join(topic_rows.unionByName(note_rows), "check", "left")
    value = F.coalesce(F.col("value"), F.lit(0)).cast("bigint")
    return merged.select("check", value.alias("value"),
                         F.when(F.col("check") == "multi_notified", value == 0).otherwise(value > 0).alias("passed"))


LEDGER_SCHEMA = ("consumer_group string, alert_id string, topic string, partition int, offset bigint, "
                 "processed_at timestamp, txn_id string, account_id string, rule_name string, severity string, "
                 "detected_at timestamp, details map<string,string>, notification_id string, customer_id string, "
                 "channel string, status string, created_at timestamp, batch_id bigint")


REJECT_SCHEMA = "alert_id string, account_id string, partition int, offset bigint, batch_id bigint"


MARKER_SCHEMA = "event_id string, marked_in bigint"


def marker_index(spark: SparkSession, path: str, markers: DataFrame, group: str, **sizes: int) -> KeyedStore:
    """The group's idempotency markers as a table that is looked up by alert id, first filled from ``markers``."""
    index = KeyedStore(spark, path, MARKER_SCHEMA, "event_id", "marked_in", **sizes)
    if not index.exists():
        index.fill(markers.filter(F.col("consumer_group") == F.lit(group))
                   .withColumn("marked_in", F.lit(-1).cast("bigint")))
    return index


def ingest_batch(batch: DataFrame, markers: DataFrame | KeyedStore, accounts: DataFrame, out_dir: str, batch_id: int,
                 group: str = ingest.DEFAULT_GROUP, clock: dt.datetime | None = None) -> DataFrame:
    """One notifier batch: ingest alert deliveries once each, with all effects written per batch.

    ``batch`` is alert-log envelope rows.  ``markers`` is a table, to which those in the ledger from other batches are
    added, or a marker index, which looks up the batch's alerts only and is kept up to date.  The batch's own markers
    are left out, so a rerun does not see its own rows as duplicates.  Effects:

    - ``ledger``: one row per ingested alert holding its marker, stored alert
      and notification, written in one partition write (all or nothing);
    - ``events``: notification records keyed by customer id;
    - ``rejects``: alerts of unknown accounts, without markers, one row for each alert id over all batches;
    - ``dead_letters``: undecodable records (null values are skipped);
    - ``outcomes``: the label of every delivery.

    Each is the batch's partition of its table; a failed write fails the
    batch.  Returns the batch's outcomes.
    """
    spark = batch.sparkSession
    clock = clock or DEFAULT_CLOCK
    decoded = records.distinct_records(records.decode_alerts(batch)).persist()
    try:
        ledger_path = f"{out_dir}/ledger"
        if isinstance(markers, KeyedStore):
            ids = decoded.filter("ok").select(F.col("alert_id").alias("event_id"))
            all_markers = markers.lookup(ids, before=batch_id).withColumn("consumer_group", F.lit(group))
        else:
            earlier = read_sink(spark, ledger_path, LEDGER_SCHEMA).filter(F.col("batch_id") != F.lit(batch_id))
            all_markers = markers.select("consumer_group", "event_id").unionByName(
                earlier.select("consumer_group", F.col("alert_id").alias("event_id")))
        outcomes = ingest.ingest_outcomes(ingest.deliveries(decoded), all_markers, accounts, group).persist()
        notes = ingest.notification_rows(outcomes, clock, "partition", "offset")
        ingested = outcomes.filter(F.col("outcome") == F.lit(ingest.INGESTED))
        ledger = ingested.join(notes.select("alert_id", "notification_id", "channel", "status", "created_at"),
                               "alert_id").select(
            F.lit(group).alias("consumer_group"), "alert_id", "topic", "partition", "offset",
            F.lit(clock).cast("timestamp").alias("processed_at"), "txn_id", "account_id", "rule_name", "severity",
            "detected_at", "details", "notification_id", "customer_id", "channel", "status", "created_at")
        write_batch(ledger, ledger_path, batch_id)
        if isinstance(markers, KeyedStore):
            markers.merge(read_sink(spark, ledger_path, LEDGER_SCHEMA).filter(F.col("batch_id") == F.lit(batch_id))
                          .select(F.col("alert_id").alias("event_id"), F.col("batch_id").alias("marked_in")), batch_id)
        write_batch(ingest.notification_records(notes, NOTIFICATIONS_TOPIC), f"{out_dir}/events", batch_id)
        first = F.min(F.struct("partition", "offset", "account_id")).alias("f")
        known = (read_sink(spark, f"{out_dir}/rejects", REJECT_SCHEMA).filter(F.col("batch_id") != F.lit(batch_id)))
        write_batch(outcomes.filter(F.col("outcome") == F.lit(ingest.REJECTED)).groupBy("alert_id").agg(first)
                    .join(known.select("alert_id"), "alert_id", "left_anti")
                    .select("alert_id", "f.account_id", "f.partition", "f.offset"), f"{out_dir}/rejects", batch_id)
        letters = dl.dead_letters(dl.undecodable(decoded), group, clock)
        write_batch(dl.letter_records(letters, ALERTS_DLQ), f"{out_dir}/dead_letters", batch_id)
        write_batch(outcomes.select(*OUTCOME_COLUMNS), f"{out_dir}/outcomes", batch_id)
        outcomes.unpersist()
    finally:
        decoded.unpersist()
    return read_sink(spark, f"{out_dir}/outcomes", OUTCOME_SCHEMA).filter(F.col("batch_id") == F.lit(batch_id))


def markers_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Markers written by the notifier (projection of the ledger)."""
    return read_sink(spark, f"{out_dir}/ledger", LEDGER_SCHEMA).select(
        "consumer_group", F.col("alert_id").alias("event_id"), "topic", F.col("partition").alias("partition_no"),
        F.col("offset").alias("offset_no"), "processed_at")


def stored_notifications(spark: SparkSession, out_dir: str) -> DataFrame:
    """Notifications table (projection of the ledger)."""
    return read_sink(spark, f"{out_dir}/ledger", LEDGER_SCHEMA).select(
        "notification_id", "alert_id", "customer_id", "channel", "status", "created_at")


def notifier_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Run the notifier job over the whole alerts log and return every delivery's outcome."""
    ensure_utc(spark)
    out_dir = run_folder(spark, "notifier")
    ingest_batch(read_table(spark, folder, "alert_log"), read_table(spark, folder, "processed_events"),
                 read_table(spark, folder, "accounts"), out_dir, batch_id=0)
    return read_sink(spark, f"{out_dir}/outcomes", OUTCOME_SCHEMA).select(*OUTCOME_COLUMNS)


def recover_alerts(log: DataFrame, markers: DataFrame, committed: DataFrame, attempts: DataFrame, accounts: DataFrame,
                   out_dir: str, batch_id: int, group: str = ingest.DEFAULT_GROUP) -> DataFrame:
    """Ingest the alerts that the group has read past but never stored, and return them with their outcomes.

    Effects are those of ``ingest_batch``; committed offsets stay as they are.  Alerts that an earlier run ingested into
    ``out_dir`` are no longer lost, those that it rejected still are.
    """
    spark = log.sparkSession
    ledger = read_sink(spark, f"{out_dir}/ledger", LEDGER_SCHEMA).where(F.col("batch_id") != F.lit(batch_id))
    markers = markers.select("consumer_group", "event_id").unionByName(
        ledger.select("consumer_group", F.col("alert_id").alias("event_id")))
    lost = recovery.lost_alerts(ingest.deliveries(records.decode_alerts(log)), markers, committed, attempts, group)
    write_batch(lost, f"{out_dir}/lost", batch_id)
    lost = spark.read.schema(lost.schema).parquet(f"{out_dir}/lost/batch_id={batch_id}")
    outcomes = ingest_batch(log.join(lost.select(*records.POSITION), records.POSITION, "left_semi"), markers, accounts,
                            out_dir, batch_id, group)
    return lost.join(outcomes.select("alert_id", "outcome", "customer_id"), "alert_id").select(
        "alert_id", "partition", "offset", "account_id", "error_class", "outcome", "customer_id")


def lost_alert_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Find the alerts that the notifier skipped, and ingest them against the current accounts."""
    ensure_utc(spark)
    accounts = changelog.apply_changes(read_table(spark, folder, "accounts"), read_table(spark, folder, "account_changes"))
    tables = [read_table(spark, folder, t) for t in ("processed_events", "committed_offsets", "failed_attempts")]
    return recover_alerts(read_spread(spark, folder, "alert_log"), *tables, accounts, run_folder(spark, "recovery"), 0)
