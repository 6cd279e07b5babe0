"""Alert ingestion: deduplicated, account-checked notifications.

A delivery of an alert is INGESTED once per alert id, at its first delivery
whose account exists and only if no idempotency marker of the consumer group
holds the id.  Later deliveries and marked alerts are DUPLICATE; alerts whose
account is unknown are REJECTED and leave no marker, so a later delivery can
still succeed.  Per-alert-id work uses partial aggregates and joins rather
than windows, so an alert delivered very many times does not skew one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlark.functions.ids import notification_id
from ledgerlark.operators.rules import route_channel
from ledgerlark.operators.topk import top_k_per_group
from ledgerlark.sources.records import topic_records

DEFAULT_GROUP = "notifier"
NOTIFICATION_PARTITIONS = 3
PARTITION_BITS = 16  # room for the alerts topic's partition numbers
INGESTED, DUPLICATE, REJECTED = "INGESTED", "DUPLICATE", "REJECTED"

ALERT_FIELDS = ["alert_id", "txn_id", "account_id", "rule_name", "severity", "detected_at", "details"]


def deliveries(decoded_alerts: DataFrame) -> DataFrame:
    """Decoded alert deliveries, one per position."""
    return decoded_alerts.filter(F.col("ok")).dropDuplicates(["topic", "partition", "offset"])


def first_delivery(delivered: DataFrame) -> DataFrame:
    """Per alert id: the delivery with the smallest (partition, offset) and the delivery count."""
    first = F.min_by(F.struct("topic", "partition", "offset", "record_ts", *ALERT_FIELDS),
                     F.struct("partition", "offset"))
    return (delivered.groupBy("alert_id")
            .agg(first.alias("f"), F.count(F.lit(1)).alias("deliveries"))
            .select("alert_id", "f.topic", "f.partition", "f.offset", "f.record_ts", "f.txn_id", "f.account_id",
                    "f.rule_name", "f.severity", "f.detected_at", "f.details", "deliveries"))


def marked_alert_ids(markers: DataFrame, group: str = DEFAULT_GROUP) -> DataFrame:
    """Alert ids holding an idempotency marker of the group."""
    return (markers.filter(F.col("consumer_group") == F.lit(group))
            .select(F.col("event_id").alias("alert_id")).distinct())


def ingest_outcomes(delivered: DataFrame, markers: DataFrame, accounts: DataFrame,
                    group: str = DEFAULT_GROUP) -> DataFrame:
    """Label every delivery INGESTED, DUPLICATE or REJECTED.

    A marker, or an earlier delivery that was ingested, wins over an unknown account.  Output keeps the delivery's
    position, alert fields, ``outcome`` and ``customer_id`` (INGESTED only).
    """
    owners = accounts.select("account_id", F.col("customer_id").alias("owner"))
    with_owner = delivered.join(owners, "account_id", "left")
    first_known = (with_owner.filter(F.col("owner").isNotNull())
                   .groupBy("alert_id")
                   .agg(F.min(F.struct("partition", "offset")).alias("first_known")))
    marked = marked_alert_ids(markers, group).withColumn("marked", F.lit(True))
    labelled = (with_owner.join(first_known, "alert_id", "left")
                .join(marked, "alert_id", "left"))
    is_first = ((F.col("first_known.partition") == F.col("partition"))
                & (F.col("first_known.offset") == F.col("offset")))
    ingested_before = F.struct("partition", "offset") > F.col("first_known")
    outcome = (F.when(F.col("marked").isNotNull() | F.coalesce(ingested_before, F.lit(False)), F.lit(DUPLICATE))
               .when(F.col("owner").isNull(), F.lit(REJECTED))
               .when(is_first, F.lit(INGESTED))
               .otherwise(F.lit(DUPLICATE)))
    return (labelled.withColumn("outcome", outcome)
            .withColumn("customer_id", F.when(F.col("outcome") == F.lit(INGESTED), F.col("owner")))
            .drop("owner", "first_known", "marked"))


def unknown_account_alerts(outcomes: DataFrame) -> DataFrame:
    """Rejects: alert ids whose deliveries were rejected and never ingested, with first delivery and count."""
    return (outcomes.groupBy("alert_id")
            .agg(F.min(F.struct("partition", "offset", "account_id")).alias("f"),
                 F.count(F.lit(1)).alias("deliveries"),
                 F.max((F.col("outcome") == F.lit(REJECTED)).cast("int")).alias("rejected"),
                 F.max((F.col("outcome") == F.lit(INGESTED)).cast("int")).alias("ingested"))
            .filter((F.col("rejected") == 1) & (F.col("ingested") == 0))
            .select("alert_id", "f.account_id", "f.partition", "f.offset", "deliveries"))


def notification_rows(outcomes: DataFrame, created_at: dt.datetime | None = None, *carried: str) -> DataFrame:
    """One stored notification per ingested alert: customer, routed channel, status SENT, and ``carried`` columns."""
    created = F.lit(created_at).cast("timestamp") if created_at is not None else F.current_timestamp()
    return (outcomes.filter(F.col("outcome") == F.lit(INGESTED))
            .select(notification_id(F.col("alert_id")).alias("notification_id"), "alert_id", "customer_id",
                    route_channel(F.col("severity")).alias("channel"), F.lit("SENT").alias("status"),
                    created.alias("created_at"), *carried))


def notification_records(rows: DataFrame, topic: str) -> DataFrame:
    """Notifications as records of their topic, keyed by customer id.

    ``rows`` also carry the ``partition`` and ``offset`` of the ingested delivery.  Both go into the record's offset,
    so offsets are unique, though with gaps, and the same notification always gets the same position.
    """
    partition = F.pmod(F.xxhash64("customer_id"), F.lit(NOTIFICATION_PARTITIONS))
    offset = F.shiftleft("offset", PARTITION_BITS) + F.col("partition")
    body = F.to_json(F.struct("notification_id", "customer_id", "alert_id", "channel",
                              F.unix_millis("created_at").alias("created_at")))
    return topic_records(rows, topic, partition, offset, F.col("created_at"), F.encode("customer_id", "UTF-8"),
                         F.encode(body, "UTF-8"))


def notification_counts(outcomes: DataFrame) -> DataFrame:
    """Per alert id: deliveries received and notifications created (0 or 1)."""
    return (outcomes.groupBy("alert_id")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count(F.when(F.col("outcome") == F.lit(INGESTED), F.lit(1))).alias("notifications")))


def enrich_alerts(first: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each distinct alert with its owning customer; account status is not checked."""
    owners = accounts.select("account_id", "customer_id", F.col("status").alias("account_status"))
    return first.join(owners, "account_id").select(
        "alert_id", "txn_id", "account_id", "customer_id", "account_status", "rule_name", "severity", "detected_at")


def account_alert_history(first: DataFrame, accounts: DataFrame, k: int = 10, high_only: bool = False) -> DataFrame:
    """A customer's most recent stored alerts, newest first (ties by alert id)."""
    joined = first.join(accounts.select("account_id", "customer_id"), "account_id")
    if high_only:
        joined = joined.filter(F.col("severity") == F.lit("HIGH"))
    ranked = top_k_per_group(joined, ["customer_id"], [F.col("detected_at").desc(), F.col("alert_id").asc()],
                             k, salt_cols=["alert_id"])
    return ranked.select("customer_id", F.col("rank").cast("int"), "alert_id", "account_id", "rule_name",
                         "severity", "detected_at")
