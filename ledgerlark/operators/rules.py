"""Fraud rules over decoded transactions: amount threshold and velocity.

Both rules read the same decoded records and write to one alerts topic, so
one transaction may raise two alerts.  Alert ids are derived from
``(rule_name, txn_id)``; a re-sent transaction therefore keeps its alert id
and the notifier's deduplication catches it.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlark.functions.ids import alert_id
from ledgerlark.functions.text import epoch_millis, floor_to_millis
from ledgerlark.operators.velocity import (
    DEFAULT_CHUNK_SPAN, DEFAULT_LIMIT, DEFAULT_WINDOW_MS, velocity_flags as _velocity_scan,
)
from ledgerlark.sources.records import POSITION, alert_json, topic_records

AMOUNT_RULE = "AMOUNT_THRESHOLD"
VELOCITY_RULE = "VELOCITY_WINDOW"
DEFAULT_THRESHOLD = "10000"

ALERT_COLUMNS = ["partition", "offset", "alert_id", "txn_id", "account_id", "rule_name",
                 "severity", "detected_at", "details"]
# What the rules read of a decoded transaction.
RULE_COLUMNS = [*POSITION, "record_ts", "key", "key_bytes", "ok", "txn_id", "account_id", "amount", "channel"]


def _threshold_text(threshold) -> str:
    """The threshold as the caller wrote it (``10000`` and ``10000.00`` stay distinct)."""
    return str(threshold)


def _threshold_literal(threshold) -> Column:
    return F.lit(Decimal(str(threshold))).cast("decimal(38,10)")


def amount_threshold_hits(decoded: DataFrame, threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """Decoded records with ``amount > threshold``, strictly; one row per position.

    Currency, type and key are not looked at.  A stream keeps repeated positions, as it would have to remember every
    position for ever; readers of its sink count them once.
    """
    hits = decoded.filter(F.col("ok") & (F.col("amount").cast("decimal(38,10)") > _threshold_literal(threshold)))
    return hits if decoded.isStreaming else hits.dropDuplicates(POSITION)


def amount_severity(amount: Column, threshold=DEFAULT_THRESHOLD) -> Column:
    """HIGH above twice the threshold, else MEDIUM; the rule never emits LOW."""
    doubled = F.lit(Decimal(str(threshold)) * 2).cast("decimal(38,10)")
    return F.when(amount.cast("decimal(38,10)") > doubled, F.lit("HIGH")).otherwise(F.lit("MEDIUM"))


def amount_alerts(decoded: DataFrame, threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """One alert per record above the threshold, with amount, threshold and channel details."""
    hits = amount_threshold_hits(decoded, threshold)
    return hits.select(
        "partition", "offset",
        alert_id(F.lit(AMOUNT_RULE), F.col("txn_id")).alias("alert_id"),
        "txn_id", "account_id",
        F.lit(AMOUNT_RULE).alias("rule_name"),
        amount_severity(F.col("amount"), threshold).alias("severity"),
        floor_to_millis(F.col("record_ts")).alias("detected_at"),
        F.create_map(
            F.lit("amount"), F.col("amount").cast("string"),
            F.lit("threshold"), F.lit(_threshold_text(threshold)),
            F.lit("channel"), F.col("channel"),
        ).alias("details"),
        "key_bytes", "amount", "channel",
    )


def keyed_transactions(decoded: DataFrame) -> DataFrame:
    """Decoded records that take part in the velocity rule: those with a key.

    The rule keys on the record key's exact text and the record time, not on
    the payload's account and event time.
    """
    return (decoded
            .filter(F.col("ok") & F.col("key").isNotNull())
            .select("key", "partition", "offset", epoch_millis(F.col("record_ts")).alias("t_ms"),
                    "record_ts", "key_bytes", "txn_id", "account_id", "amount", "channel"))


def velocity_flags(decoded: DataFrame, window_ms: int = DEFAULT_WINDOW_MS, limit: int = DEFAULT_LIMIT,
                   chunk_span: int = DEFAULT_CHUNK_SPAN) -> DataFrame:
    """Velocity decision for every keyed transaction (see ``operators.velocity``)."""
    return _velocity_scan(keyed_transactions(decoded), window_ms, limit, chunk_span)


def velocity_alerts_from_flags(flags: DataFrame, window_ms: int = DEFAULT_WINDOW_MS,
                               limit: int = DEFAULT_LIMIT) -> DataFrame:
    """One MEDIUM alert per firing record, with burst, window, limit, amount and channel details."""
    return flags.filter(F.col("fires")).select(
        "partition", "offset",
        alert_id(F.lit(VELOCITY_RULE), F.col("txn_id")).alias("alert_id"),
        "txn_id", "account_id",
        F.lit(VELOCITY_RULE).alias("rule_name"),
        F.lit("MEDIUM").alias("severity"),
        floor_to_millis(F.col("record_ts")).alias("detected_at"),
        F.create_map(
            F.lit("burst_size"), F.lit(str(limit)),
            F.lit("window_seconds"), F.lit(str(window_ms // 1000)),
            F.lit("limit"), F.lit(str(limit)),
            F.lit("amount"), F.col("amount").cast("string"),
            F.lit("channel"), F.col("channel"),
        ).alias("details"),
        "key_bytes", "amount", "channel",
    )


def velocity_alerts(decoded: DataFrame, window_ms: int = DEFAULT_WINDOW_MS, limit: int = DEFAULT_LIMIT,
                    chunk_span: int = DEFAULT_CHUNK_SPAN) -> DataFrame:
    """Velocity-rule alerts over decoded transactions."""
    flags = _velocity_scan(keyed_transactions(decoded), window_ms, limit, chunk_span, [limit])
    return velocity_alerts_from_flags(flags, window_ms, limit)


def fraud_alerts(decoded: DataFrame, threshold=DEFAULT_THRESHOLD, window_ms: int = DEFAULT_WINDOW_MS,
                 limit: int = DEFAULT_LIMIT, chunk_span: int = DEFAULT_CHUNK_SPAN) -> DataFrame:
    """Bag union of amount and velocity alerts; no deduplication across rules."""
    return amount_alerts(decoded, threshold).unionByName(
        velocity_alerts(decoded, window_ms, limit, chunk_span))


def alert_records(alerts: DataFrame, topic: str) -> DataFrame:
    """Alerts as records of the alerts topic, keyed by the input record's key.

    A transaction record raises at most one alert per rule.  Its alerts keep its partition and take the two offsets
    that belong to its own, so positions are unique and a rerun gives the same ones.
    """
    offset = F.col("offset") * 2 + (F.col("rule_name") == VELOCITY_RULE).cast("int")
    return topic_records(alerts, topic, F.col("partition"), offset, F.col("detected_at"), F.col("key_bytes"),
                         F.encode(alert_json(alerts), "UTF-8"))


def source_offset(alert_offset: Column) -> Column:
    """Offset of the transaction record that raised the alert at this offset of the alerts topic."""
    return F.floor(alert_offset / 2).cast("long")


def route_channel(severity: Column) -> Column:
    """Notification channel: SMS for HIGH, PUSH for MEDIUM, EMAIL for anything else."""
    return (F.when(severity == F.lit("HIGH"), F.lit("SMS"))
            .when(severity == F.lit("MEDIUM"), F.lit("PUSH"))
            .otherwise(F.lit("EMAIL")))


def customers_to_notify(alerts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Which customer to notify, for which rule, on which channel.

    Repeated records of one transaction notify once: per (rule_name, txn_id)
    the alert of the smallest (partition, offset) is kept, by a partial
    aggregate (no per-key sort, so a hot transaction id cannot skew a task).
    Alerts join their account on the payload's account id; alerts without an
    account are left out and the account status is not checked.
    """
    first = (alerts.groupBy("rule_name", "txn_id")
             .agg(F.min(F.struct("partition", "offset", "account_id", "severity")).alias("f"))
             .select("rule_name", "txn_id", "f.account_id", "f.severity"))
    owners = accounts.select("account_id", "customer_id")
    return (first.join(owners, "account_id")
            .select("rule_name", "txn_id", "account_id", "customer_id", "severity",
                    route_channel(F.col("severity")).alias("channel")))
