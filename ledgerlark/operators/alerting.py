"""Alert rules over instant vectors: pending and firing states, grouping, certificates.

A rule compares each series' value with a threshold at every instant.  A
series is active while the comparison holds; a false comparison or a missing
value ends its run.  The run's first instant is ``active_since`` and the
series fires once it has been active for the rule's hold time.  Runs are found
as gaps and islands: within a series, consecutive instants keep
``instant index - row number`` constant.
"""

from __future__ import annotations

import datetime as dt
import operator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlark.operators.metrics import STEP_S

COMPARISONS = {"<": operator.lt, "<=": operator.le, ">": operator.gt, ">=": operator.ge,
               "==": operator.eq, "!=": operator.ne}
STATE_COLUMNS = ["alertname", "series", "ts", "state", "active_since", "value", "severity"]
EXPIRING_SOON_S = 1_209_600  # 14 days
CRITICAL_REPEAT_S = 3600
DEFAULT_REPEAT_S = 14400


@dataclass(frozen=True)
class Rule:
    """An alert rule: name, comparison against a threshold, hold time in seconds, severity."""

    alertname: str
    op: str
    threshold: float
    hold_s: int
    severity: str


def alert_states(vector: DataFrame, rule: Rule, step_s: int = STEP_S) -> DataFrame:
    """Pending and firing rows for every active (series, instant) of an instant vector.

    ``vector`` has ``series``, ``ts`` and ``value``.
    """
    compare = COMPARISONS[rule.op]
    active = vector.filter(compare(F.col("value"), F.lit(float(rule.threshold))))
    index = F.floor(F.unix_seconds("ts") / F.lit(step_s)).cast("long")
    order = Window.partitionBy("series").orderBy("ts")
    runs = (active.withColumn("run", index - F.row_number().over(order))
            .withColumn("active_since", F.min("ts").over(Window.partitionBy("series", "run"))))
    held = F.unix_micros("ts") - F.unix_micros("active_since") >= F.lit(rule.hold_s * 1_000_000)
    return runs.select(
        F.lit(rule.alertname).alias("alertname"), "series", "ts",
        F.when(held, F.lit("firing")).otherwise(F.lit("pending")).alias("state"),
        "active_since", F.col("value").cast("double").alias("value"), F.lit(rule.severity).alias("severity"))


def cert_expiry(certs: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Whole seconds until each readable certificate expires, with warning and critical flags."""
    seconds = F.unix_seconds("not_after") - F.unix_seconds(F.lit(as_of).cast("timestamp"))
    return (certs.filter(F.col("not_after").isNotNull()).dropDuplicates()
            .select("instance", "subject", "not_after", seconds.alias("seconds_left"))
            .withColumn("expiring_soon", F.col("seconds_left") < F.lit(EXPIRING_SOON_S))
            .withColumn("expired", F.col("seconds_left") < F.lit(0)))


def cert_alert_states(expiry: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Certificate alerts fire at ``as_of`` with no hold: soon (warning) and expired (critical)."""
    at = F.lit(as_of).cast("timestamp")
    series = F.concat(F.lit('{instance="'), F.col("instance"), F.lit('",subject="'), F.col("subject"), F.lit('"}'))

    def rows(flag: str, name: str, severity: str) -> DataFrame:
        return expiry.filter(F.col(flag)).select(
            F.lit(name).alias("alertname"), series.alias("series"), at.alias("ts"), F.lit("firing").alias("state"),
            at.alias("active_since"), F.col("seconds_left").cast("double").alias("value"),
            F.lit(severity).alias("severity"))

    return rows("expiring_soon", "CertExpiringSoon", "warning").unionByName(
        rows("expired", "CertExpired", "critical"))


def firing_alert_counts(states: DataFrame) -> DataFrame:
    """Firing series per alert name and instant."""
    return (states.filter(F.col("state") == F.lit("firing"))
            .groupBy("ts", "alertname").agg(F.countDistinct("series").alias("firing")))


def alert_groups(states: DataFrame) -> DataFrame:
    """Firing alerts grouped by name and severity, with the group's repeat interval."""
    return (states.filter(F.col("state") == F.lit("firing"))
            .groupBy("ts", "alertname", "severity")
            .agg(F.count(F.lit(1)).alias("alerts"), F.min("active_since").alias("since"))
            .withColumn("repeat_interval_s",
                        F.when(F.col("severity") == F.lit("critical"), F.lit(CRITICAL_REPEAT_S))
                        .otherwise(F.lit(DEFAULT_REPEAT_S)).cast("int")))


# Reference SQL (DuckDB dialect) for certificate expiry at 2026-03-11T00:00:00Z.
CERT_EXPIRY_SQL = """
SELECT DISTINCT instance, subject, not_after,
       epoch_us(not_after) // 1000000 - epoch_us(TIMESTAMPTZ '2026-03-11 00:00:00+00') // 1000000 AS seconds_left,
       epoch_us(not_after) // 1000000 - epoch_us(TIMESTAMPTZ '2026-03-11 00:00:00+00') // 1000000 < 1209600
         AS expiring_soon,
       epoch_us(not_after) // 1000000 - epoch_us(TIMESTAMPTZ '2026-03-11 00:00:00+00') // 1000000 < 0 AS expired
FROM certificates WHERE not_after IS NOT NULL
"""
