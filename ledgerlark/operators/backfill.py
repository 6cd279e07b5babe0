"""Alerts that the transactions log calls for but the alerts topic lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlark.operators import rules
from ledgerlark.operators.topology import end_offsets

PARTITION_BITS = 16  # room for the transactions topic's partition numbers


def missing_alerts(called_for: DataFrame, present: DataFrame) -> DataFrame:
    """One alert per rule and transaction that no alert in ``present`` names, from the earliest record calling for it."""
    rest = [c for c in called_for.columns if c not in ("rule_name", "txn_id")]
    first = called_for.groupBy("rule_name", "txn_id").agg(
        F.min_by(F.struct(*rest), F.struct("partition", "offset")).alias("a")).select("rule_name", "txn_id", "a.*")
    return first.join(present.select("rule_name", "txn_id"), ["rule_name", "txn_id"], "left_anti")


def appended_records(missing: DataFrame, log: DataFrame, topic: str) -> DataFrame:
    """Missing alerts as records behind the ends of the topic's partitions, keyed by the transaction record's key.

    Offsets follow from the records that call for the alerts, so they are unique, with gaps, and need no counting.
    """
    ends = {r["partition"]: r["end_offset"] for r in end_offsets(log.where(F.col("topic") == topic)).collect()}
    n_partitions = max(ends, default=0) + 1
    end = F.get(F.array(*[F.lit(ends.get(p, 0)).cast("bigint") for p in range(n_partitions)]), F.col("partition"))
    return (rules.alert_records(missing, topic)
            .withColumn("offset", F.shiftleft("offset", PARTITION_BITS) + F.col("partition"))
            .withColumn("partition", F.col("partition") % n_partitions).withColumn("offset", F.col("offset") + end))
