"""Incidents: stretches of firing alerts, and what else went wrong meanwhile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlark.operators.metrics import STEP_S


def incidents(states: DataFrame, step_s: int = STEP_S) -> DataFrame:
    """Longest runs of evaluation instants at which at least one series of an alert fires."""
    firing = states.filter(F.col("state") == "firing")
    nth = F.row_number().over(Window.partitionBy("alertname").orderBy("ts"))
    runs = (firing.select("alertname", "ts").distinct()
            .withColumn("run", F.floor(F.unix_seconds("ts") / step_s) - nth))
    return (firing.join(runs, ["alertname", "ts"]).groupBy("alertname", "run")
            .agg(F.min("ts").alias("firing_from"), F.max("ts").alias("firing_until"),
                 F.min("active_since").alias("active_since"), F.max("severity").alias("severity"),
                 F.countDistinct("series").alias("series"))
            .drop("run"))


def count_during(found: DataFrame, happenings: DataFrame, name: str, step_s: int = STEP_S) -> DataFrame:
    """Add how many ``happenings`` (rows with ``ts``) fall from ``active_since`` to ``firing_until``, both included.

    Both ends are evaluation instants, so happenings are first counted per step: those at its closing instant, and all
    since the one before.  An incident then adds up its steps, and only the closing instant of its first.
    """
    step_us = step_s * 1_000_000
    micros = F.unix_micros("ts")
    per_step = (happenings.groupBy(F.ceil(micros / step_us).alias("step"))
                .agg(F.count(F.lit(1)).alias("all"), F.count_if(micros % step_us == 0).alias("closing")))
    first, last = [F.floor(F.unix_seconds(c) / step_s) for c in ("active_since", "firing_until")]
    counts = (found.select("alertname", "firing_from", first.alias("first"), F.explode(F.sequence(first, last))
                           .alias("step"))
              .join(per_step, "step").groupBy("alertname", "firing_from")
              .agg(F.sum(F.when(F.col("step") == F.col("first"), F.col("closing")).otherwise(F.col("all"))).alias(name)))
    return found.join(counts, ["alertname", "firing_from"], "left").withColumn(name, F.coalesce(name, F.lit(0)))
