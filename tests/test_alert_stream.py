"""Alerts followed over a stream against the batch rules' states."""

import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerlark.operators import metrics
from ledgerlark.plans.monitoring import Samples, metric_rule_states
from ledgerlark.streaming import alerts, runs
from ledgerlark.streaming.source import run_to_end

START = dt.datetime(2026, 5, 4, 8)


def expected(samples):
    """Lifecycles by looking at all states of the whole table."""
    grid = metrics.evaluation_grid(samples)
    last = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=grid.last_us)
    rows = metric_rule_states(Samples(samples, grid)).groupBy("alertname", "series", "active_since", "severity").agg(
        F.min(F.when(F.col("state") == "firing", F.col("ts"))).alias("fired_at"), F.max("ts").alias("until")).collect()
    return {(r["alertname"], r["series"], r["active_since"], r["fired_at"],
             None if r["until"] == last else r["until"] + dt.timedelta(seconds=15), r["severity"]) for r in rows}


def found(df):
    return {tuple(r) for r in df.select("alertname", "series", "active_since", "fired_at", "ended_at", "severity").collect()}


def test_alerts_equal_the_batch_rules_however_the_samples_are_cut(spark, tmp_path):
    dice, rows = random.Random(3), []
    for second in range(0, 2400, 15):
        for name, labels, low, high in (("kafka_brokers", {"instance": "a"}, 2, 3), ("up", {"job": "kafka-exporter"}, 0, 1),
                                        ("kafka_topic_partition_in_sync_replica", {"topic": "t"}, 1, 2)):
            silent = name == "up" and 600 < second < 1500  # no samples at all: the alert ends after the lookback
            if not silent and dice.random() < 0.9:
                value = low if (second // 300 + len(name)) % 3 else high
                rows.append((name, labels, START + dt.timedelta(seconds=second), float(value)))
    samples = spark.createDataFrame(rows, alerts.SAMPLE_SCHEMA)
    source, out = f"{tmp_path}/source", f"{tmp_path}/out"
    cuts = [0, 1, 2, 100, 101, 230, len(rows)]  # between samples of one instant, too
    for first, last in zip(cuts, cuts[1:]):
        spark.createDataFrame(rows[first:last], alerts.SAMPLE_SCHEMA).write.mode("append").parquet(source)
        run_to_end(alerts.start_alerting(spark, source, out, f"{tmp_path}/checkpoint"))
    lifecycles = found(alerts.lifecycles(spark, out))
    assert lifecycles == expected(samples)
    assert any(r[3] and r[4] for r in lifecycles) and any(r[4] is None for r in lifecycles)


def test_whole_table(spark, sf001):
    samples = spark.read.parquet(f"{sf001}/metric_samples.parquet")
    assert found(runs.alert_lifecycle_stream(spark, sf001)) == expected(samples)
