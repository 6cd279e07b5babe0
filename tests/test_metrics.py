"""Time-series operators on a few samples whose results are worked out by hand."""

import datetime as dt

import pytest

from ledgerlark.operators import alerting, metrics
from ledgerlark.plans import monitoring

EIGHT = dt.datetime(2026, 6, 2, 8)
SAMPLES = "metric string, labels map<string,string>, ts timestamp, value double"


def at(seconds):
    return EIGHT + dt.timedelta(seconds=seconds)


def table(spark, rows):
    return spark.createDataFrame([(m, labels, at(s), float(v)) for m, labels, s, v in rows], SAMPLES)


def test_a_sample_is_seen_until_the_next_one_or_for_five_minutes(spark):
    samples = table(spark, [("depth", {"tank": "a"}, 5, 1), ("depth", {"tank": "a"}, 20, 2), ("depth", {"tank": "a"}, 20, 3),
                            ("clock", {}, 600, 0)])
    found = metrics.instant_values(metrics.select_series(samples, "depth"), metrics.evaluation_grid(samples))
    rows = sorted((r["ts"], r["value"]) for r in found.collect())
    assert rows == [(at(15), 1.0)] + [(at(s), 3.0) for s in range(30, 320, 15)]


def test_rate_of_a_counter_that_was_reset(spark):
    samples = table(spark, [("drips", {}, 0, 10), ("drips", {}, 15, 20), ("drips", {}, 30, 5), ("drips", {}, 45, 15),
                            ("clock", {}, 60, 0)])
    rates = metrics.counter_rate(metrics.select_series(samples, "drips"), metrics.evaluation_grid(samples), 60)
    found = {r["ts"]: r["rate"] for r in rates.collect()}
    assert found[at(45)] == pytest.approx(25 * (45 + 15) / 45 / 60)
    assert found[at(60)] == pytest.approx(15 * (15 + 30 + 15) / 30 / 60)  # the sample a full minute old is out
    assert at(0) not in found


@pytest.mark.parametrize("quantile, value", [(0.5, 0.1), (0.7, 0.3), (0.99, 1.0)])
def test_quantile_of_cumulative_buckets(spark, quantile, value):
    buckets = spark.createDataFrame([(EIGHT, "web", le, c) for le, c in [
        ("+Inf", 100.0), ("0.5", 90.0), ("0.1", 50.0), ("1", 98.0)]], "ts timestamp, job string, le string, value double")
    assert metrics.histogram_quantile(buckets, quantile, ["job"]).first()["value"] == pytest.approx(value)


def test_label_matchers_are_anchored_and_absent_labels_are_empty(spark):
    samples = table(spark, [("m", {"job": "api"}, 0, 1), ("m", {"job": "api-2"}, 0, 2), ("m", {}, 0, 3)])

    def values(*matcher):
        return sorted(r["value"] for r in metrics.select_series(samples, "m", [matcher]).collect())

    assert values("job", "=~", "api|web") == [1.0]
    assert values("job", "!~", "api") == [2.0, 3.0]
    assert values("job", "=", "") == [3.0]


def test_an_alert_fires_after_its_hold_time_and_starts_anew_after_a_gap(spark):
    vector = spark.createDataFrame([("s", at(t), v) for t, v in [(0, 5.0), (15, 5.0), (30, 5.0), (45, 0.0), (60, 5.0)]],
                                   "series string, ts timestamp, value double")
    states = alerting.alert_states(vector, alerting.Rule("Full", ">", 1, 30, "warning")).orderBy("ts").collect()
    assert [(r["ts"], r["state"], r["active_since"]) for r in states] == [
        (at(0), "pending", at(0)), (at(15), "pending", at(0)), (at(30), "firing", at(0)), (at(60), "pending", at(60))]
    counts = alerting.firing_alert_counts(spark.createDataFrame(states)).collect()
    assert [(r["ts"], r["alertname"], r["firing"]) for r in counts] == [(at(30), "Full", 1)]


def test_disk_usage_and_dead_letter_backlog(spark, tmp_path):
    def disk(kind, size):
        return [(f"node_filesystem_{what}_bytes", {"mountpoint": "/", "fstype": kind}, 0, v)
                for what, v in (("avail", 25), ("size", size))]

    def offsets(topic, partition, current, oldest):
        labels = {"cluster": "c", "topic": topic, "partition": partition}
        return [("kafka_topic_partition_current_offset", labels, 0, current),
                ("kafka_topic_partition_oldest_offset", labels, 0, oldest)]

    table(spark, disk("ext4", 100) + disk("tmpfs", 50) + disk("xfs", 0) + offsets("mail.dlq", "0", 10, 4)
          + offsets("mail.dlq", "1", 7, 7) + offsets("mail", "0", 9, 0)).write.parquet(f"{tmp_path}/metric_samples.parquet")
    assert [r["usage"] for r in monitoring.disk_usage(spark, str(tmp_path)).collect()] == [0.75]
    assert [(r["topic"], r["backlog"]) for r in monitoring.dlq_backlog(spark, str(tmp_path)).collect()] == [
        ("mail.dlq", 6.0)]
