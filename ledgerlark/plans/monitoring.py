"""Monitoring queries: dashboard panels, alert rules and their states."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.functions.series import labels_text
from ledgerlark.operators import alerting, incidents, metric_periods, metrics
from ledgerlark.operators.alerting import Rule
from ledgerlark.plans.logs import service_errors
from ledgerlark.session import ensure_utc, run_folder
from ledgerlark.sources.records import distinct_records
from ledgerlark.sources.sinks import read_sink, write_batch
from ledgerlark.sources.tables import read_table

DEFAULT_AS_OF = dt.datetime(2026, 3, 11, tzinfo=dt.timezone.utc)
PAYMENT_JOBS = "txn-producer|fraud-detector|notifier"
PSEUDO_FILESYSTEMS = "tmpfs|overlay|shm|squashfs"


@dataclass(frozen=True)
class Samples:
    """Samples with the grid of instants to evaluate them at."""

    df: DataFrame
    grid: metrics.Grid | None

    def instant(self, metric, matchers=None) -> DataFrame:
        return metrics.instant_values(metrics.select_series(self.df, metric, matchers), self.grid)

    def rate(self, metric, range_s: int, matchers=None) -> DataFrame:
        return metrics.counter_rate(metrics.select_series(self.df, metric, matchers), self.grid, range_s)


def _samples(spark: SparkSession, folder: str) -> Samples:
    ensure_utc(spark)
    df = read_table(spark, folder, "metric_samples")
    return Samples(df, metrics.evaluation_grid(df))


def instant_values(spark: SparkSession, folder: str) -> DataFrame:
    """Latest sample of every series at each 15-second instant, within five minutes."""
    return _samples(spark, folder).instant(None).select("ts", "series", "metric", "labels", "value")


def select_series(spark: SparkSession, folder: str, metric: str = "kafka_consumer_fetch_manager_records_lag_max",
                  matchers=(("job", "=~", "notifier|fraud-detector"),)) -> DataFrame:
    """Samples of a metric matching label matchers."""
    s = _samples(spark, folder)
    return metrics.select_series(s.df, metric, list(matchers)).select("metric", "series", "ts", "value")


def counter_rate(spark: SparkSession, folder: str, metric: str = "http_server_requests_seconds_count",
                 range_s: int = 60) -> DataFrame:
    """Per-second counter rate over a trailing range at each instant."""
    return _samples(spark, folder).rate(metric, range_s).select("ts", "series", "rate")


def aggregate_series(spark: SparkSession, folder: str,
                     metric: str = "kafka_topic_partition_under_replicated_partition", matchers=None,
                     fn: str = "sum", by=(), scale: float = 1.0) -> DataFrame:
    """Sum or maximum across series at each instant, grouped by labels, times a constant."""
    s = _samples(spark, folder)
    return metrics.aggregate_series(s.instant(metric, matchers), fn, list(by), scale).select("ts", "group", "value")


def _lag_by_group(s: Samples) -> DataFrame:
    return metrics.aggregate_series(s.instant("kafka_consumergroup_lag"), "sum", ["consumergroup"])


def consumer_lag_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Consumer lag summed by consumer group at each instant."""
    return _lag_by_group(_samples(spark, folder)).select("ts", "consumergroup", F.col("value").alias("lag"))


def max_lag_by_group_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Largest partition lag per consumer group and topic at each instant."""
    s = _samples(spark, folder)
    return (metrics.aggregate_series(s.instant("kafka_consumergroup_lag"), "max", ["consumergroup", "topic"])
            .select("ts", "consumergroup", "topic", F.col("value").alias("max_lag")))


def produce_rate_by_topic(spark: SparkSession, folder: str, scale: float = 1.0) -> DataFrame:
    """Messages produced per second by topic, from current-offset counters."""
    rates = _samples(spark, folder).rate("kafka_topic_partition_current_offset", 60)
    return (metrics.aggregate_series(rates, "sum", ["topic"], scale, value_col="rate")
            .select("ts", "topic", F.col("value").alias("rate")))


def producer_send_rates(spark: SparkSession, folder: str, scale: float = 1.0) -> DataFrame:
    """Producer sent, failed and HTTP request rates per series, per second."""
    s = _samples(spark, folder)
    sent = s.rate(["bank_transactions_sent_total", "bank_transactions_failed_total"], 60)
    http = s.rate("http_server_requests_seconds_count", 60, [("job", "=~", PAYMENT_JOBS)])
    return sent.unionByName(http).select("ts", "metric", "series", (F.col("rate") * F.lit(scale)).alias("rate"))


def http_latency_p99(spark: SparkSession, folder: str) -> DataFrame:
    """p99 HTTP latency per job from five-minute rates of cumulative buckets."""
    rates = _samples(spark, folder).rate("http_server_requests_seconds_bucket", 300, [("job", "=~", PAYMENT_JOBS)])
    by_le = metrics.aggregate_series(rates, "sum", ["job", "le"], value_col="rate")
    return metrics.histogram_quantile(by_le, 0.99, ["job"]).select("ts", "job", F.col("value").alias("p99_seconds"))


def jvm_heap_by_job(spark: SparkSession, folder: str) -> DataFrame:
    """JVM heap bytes in use, summed per job at each instant."""
    s = _samples(spark, folder)
    return (metrics.aggregate_series(s.instant("jvm_memory_used_bytes", [("area", "=", "heap")]), "sum", ["job"])
            .select("ts", "job", F.col("value").alias("heap_bytes")))


def cpu_usage_percent(spark: SparkSession, folder: str) -> DataFrame:
    """Process CPU usage of the payment services as a percentage, per series."""
    s = _samples(spark, folder)
    return s.instant("process_cpu_usage", [("job", "=~", PAYMENT_JOBS)]).select(
        "ts", "series", F.try_element_at("labels", F.lit("job")).alias("job"),
        (F.col("value") * F.lit(100.0)).alias("percent"))


def _disk_usage(s: Samples) -> DataFrame:
    root = [("mountpoint", "=", "/"), ("fstype", "!~", PSEUDO_FILESYSTEMS)]
    avail = s.instant("node_filesystem_avail_bytes", root).select("ts", labels_text(F.col("labels")).alias("series"),
                                                                  F.col("value").alias("avail"))
    size = s.instant("node_filesystem_size_bytes", root).select("ts", labels_text(F.col("labels")).alias("series"),
                                                                F.col("value").alias("size"))
    return (avail.join(size, ["ts", "series"]).filter(F.col("size") != 0)
            .select("ts", "series", (F.lit(1.0) - F.col("avail") / F.col("size")).alias("usage")))


def disk_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Root filesystem usage fraction at each instant, pseudo filesystems left out."""
    return _disk_usage(_samples(spark, folder))


def _dlq_backlog(s: Samples) -> DataFrame:
    dlq = [("topic", "=~", r".+\.dlq")]
    pairs = metrics.pair_series(s.instant("kafka_topic_partition_current_offset", dlq),
                                s.instant("kafka_topic_partition_oldest_offset", dlq),
                                ["cluster", "topic", "partition"], lambda cur, old: cur - old)
    return pairs.groupBy("ts", "topic").agg(F.sum("value").alias("backlog"))


def dlq_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Dead-letter backlog per DLQ topic: current minus oldest offset, summed over partitions."""
    return _dlq_backlog(_samples(spark, folder))


GAUGE_PANELS = [
    ("brokers", "kafka_brokers", []),
    ("group_members", "kafka_consumergroup_members", []),
    ("notifier_lag", "kafka_consumer_fetch_manager_records_lag_max", [("job", "=", "notifier")]),
    ("detector_lag", "kafka_consumer_fetch_manager_records_lag_max", [("job", "=", "fraud-detector")]),
    ("heap", "jvm_memory_used_bytes", [("area", "=", "heap")]),
]


def dashboard_gauges(spark: SparkSession, folder: str) -> DataFrame:
    """Values of the plain gauge panels at the last evaluation instant."""
    s = _samples(spark, folder)
    if s.grid is None:
        return spark.createDataFrame([], "panel string, series string, ts timestamp, value double")
    last = F.timestamp_micros(F.lit(s.grid.last_us))
    out = None
    for panel, metric, matchers in GAUGE_PANELS:
        # Only samples that can be visible at the last instant are read.
        recent = metrics.select_series(s.df, metric, matchers).filter(
            F.col("ts") > last - F.make_dt_interval(secs=F.lit(metrics.LOOKBACK_S)))
        rows = (metrics.instant_values(recent, s.grid).filter(F.col("ts") == last)
                .select(F.lit(panel).alias("panel"), "series", "ts", "value"))
        out = rows if out is None else out.unionByName(rows)
    return out


def cert_expiry(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Seconds until each certificate expires, with warning and critical flags."""
    ensure_utc(spark)
    return alerting.cert_expiry(read_table(spark, folder, "certificates"), as_of)


BROKER_COUNT_RULE = Rule("KafkaBrokerCountBelowExpected", "<", 3, 60, "critical")


def alert_states(spark: SparkSession, folder: str, rule: Rule = BROKER_COUNT_RULE,
                 metric: str = "kafka_brokers", matchers=None) -> DataFrame:
    """Pending and firing states of one rule over a metric's series."""
    vector = _samples(spark, folder).instant(metric, matchers).select("series", "ts", "value")
    return alerting.alert_states(vector, rule)


def _grouped(df: DataFrame) -> DataFrame:
    return df.select(F.col("group").alias("series"), "ts", "value")


def rule_vectors(s: Samples) -> list[tuple[Rule, DataFrame]]:
    """The monitoring alert rules with the instant vector each one compares."""
    def raw(metric, matchers=None):
        return s.instant(metric, matchers).select("series", "ts", "value")

    lag = _lag_by_group(s)
    return [
        (Rule("KafkaExporterTargetDown", "==", 0, 60, "critical"), raw("up", [("job", "=", "kafka-exporter")])),
        (BROKER_COUNT_RULE, raw("kafka_brokers")),
        (Rule("KafkaPartitionIsrBelowMinIsr", "<", 2, 120, "warning"), raw("kafka_topic_partition_in_sync_replica")),
        (Rule("KafkaOfflinePartitions", ">", 0, 60, "critical"),
         _grouped(metrics.aggregate_series(s.instant("kafka_server_kafkacontroller_offlinepartitionscount"), "sum"))),
        (Rule("NoActiveController", "!=", 1, 60, "critical"),
         _grouped(metrics.aggregate_series(s.instant("kafka_server_kafkacontroller_activecontrollercount"), "max"))),
        (Rule("ConsumerLagHigh", ">", 1000, 300, "warning"), _grouped(lag)),
        (Rule("NotifierRecordsLag", ">", 500, 300, "warning"),
         raw("kafka_consumer_fetch_manager_records_lag", [("job", "=", "notifier")])),
        (Rule("NodeDiskAlmostFull", ">", 0.70, 300, "critical"),
         _disk_usage(s).select("series", "ts", F.col("usage").alias("value"))),
        (Rule("DlqBacklog", ">", 0, 1800, "warning"),
         _dlq_backlog(s).select(F.concat(F.lit('{topic="'), F.col("topic"), F.lit('"}')).alias("series"), "ts",
                                F.col("backlog").alias("value"))),
        (Rule("KafkaClusterUnderReplicatedPartitions", ">", 0, 120, "warning"),
         _grouped(metrics.aggregate_series(s.instant("kafka_topic_partition_under_replicated_partition"), "sum"))),
    ]


def metric_rule_states(s: Samples) -> DataFrame:
    """States of the metric rules over the samples' grid."""
    return reduce(DataFrame.unionByName, [alerting.alert_states(vector, rule) for rule, vector in rule_vectors(s)])


def evaluate_rules(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """States of all alert rules: the metric rules over time and the certificate rules at ``as_of``."""
    out = metric_rule_states(_samples(spark, folder))
    certs = alerting.cert_alert_states(alerting.cert_expiry(read_table(spark, folder, "certificates"), as_of), as_of)
    return out.unionByName(certs).select(*alerting.STATE_COLUMNS)


def metric_rule_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate every alert rule and write the state history (partitioned by alert name)."""
    path = f"{run_folder(spark, 'alert-states')}/states"
    states = evaluate_rules(spark, folder)
    states.write.mode("overwrite").partitionBy("alertname").parquet(path)
    return spark.read.schema(states.schema).parquet(path).select(*alerting.STATE_COLUMNS)


def incident_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of firing alerts with the service errors and dead letters that fell into them, written as a table."""
    found = incidents.incidents(metric_rule_evaluation(spark, folder))
    errors = service_errors(spark, folder).filter(F.col("level") == "ERROR")
    letters = distinct_records(read_table(spark, folder, "dead_letters")).withColumnRenamed("timestamp", "ts")
    counted = incidents.count_during(incidents.count_during(found, errors, "errors"), letters, "dead_letters")
    grid = metrics.evaluation_grid(read_table(spark, folder, "metric_samples"))
    ongoing = F.lit(True) if grid is None else F.unix_micros("firing_until") >= grid.last_us
    report = counted.select("alertname", "firing_from", "firing_until", "active_since", "severity", "series", "errors",
                            "dead_letters", ongoing.alias("ongoing"))
    path = f"{run_folder(spark, 'incidents')}/report"
    report.write.parquet(path)
    return spark.read.schema(report.schema).parquet(path)


def firing_alert_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of firing series per alert name at each instant."""
    return alerting.firing_alert_counts(evaluate_rules(spark, folder))


def alert_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Firing alerts grouped by name and severity with the repeat interval."""
    return alerting.alert_groups(evaluate_rules(spark, folder))


def extend_metric_history(samples: DataFrame, path: str, run: int) -> DataFrame:
    """Add the samples that came since the last run to the history at ``path``, and return the whole history."""
    write_batch(metric_periods.summarise_samples(samples), path, run)
    return metric_periods.metric_periods(read_sink(samples.sparkSession, path, metric_periods.SUMMARY_SCHEMA))


def metric_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every series by five minutes, from summaries that are stored in two runs over successive samples."""
    ensure_utc(spark)
    samples, path = read_table(spark, folder, "metric_samples"), f"{run_folder(spark, 'metric-history')}/periods"
    first, last = samples.agg(F.min("ts"), F.max("ts")).first()
    if first is None:
        return extend_metric_history(samples, path, 0)
    cut = F.lit(first + (last - first) / 2)
    extend_metric_history(samples.where(F.col("ts") < cut), path, 0)
    return extend_metric_history(samples.where(F.col("ts") >= cut), path, 1)
