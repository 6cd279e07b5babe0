"""Small tables with results worked out by hand."""

import datetime as dt

from ledgerlark.operators import alerting, ingest, metrics, reports, topology
from ledgerlark.operators import deadletters as dl

T0 = dt.datetime(2026, 5, 4, 8)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def delivered(spark):
    """Alert a1 comes three times, first in partition 0; a2 names an account that nobody has."""
    cells = [(1, 5, "a1", "acc1", "HIGH", 10), (0, 9, "a1", "acc1", "HIGH", 10), (0, 7, "a1", "acc1", "HIGH", 10),
             (0, 1, "a2", "nobody", "LOW", 20), (2, 2, "a3", "acc2", "MEDIUM", 30), (2, 3, "a0", "acc1", "MEDIUM", 30)]
    return spark.createDataFrame(
        [("alerts", p, o, at(o), a, "t", acc, "R", sev, at(t), None) for p, o, a, acc, sev, t in cells],
        "topic string, partition int, offset bigint, record_ts timestamp, alert_id string, txn_id string, "
        "account_id string, rule_name string, severity string, detected_at timestamp, details map<string,string>")


def owners(spark):
    return spark.createDataFrame([("acc1", "ann", "FROZEN"), ("acc2", "ann", None), ("acc3", "bob", "ACTIVE")],
                                 "account_id string, customer_id string, status string")


def test_first_deliveries_with_their_owners(spark):
    first = ingest.first_delivery(delivered(spark))
    assert rows(first, "alert_id", "partition", "offset", "record_ts", "deliveries") == [
        ("a0", 2, 3, at(3), 1), ("a1", 0, 7, at(7), 3), ("a2", 0, 1, at(1), 1), ("a3", 2, 2, at(2), 1)]
    assert rows(ingest.enrich_alerts(first, owners(spark)), "alert_id", "customer_id", "account_status") == [
        ("a0", "ann", "FROZEN"), ("a1", "ann", "FROZEN"), ("a3", "ann", None)]


def test_latest_alerts_of_a_customer(spark):
    first = ingest.first_delivery(delivered(spark))
    assert rows(ingest.account_alert_history(first, owners(spark), k=2), "customer_id", "rank", "alert_id") == [
        ("ann", 1, "a0"), ("ann", 2, "a3")]
    assert rows(ingest.account_alert_history(first, owners(spark), high_only=True), "rank", "alert_id") == [(1, "a1")]


def test_many_deliveries_notify_once(spark):
    markers = spark.createDataFrame([("notifier", "a3"), ("other", "a1")], "consumer_group string, event_id string")
    outcomes = ingest.ingest_outcomes(delivered(spark), markers, owners(spark))
    assert rows(ingest.notification_counts(outcomes), "alert_id", "deliveries", "notifications") == [
        ("a0", 1, 1), ("a1", 3, 1), ("a2", 1, 0), ("a3", 1, 0)]


def test_series_added_up_by_label(spark):
    instants = spark.createDataFrame(
        [(at(0), {"topic": "x", "partition": "0"}, 2.0), (at(0), {"topic": "x", "partition": "1"}, 3.0),
         (at(0), {"partition": "0"}, 7.0), (at(15), {"topic": "x"}, 1.0)],
        "ts timestamp, labels map<string,string>, value double")
    assert rows(metrics.aggregate_series(instants, "sum", ["topic"], 10.0), "ts", "group", "value") == [
        (at(0), '{topic="x"}', 50.0), (at(0), "{}", 70.0), (at(15), '{topic="x"}', 10.0)]
    assert rows(metrics.aggregate_series(instants, "max"), "ts", "group", "value") == [
        (at(0), "{}", 7.0), (at(15), "{}", 1.0)]


def test_firing_alerts_in_groups(spark):
    states = spark.createDataFrame(
        [("Lag", "a", at(30), "firing", at(0), "warning"), ("Lag", "b", at(30), "firing", at(15), "warning"),
         ("Lag", "c", at(30), "pending", at(15), "warning"), ("Down", "a", at(30), "firing", at(30), "critical")],
        "alertname string, series string, ts timestamp, state string, active_since timestamp, severity string")
    assert rows(alerting.alert_groups(states), "alertname", "alerts", "since", "repeat_interval_s") == [
        ("Down", 1, at(30), 3600), ("Lag", 2, at(0), 14400)]


def test_dead_letters_by_origin_and_error(spark):
    headers = spark.createDataFrame(
        [("q", "t", "E", 3, at(5)), ("q", "t", "E", None, at(1)), ("q", None, "E", 1, None), ("q", "t", "e", 1, at(2))],
        "topic string, original_topic string, error_class string, attempts int, failed_at timestamp")
    assert rows(dl.dlq_triage(headers), "original_topic", "error_class", "letters", "max_attempts", "first_failed",
                "last_failed", "without_topic") == [
        ("t", "E", 2, 3, at(1), at(5), 0), ("t", "e", 1, 1, at(2), at(2), 0), (None, "E", 1, 1, None, None, 1)]


def test_certificates_about_to_expire(spark):
    day = 86_400
    certs = spark.createDataFrame(
        [("a", "s", at(14 * day)), ("a", "s", at(14 * day)), ("b", "s", at(14 * day - 1)), ("c", "s", at(-1)), ("d", "s", None)],
        "instance string, subject string, not_after timestamp")
    assert rows(alerting.cert_expiry(certs, T0), "instance", "seconds_left", "expiring_soon", "expired") == [
        ("a", 14 * day, False, False), ("b", 14 * day - 1, True, False), ("c", -1, True, True)]


def test_topic_totals_and_lag(spark):
    log = spark.createDataFrame([("t", 0, 4), ("t", 0, 4), ("t", 0, 9), ("t", 1, 0), ("u", 0, 2)],
                                "topic string, partition int, offset bigint")
    assert rows(topology.topic_totals(log), "topic", "partitions", "messages", "records") == [("t", 2, 11, 3), ("u", 1, 3, 1)]
    committed = spark.createDataFrame([("g", "t", 0, 7), ("g", "t", 1, 5), ("g", "u", 0, 0), ("g", "v", 0, 0)],
                                      "consumer_group string, topic string, partition int, committed bigint")
    assert rows(topology.consumer_lag(log, committed), "topic", "partition", "end_offset", "lag", "group_total",
                "group_topic_max") == [("t", 0, 10, 3, 2, 3), ("t", 1, 1, -4, 2, 3), ("u", 0, 3, 3, 2, 3)]


def test_sends_by_minute(spark):
    sends = spark.createDataFrame([(at(1), "OK"), (at(59), "FAILED"), (at(125), "OK"), (at(126), "OK")],
                                  "sent_at timestamp, outcome string")
    assert rows(reports.delivery_counters(sends), "minute", "ok", "failed", "ok_total", "failed_total") == [
        (at(0), 1, 1, 1, 1), (at(120), 2, 0, 3, 1)]
