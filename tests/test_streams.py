"""Streams in two releases with a restart equal their batch forms."""

from ledgerlark.plans import detector, notifier
from ledgerlark.streaming import runs


def _normal(v):
    return tuple(sorted(v.items())) if isinstance(v, dict) else v


def same_rows(a, b, cols):
    """Equal bags of rows; maps compare by their entries, whatever their key order."""
    def bag(df):
        return sorted((tuple(_normal(x) for x in r) for r in df.select(*cols).collect()), key=repr)
    return bag(a) == bag(b)


def test_detector_stream_equals_batch(spark, sf001):
    cols = ["alert_id", "txn_id", "account_id", "rule_name", "severity", "detected_at", "details", "partition",
            "offset"]
    assert same_rows(runs.fraud_detector_stream(spark, sf001), detector.fraud_alerts(spark, sf001), cols)


def test_notifier_stream_equals_batch(spark, sf001):
    cols = ["partition", "offset", "alert_id", "account_id", "outcome", "customer_id"]
    assert same_rows(runs.notifier_stream(spark, sf001), notifier.ingest_outcomes(spark, sf001), cols)


def test_detector_batch_job_equals_query(spark, sf001):
    cols = ["alert_id", "txn_id", "account_id", "rule_name", "severity", "detected_at", "details", "partition",
            "offset"]
    assert same_rows(detector.fraud_detector_batch(spark, sf001), detector.fraud_alerts(spark, sf001), cols)
