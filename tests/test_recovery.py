"""Alerts that were read past without being stored, worked out by hand."""

from ledgerlark.plans.notifier import recover_alerts, stored_notifications
from tests.conftest import BASE_MS, envelope_df
from tests.test_ingest import alert_value

CAUSES = "array<struct<error_class: string, message: string, data: binary>>"


def test_lost_alerts_are_ingested_once(spark, tmp_path):
    log = envelope_df(spark, [(p, o, "k", alert_value(alert, account), BASE_MS) for p, o, alert, account in [
        (0, 5, "marked", "known"), (0, 6, "lost", "known"), (0, 7, "lost", "known"), (0, 8, "orphan", "unknown"),
        (0, 9, "late", "known"), (0, 20, "unread", "known"), (1, 3, "late", "known"), (1, 4, "elsewhere", "known"),
        (2, 1, "no commit", "known"), (0, 4, "other group", "known")]], "alerts")
    markers = spark.createDataFrame([("notifier", "marked"), ("canary", "other group")],
                                    "consumer_group string, event_id string")
    committed = spark.createDataFrame([("notifier", "alerts", 0, 9), ("notifier", "alerts", 1, 4), ("canary", "alerts", 2, 9)],
                                      "consumer_group string, topic string, partition int, committed bigint")
    attempts = spark.createDataFrame(
        [("notifier", "alerts", 0, 6, 1, [("outer", None, None), ("first", None, None)]),
         ("notifier", "alerts", 0, 6, 2, [("outer", None, None), ("last", None, None)]),
         ("canary", "alerts", 0, 8, 1, [("not ours", None, None)]), ("notifier", "alerts", 1, 3, 1, [])],
        f"consumer_group string, topic string, partition int, offset bigint, attempt int, causes {CAUSES}")
    accounts = spark.createDataFrame([("known", "owner")], "account_id string, customer_id string")

    def run(batch_id):
        found = recover_alerts(log, markers, committed, attempts, accounts, str(tmp_path), batch_id)
        return {tuple(r) for r in found.collect()}

    orphan = ("orphan", 0, 8, "unknown", None, "REJECTED", None)
    first = {("lost", 0, 6, "known", "last", "INGESTED", "owner"), ("late", 1, 3, "known", None, "INGESTED", "owner"),
             ("other group", 0, 4, "known", None, "INGESTED", "owner"), orphan}
    assert run(0) == first and run(0) == first
    assert run(1) == {orphan}
    assert sorted(r["alert_id"] for r in stored_notifications(spark, str(tmp_path)).collect()) == ["late", "lost", "other group"]
