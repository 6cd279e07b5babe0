"""The jobs on each other's output, the rules with other settings, and incidents."""

import datetime as dt
from ledgerlark.operators import incidents, ingest, rules
from ledgerlark.operators.backtest import backtest
from ledgerlark.plans.detector import run_detector
from ledgerlark.sources import records
from tests.conftest import ACCOUNTS, BASE_MS, envelope_df, txn_value


def test_detector_hands_on_the_records_it_decoded(spark, tmp_path):
    """Later steps need not decode the log again; only records that failed keep their bytes."""
    log = envelope_df(spark, [(0, i, ACCOUNTS[0], v, BASE_MS) for i, v in enumerate([txn_value("a", ACCOUNTS[0]), b"[", None])])
    found = run_detector(log, str(tmp_path)).orderBy("offset").collect()
    assert [(r["txn_id"], r["ok"], r["empty"], r["value"]) for r in found] == [
        ("a", True, False, None), (None, False, False, b"["), (None, False, True, None)]


def test_notification_records_that_do_not_read_back(spark):
    good = b'{"notification_id":"n","customer_id":"c","alert_id":"a","channel":"SMS","created_at":5}'
    rows = records.decode_notifications(envelope_df(spark, [
        (0, 0, "c", good, BASE_MS), (0, 1, "c", good.replace(b"SMS", b"FAX"), BASE_MS)])).orderBy("offset").collect()
    assert rows[0]["created_at"].microsecond == 5000 and rows[0]["ok"]
    assert not rows[1]["ok"] and "channel" in rows[1]["error"] and b"FAX" in rows[1]["value"]


def test_notification_positions_are_unique(spark):
    rows = spark.createDataFrame([(p, o, "SMS", f"{p}{o}", "n", "same", dt.datetime(2026, 1, 1))
                                  for p in range(3) for o in range(4)],
                                 "partition int, offset bigint, channel string, alert_id string, "
                                 "notification_id string, customer_id string, created_at timestamp")
    assert ingest.notification_records(rows, "notes").select("partition", "offset").distinct().count() == 12


def test_backtest_agrees_with_the_rules(spark):
    times = [0, 10, 20, 29, 50, 70, 75, 80, 200, 210, 220]
    log = envelope_df(spark, [(0, i, ACCOUNTS[i % 2], txn_value(f"t{i // 2}", ACCOUNTS[0], str(900 * (i + 1) * (i + 1))),
                               BASE_MS + 1000 * t) for i, t in enumerate(times)])
    decoded = records.decode_transactions(log)
    found = backtest(decoded.withColumn("t_ms", rules.epoch_millis(decoded["record_ts"]))).collect()
    assert len(found) == 13
    for row in found:
        if row["threshold"] is not None:
            alerts = rules.amount_alerts(decoded, row["threshold"]).collect()
        else:
            alerts = rules.velocity_alerts(decoded, row["window_seconds"] * 1000, row["velocity_limit"]).collect()
        assert [row[c] for c in ("alerts", "high_alerts", "transactions", "accounts")] == [
            len(alerts), sum(a["severity"] == "HIGH" for a in alerts), len({a["txn_id"] for a in alerts}),
            len({a["account_id"] for a in alerts})]


def test_incidents_count_what_fell_into_them(spark):
    start = dt.datetime(2026, 5, 4, 8)

    def at(seconds):
        return start + dt.timedelta(seconds=seconds)

    states = [("Lag", "a", at(15), "pending", at(15)), ("Lag", "a", at(30), "firing", at(15)),
              ("Lag", "b", at(45), "firing", at(30)), ("Lag", "a", at(90), "firing", at(90))]
    found = incidents.incidents(spark.createDataFrame(
        [(*s, "warning") for s in states],
        "alertname string, series string, ts timestamp, state string, active_since timestamp, severity string"))
    errors = spark.createDataFrame([(at(s),) for s in (14.999, 15, 15.001, 30, 45, 45.001, 90)], "ts timestamp")
    rows = incidents.count_during(found, errors, "errors").orderBy("firing_from").collect()
    assert [(r["active_since"], r["firing_from"], r["firing_until"], r["series"], r["errors"]) for r in rows] == [
        (at(15), at(30), at(45), 2, 4), (at(90), at(90), at(90), 1, 1)]
