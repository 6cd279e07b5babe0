"""Alerts published after an outage, and the daily report."""

from decimal import Decimal

from ledgerlark.operators import reports, rules
from ledgerlark.plans import detector
from ledgerlark.sources import records
from tests.conftest import ACCOUNTS, BASE_MS, envelope_df, txn_value


def test_only_missing_alerts_are_published_once(spark, tmp_path):
    values = [("t1", "20000.00"), ("t1", "30000.00"), ("t2", "11000.00"), ("t3", "5.00"), ("t4", "12000.00")]
    log = envelope_df(spark, [(4, i, ACCOUNTS[0], txn_value(t, ACCOUNTS[0], a), BASE_MS + i) for i, (t, a) in enumerate(values)])
    called_for = rules.fraud_alerts(records.decode_transactions(log))
    assert called_for.count() == 5  # four amounts, and the fifth record within a minute
    known = rules.alert_records(called_for.where("txn_id = 't2'"), "bank.fraud-alerts.v1")
    path = str(tmp_path / "appended")
    missing = detector.backfill_alerts(called_for, known, path).collect()
    assert sorted((r["rule_name"], r["txn_id"], r["offset"]) for r in missing) == [
        ("AMOUNT_THRESHOLD", "t1", 0), ("AMOUNT_THRESHOLD", "t4", 4), ("VELOCITY_WINDOW", "t4", 4)]
    extended = known.unionByName(spark.read.parquet(path))
    assert extended.select("partition", "offset").distinct().count() == 4
    assert {bytes(r["key"]).decode() for r in extended.collect()} == {ACCOUNTS[0]}
    assert extended.where("offset <= 4").count() == known.count()
    assert detector.backfill_alerts(called_for, extended, path).count() == 0


def test_report_with_subtotals(spark):
    rows = [("t1", "a", "10.00", "POS", "EUR", "2026-05-04"), ("t2", "a", "20.00", "ATM", "EUR", "2026-05-04"),
            ("t3", "b", "40.00", "POS", "EUR", "2026-05-05"), ("t4", "a", "80.00", "POS", "USD", "2026-05-04")]
    transactions = spark.createDataFrame(rows, "txn_id string, account_id string, amount string, channel string, "
                                               "currency string, event_date string").selectExpr(
        "txn_id", "account_id", "cast(amount as decimal(14,2)) amount", "channel", "currency", "date(event_date) event_date")
    flagged = spark.createDataFrame([("t1",), ("t2",), ("t2",), ("gone",)], "txn_id string")
    found = {(str(r["event_date"]), r["channel"], r["currency"]): tuple(r)[3:]
             for r in reports.daily_fraud_report(transactions, flagged).collect()}
    assert len(found) == 4 + 3 + 2
    assert found["2026-05-04", "ATM", "EUR"] == (1, Decimal("20.00"), 1, Decimal("20.00"), 1)
    assert found["2026-05-04", None, "EUR"] == (2, Decimal("30.00"), 2, Decimal("30.00"), 1)
    assert found["None", None, "EUR"] == (3, Decimal("70.00"), 2, Decimal("30.00"), 1)
    assert found["None", None, "USD"] == (1, Decimal("80.00"), 0, Decimal("0.00"), 0)
