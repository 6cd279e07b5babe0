"""What jobs write is read back: dead letters with their headers, rejects, events and the log store."""

import datetime as dt
import os

import pytest
from ledgerlark.plans import logs, notifier
from ledgerlark.sources import records
from tests.conftest import ACCOUNTS, BASE_MS, envelope_df, txn_value


@pytest.fixture
def written(spark, monkeypatch, tmp_path):
    """Lets a query write its run below a folder that the test can look into."""
    def use(module):
        monkeypatch.setattr(module, "run_folder", lambda spark, name: str(tmp_path / name))
        return tmp_path
    return use


def test_rejects_and_events_are_tables(spark, sf001, written):
    run = written(notifier)
    rejects = notifier.unknown_account_alerts(spark, sf001)
    assert spark.read.parquet(f"{run}/rejects/alerts").exceptAll(rejects).count() == 0 and rejects.count() > 0
    events = notifier.notification_events(spark, sf001)
    assert events.count() == notifier.notification_rows(spark, sf001).count() > 0
    assert events.where("key <> customer_id or topic <> 'bank.notifications.v1'").count() == 0
    assert os.path.isdir(run / "notifications" / "records")


def test_repeated_field_names_decode_with_the_last_value(spark):
    twice = txn_value("t1", ACCOUNTS[0]).replace(b"{", b'{"txn_id":"t0",', 1)
    row = records.decode_transactions(envelope_df(spark, [(0, 0, "k", twice, BASE_MS)])).first()
    assert row["ok"] and row["txn_id"] == "t1"


def test_log_store_grows_by_runs_and_may_be_empty(spark, tmp_path):
    now, schema = dt.datetime(2026, 5, 4, 12), "ts timestamp, line string"

    def lines(*texts, at=now):
        return spark.createDataFrame([(at, t) for t in texts], schema)

    path, form = str(tmp_path / "store"), lines().schema
    for run, rows in enumerate([lines("a"), lines("b", "c"), lines()]):
        logs.write_log_store(rows, path, run)
    logs.write_log_store(lines("b"), path, 1)  # repeated
    assert {r["line"] for r in logs.read_log_store(spark, path, form).collect()} == {"a", "b"}
    kept = logs.retain_log_store(spark, path, str(tmp_path / "kept"), form, now + dt.timedelta(hours=168))
    assert kept.count() == 2
    gone = logs.retain_log_store(spark, path, str(tmp_path / "gone"), form, now + dt.timedelta(days=30))
    assert gone.count() == 0 and gone.columns == ["ts", "line"]
    assert logs.retain_log_store(spark, str(tmp_path / "gone"), str(tmp_path / "again"), form, now).count() == 0
