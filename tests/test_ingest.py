import json

from ledgerlark.operators import ingest
from ledgerlark.plans.notifier import REJECT_SCHEMA, ingest_batch
from ledgerlark.sources import records
from ledgerlark.sources.sinks import read_sink
from tests.conftest import ACCOUNTS, BASE_MS, envelope_df


def alert_value(alert_id, account, severity="MEDIUM"):
    return json.dumps({"alert_id": alert_id, "txn_id": "t-" + alert_id, "account_id": account,
                       "rule_name": "AMOUNT_THRESHOLD", "severity": severity, "detected_at": BASE_MS,
                       "details": None}).encode()


def outcomes(spark, recs, markers=(), accounts=((ACCOUNTS[0], "cust-1"),)):
    env = envelope_df(spark, [(p, o, ACCOUNTS[0], v, BASE_MS) for p, o, v in recs], "bank.fraud-alerts.v1")
    marker_df = spark.createDataFrame(list(markers), "consumer_group string, event_id string")
    acc = spark.createDataFrame(list(accounts), "account_id string, customer_id string")
    return ingest.ingest_outcomes(ingest.deliveries(records.decode_alerts(env)), marker_df, acc)


def test_ten_deliveries_one_effect(spark):
    v = alert_value("a1", ACCOUNTS[0])
    out = outcomes(spark, [(0, o, v) for o in range(10)])
    rows = sorted((r["offset"], r["outcome"]) for r in out.collect())
    assert rows[0] == (0, "INGESTED") and all(o == "DUPLICATE" for _, o in rows[1:])
    notes = ingest.notification_rows(out).collect()
    assert len(notes) == 1 and notes[0]["customer_id"] == "cust-1"


def test_two_alerts_on_one_account_notify_twice(spark):
    out = outcomes(spark, [(0, 0, alert_value("a1", ACCOUNTS[0])), (0, 1, alert_value("a2", ACCOUNTS[0]))])
    assert ingest.notification_rows(out).count() == 2


def test_unknown_account_is_rejected_without_marker(spark):
    out = outcomes(spark, [(0, 0, alert_value("a1", ACCOUNTS[3])), (1, 0, alert_value("a1", ACCOUNTS[3]))])
    assert {r["outcome"] for r in out.collect()} == {"REJECTED"}
    rejects = ingest.unknown_account_alerts(out).collect()
    assert [(r["alert_id"], r["partition"], r["offset"], r["deliveries"]) for r in rejects] == [("a1", 0, 0, 2)]


def test_marker_wins_over_unknown_account(spark):
    out = outcomes(spark, [(0, 0, alert_value("a1", ACCOUNTS[3]))], markers=[("notifier", "a1")])
    assert [r["outcome"] for r in out.collect()] == ["DUPLICATE"]
    other_group = outcomes(spark, [(0, 0, alert_value("a1", ACCOUNTS[0]))], markers=[("notifier-canary", "a1")])
    assert [r["outcome"] for r in other_group.collect()] == ["INGESTED"]


def test_channel_routing(spark):
    recs = [(0, i, alert_value(f"a{i}", ACCOUNTS[0], s)) for i, s in enumerate(["HIGH", "MEDIUM", "LOW"])]
    notes = {r["alert_id"]: r["channel"] for r in ingest.notification_rows(outcomes(spark, recs)).collect()}
    assert notes == {"a0": "SMS", "a1": "PUSH", "a2": "EMAIL"}


def test_notification_id_depends_on_alert_only(spark):
    a = ingest.notification_rows(outcomes(spark, [(0, 0, alert_value("a1", ACCOUNTS[0]))])).first()
    b = ingest.notification_rows(outcomes(spark, [(2, 7, alert_value("a1", ACCOUNTS[0]))])).first()
    assert a["notification_id"] == b["notification_id"]


def test_known_account_then_unknown_one_is_a_duplicate(spark):
    out = outcomes(spark, [(0, 0, alert_value("a1", ACCOUNTS[0])), (0, 1, alert_value("a1", ACCOUNTS[3]))])
    assert [r["outcome"] for r in out.orderBy("offset").collect()] == ["INGESTED", "DUPLICATE"]


def test_batches_without_ingested_alerts_do_not_stop_later_ones(spark, tmp_path):
    markers = spark.createDataFrame([], "consumer_group string, event_id string")
    owners = spark.createDataFrame([(ACCOUNTS[0], "cust-1")], "account_id string, customer_id string")
    unknown, good = alert_value("u", ACCOUNTS[3]), alert_value("g", ACCOUNTS[0])
    found = []
    for number, values in enumerate([[b"not json"], [unknown, unknown], [unknown, good]]):
        batch = envelope_df(spark, [(0, 10 * number + i, ACCOUNTS[0], v, BASE_MS) for i, v in enumerate(values)])
        rows = ingest_batch(batch, markers, owners, str(tmp_path), number).orderBy("offset").collect()
        found.append([r["outcome"] for r in rows])
    assert found == [[], ["REJECTED", "REJECTED"], ["REJECTED", "INGESTED"]]
    assert read_sink(spark, f"{tmp_path}/rejects", REJECT_SCHEMA).count() == 1
