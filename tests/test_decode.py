"""Which payloads decode, and what of them comes back when they are written again."""

import json

import pytest

from ledgerlark.operators import rules
from ledgerlark.sources import records
from tests.conftest import ACCOUNTS, BASE_MS, envelope_df, txn_value

FIGS = ACCOUNTS[1]
GOOD = txn_value("d-1", FIGS, "87.5", type_="TRANSFER", channel="BRANCH")

# Deliberately damaged payloads, made up for these tests.
DAMAGED = {
    "cut short": GOOD[:-9],
    "text after it": GOOD + b" and more",
    "two objects": GOOD + GOOD,
    "two objects in a list": GOOD + b"," + GOOD,
    "marker after it": GOOD + b',"~end~"',
    "not UTF-8": GOOD.replace(b"7b", b"\xe2\x28"),
    "array": b"[" + GOOD + b"]",
    "amount as text": GOOD.replace(b"87.5", b'"87.5"'),
    "third decimal": GOOD.replace(b"87.5", b"87.501"),
    "twelfth decimal": GOOD.replace(b"87.5", b"87.500000000001"),
    "too large": GOOD.replace(b"87.5", b"1000000000000"),
    "unknown type": GOOD.replace(b"TRANSFER", b"GIFT"),
    "number in metadata": GOOD.replace(b'"7b"', b"7"),
    "no account": GOOD.replace(b'"account_id"', b'"account"'),
}


def decode(spark, values):
    rows = [(3, i, FIGS, value, BASE_MS) for i, value in enumerate(values)]
    return records.decode_transactions(envelope_df(spark, rows))


def test_damaged_payloads_keep_their_bytes(spark):
    rows = sorted(decode(spark, DAMAGED.values()).collect(), key=lambda r: r["offset"])
    assert [name for name, row in zip(DAMAGED, rows, strict=True) if row["ok"]] == []
    assert [row["value"] for row in rows] == list(DAMAGED.values())
    assert all(row["error"] and row["txn_id"] is None for row in rows)


@pytest.mark.parametrize("amount, read", [("87.5", "87.50"), ("0", "0.00"), ("-3.10", "-3.10"), ("999999999999.99",) * 2])
def test_amounts(spark, amount, read):
    row = decode(spark, [GOOD.replace(b"87.5", amount.encode())]).first()
    assert row["ok"] and str(row["amount"]) == read


def test_missing_region_takes_the_default(spark):
    values = [GOOD, GOOD[:-1] + b',"geo_region":"south"}', GOOD[:-1] + b',"geo_region":null}']
    rows = records.read_with_defaults(decode(spark, values)).orderBy("offset").collect()
    assert [(r["geo_region"], r["version"]) for r in rows] == [("unknown", 1), ("south", 2), (None, 2)]


def test_alert_reads_back_as_written(spark):
    alerts = rules.fraud_alerts(decode(spark, [GOOD.replace(b"87.5", b"20000.01")]))
    written = records.encode_alert_records(alerts, "alerts").first()
    back = records.decode_alerts(envelope_df(spark, [(0, 0, written["key"], written["value"].encode(), BASE_MS)])).first()
    alert = alerts.first()
    assert back["ok"] and json.loads(written["value"])["detected_at"] == BASE_MS
    assert all(back[name] == alert[name] for name in ("alert_id", "txn_id", "account_id", "severity", "details"))
