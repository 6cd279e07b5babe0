"""Fraud rules on random logs, against the rules written as plain loops."""

import random
from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from ledgerlark.operators import rules
from ledgerlark.sources import records
from tests.conftest import ACCOUNTS, BASE_MS, envelope_df, sequential_velocity, txn_value

EDGES = ["10000.00", "10000.01", "20000.00", "20000.01"]


@pytest.fixture(scope="module")
def log():
    """Made-up records (partition, offset, key, value, time) with bursts, pauses, late and equal times."""
    rng, out, clock = random.Random(41), [], BASE_MS
    for offset in range(400):
        clock += rng.choice([0, 3, 2_500, 17_000, 64_321])
        account = rng.choice(ACCOUNTS[:3])
        amount = rng.choice([*EDGES, f"{rng.randrange(700, 4_800_000) / 100:.2f}"])
        late = rng.choice([0, 0, 0, 0, 88_000])
        out.append((0, offset, account, txn_value(f"r{offset}", account, amount, channel="ATM"), clock - late, amount))
    return out


@pytest.fixture(scope="module")
def decoded(spark, log):
    return records.decode_transactions(envelope_df(spark, [row[:5] for row in log]))


def test_amount_rule(decoded, log):
    found = {r["offset"]: (r["severity"], r["details"]["amount"]) for r in rules.amount_alerts(decoded).collect()}
    expected = {
        offset: ("HIGH" if Decimal(amount) > 20000 else "MEDIUM", amount)
        for _, offset, _, _, _, amount in log if Decimal(amount) > 10000
    }
    assert found == expected and len(expected) > 50


@pytest.mark.parametrize("chunk_span", [3, 1_000_000])
def test_velocity_rule(decoded, log, chunk_span):
    found = {r["offset"] for r in rules.velocity_alerts(decoded, chunk_span=chunk_span).collect()}
    expected = set()
    for account in ACCOUNTS:
        own = [row for row in log if row[2] == account]
        decisions = sequential_velocity([row[4] for row in own])
        expected |= {row[1] for row, (_, fires) in zip(own, decisions, strict=True) if fires}
    assert found == expected and expected


def test_records_without_key_have_no_velocity(spark):
    rows = [(1, i, "", txn_value(f"q{i}", ACCOUNTS[1], "31000.50"), BASE_MS + i) for i in range(8)]
    log = envelope_df(spark, rows).withColumns({"key": F.lit(None).cast("binary")})
    found = rules.fraud_alerts(records.decode_transactions(log)).collect()
    assert [r["rule_name"] for r in found] == ["AMOUNT_THRESHOLD"] * 8


def test_key_that_is_no_text_does_not_stop_the_rule(spark):
    rows = [(1, i, b"\xc3\x28", txn_value(f"q{i}", ACCOUNTS[1]), BASE_MS + i) for i in range(6)]
    assert rules.velocity_alerts(records.decode_transactions(envelope_df(spark, rows))).count() == 0


def test_one_customer_note_for_a_transaction_sent_again(spark):
    value = txn_value("again", ACCOUNTS[3], "44120.75")
    log = envelope_df(spark, [(2, o, ACCOUNTS[3], value, BASE_MS) for o in (11, 12, 12, 40)])
    alerts = rules.fraud_alerts(records.decode_transactions(log))
    assert alerts.count() == 3 and alerts.select("alert_id").distinct().count() == 1
    owners = spark.createDataFrame([(ACCOUNTS[3], "c-kiwi")], "account_id string, customer_id string")
    notes = rules.customers_to_notify(alerts, owners).collect()
    assert [(n["txn_id"], n["customer_id"], n["channel"]) for n in notes] == [("again", "c-kiwi", "SMS")]
