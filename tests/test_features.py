"""History before each transaction against a plain loop over all pairs."""

import datetime as dt
import random
from decimal import Decimal

from ledgerlark.operators.features import DAY_MS, HOUR_MS, WEEK_MS, looked_back, transaction_features

START = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
TRANSACTIONS = "txn_id string, account_id string, event_time timestamp, amount decimal(14,2), currency string, merchant_id string"


def made_up(n):
    """Times on a coarse grid, so that equal times and spans that end exactly at a transaction are common."""
    dice = random.Random(11)
    return [(f"t{i}", dice.choice(["busy", "busy", "busy", "calm"]),
             START + dt.timedelta(minutes=30 * dice.randrange(24 * 2 * 12)), Decimal(dice.randrange(1, 900)) / 100,
             dice.choice(["USD", "USD", "EUR"]), dice.choice([None, "m1", "m2", "m3", "m4", "M4"])) for i in range(n)]


def expected(row, rows, alerted):
    txn_id, account, time, amount, currency, merchant = row
    past = [(round((time - r[2]).total_seconds() * 1000), r) for r in rows if r[1] == account and r[2] < time]

    def within(span):
        return [r for age, r in past if age <= span]

    return (account, time, amount, len(within(HOUR_MS)), len(within(DAY_MS)), len(within(WEEK_MS)),
            sum((r[3] for r in within(DAY_MS) if r[4] == currency), Decimal("0.00")),
            len({r[5] for r in within(WEEK_MS)} - {None}), min((age for age, _ in past), default=None),
            merchant is not None and merchant not in {r[5] for _, r in past}, txn_id in alerted)


def test_equal_to_all_pairs_for_every_piece_size(spark):
    rows = made_up(500)
    transactions = spark.createDataFrame(rows, TRANSACTIONS)
    alerted = spark.createDataFrame([("t3",), ("t3",), ("t8",), ("elsewhere",)], "txn_id string")
    for piece_ms, busy in ((HOUR_MS, 0), (5 * DAY_MS, 0), (HOUR_MS, 100), (HOUR_MS, 1000)):
        found = transaction_features(transactions, alerted, piece_ms, busy).collect()
        assert len(found) == len(rows)
        by_id = {r["txn_id"]: (r[1], r[2].replace(tzinfo=dt.timezone.utc), *r[3:]) for r in found}
        for row in rows:
            assert by_id[row[0]] == expected(row, rows, {"t3", "t8"})


def test_no_transactions(spark):
    nothing = spark.createDataFrame([], TRANSACTIONS)
    assert transaction_features(nothing, nothing).count() == 0


def test_calm_accounts_move_between_tasks_once(spark, capsys):
    transactions = spark.createDataFrame(made_up(20), TRANSACTIONS)
    looked_back(transactions.selectExpr("*", "unix_millis(event_time) AS at")).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
