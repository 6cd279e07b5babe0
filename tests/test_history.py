"""Account versions, blocked accounts and the transaction archive, worked out by hand on a few rows."""

import datetime as dt
from decimal import Decimal

from ledgerlark.operators import history
from ledgerlark.operators.archive import archive_transactions, read_archive

IMAGE = "struct<account_id:string,customer_id:string,balance:decimal(14,2),status:string,updated_at:timestamp>"
CHANGES = f"position bigint, op string, before {IMAGE}, after {IMAGE}, ts timestamp"
ACCOUNTS = "account_id string, customer_id string, balance decimal(14,2), status string, updated_at timestamp"


def at(minute):
    return dt.datetime(2026, 4, 7, 9, minute)


def change_log(spark, events):
    rows = []
    for position, op, account, status, minute in events:
        image = (account, "owner", Decimal("5.00"), status, at(minute))
        rows.append((position, op, image if op == "d" else None, None if op == "d" else image, at(minute)))
    return spark.createDataFrame(rows + rows[:1], CHANGES)


def accounts(spark, *rows):
    return spark.createDataFrame([(a, "owner", Decimal("1.00"), status, at(0)) for a, status in rows], ACCOUNTS)


def test_versions_over_a_deletion_for_every_piece_size(spark):
    log = change_log(spark, [(3, "u", "oak", "FROZEN", 3), (5, "d", "oak", None, 5), (9, "c", "oak", "ACTIVE", 9),
                             (4, "c", "elm", None, 4)])
    for span in (1, 4, 1000):
        found = history.account_history(accounts(spark, ("oak", "ACTIVE"), ("ash", "CLOSED")), log, span)
        rows = {(r["account_id"], r["version"]): (r["status"], r["from_position"], r["to_position"], r["valid_to"])
                for r in found.collect()}
        assert rows == {
            ("oak", 1): ("ACTIVE", None, 3, at(3)), ("oak", 2): ("FROZEN", 3, 5, at(5)),
            ("oak", 3): ("ACTIVE", 9, None, None), ("ash", 1): ("CLOSED", None, None, None),
            ("elm", 1): (None, 4, None, None)}


def test_state_of_the_account_when_the_transaction_came(spark):
    # Position 8 is older than position 7 by its clock: from minute 6 on, the higher position still decides.
    log = change_log(spark, [(7, "u", "oak", "ACTIVE", 6), (8, "u", "oak", "FROZEN", 4), (9, "d", "oak", None, 20),
                             (2, "c", "elm", "frozen", 10)])
    times = [("oak", 3), ("oak", 4), ("oak", 7), ("oak", 20), ("elm", 9), ("elm", 10), ("ash", 1), ("yew", 1)]
    rows = [(0, i, f"t{i}", account, Decimal("2.00"), at(minute)) for i, (account, minute) in enumerate(times)]
    records = spark.createDataFrame(rows, "partition int, offset bigint, txn_id string, account_id string, "
                                          "amount decimal(14,2), record_ts timestamp")
    for span in (60, 86_400):
        found = history.blocked_account_transactions(
            records, accounts(spark, ("oak", "ACTIVE"), ("ash", "CLOSED")), log, span)
        assert {r["offset"]: r["account_state"] for r in found.collect()} == {
            1: "FROZEN", 2: "FROZEN", 3: "MISSING", 4: "MISSING", 6: "CLOSED", 7: "MISSING"}


def test_archive_is_the_same_in_any_order_of_pieces(spark, tmp_path):
    def piece(*records):
        rows = [(t, "oak", Decimal("2.00"), "USD", "DEBIT", "POS", None, at(1), None, "north", dt.date(2026, 4, day), 0,
                 offset) for t, day, offset in records]
        return spark.createDataFrame(rows, "txn_id string, account_id string, amount decimal(14,2), currency string, "
                                           "type string, channel string, merchant_id string, event_time timestamp, "
                                           "metadata map<string,string>, geo_region string, event_date date, "
                                           "partition int, offset bigint")

    early, late = piece(("a", 6, 1), ("b", 6, 2)), piece(("b", 6, 2), ("a", 7, 5), ("c", 7, 6))
    for name, pieces in {"forward": [early, late, late], "backward": [late, early]}.items():
        for part in pieces:
            archive_transactions(part, f"{tmp_path}/{name}")
        found = read_archive(spark, f"{tmp_path}/{name}").collect()
        assert sorted((r["txn_id"], r["event_date"].day, r["offset"]) for r in found) == [
            ("a", 6, 1), ("b", 6, 2), ("c", 7, 6)]
    assert spark.read.parquet(f"{tmp_path}/forward").count() == 3
