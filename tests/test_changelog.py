import datetime as dt
from ledgerlark.streaming import jobs

T0 = dt.datetime(2026, 1, 1)
IMAGE = "struct<account_id:string,customer_id:string,balance:decimal(14,2),status:string,updated_at:timestamp>"


def changes(spark, events):
    rows = []
    for pos, op, acc, status in events:
        image = (acc, "c-" + acc, None, status, T0) if op != "d" else None
        before = (acc, None, None, None, None) if op == "d" else None
        rows.append((pos, op, before, image, T0))
    return spark.createDataFrame(rows, f"position bigint, op string, before {IMAGE}, after {IMAGE}, ts timestamp")


def snapshot(spark):
    return spark.createDataFrame([("a", "c-a", None, "ACTIVE", T0), ("b", "c-b", None, "ACTIVE", T0)],
                                 "account_id string, customer_id string, balance decimal(14,2), status string, "
                                 "updated_at timestamp")


EVENTS = [(5, "u", "a", "FROZEN"), (3, "c", "n", "ACTIVE"), (7, "d", "n", None), (9, "c", "n", "CLOSED"),
          (6, "d", "b", None), (6, "d", "b", None), (8, "u", "a", None)]


def test_merge_in_any_order_equals_batch(spark, tmp_path):
    store = jobs.account_store(spark, str(tmp_path), snapshot(spark), buckets=2, turns=2)
    parts = [EVENTS[3], EVENTS[0]], [EVENTS[2], EVENTS[1], EVENTS[6]], [EVENTS[4], EVENTS[5], EVENTS[0]]
    for batch_id, part in enumerate(parts):
        store.merge(jobs.changed_accounts(changes(spark, part)), batch_id)
    got = {r["account_id"]: r["status"] for r in jobs.current_accounts(store.read()).collect()}
    assert got == {"a": None, "n": "CLOSED"}
