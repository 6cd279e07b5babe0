"""Avro values byte by byte, and back."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlark.sources import avro
from ledgerlark.sources.records import TRANSACTION_SCHEMA

NOON = dt.datetime(2026, 6, 1, 12, tzinfo=dt.timezone.utc)


def row(amount="1.00", merchant=None, time=NOON, metadata=None, txn_id="t", type_="CREDIT"):
    return (txn_id, "acc", Decimal(amount), "USD", type_, "BRANCH", merchant, time, metadata)


def encode(spark, rows, schema_id=1):
    return spark.createDataFrame(rows, TRANSACTION_SCHEMA).select("*", avro.avro_value(schema_id).alias("value"))


def test_bytes_by_hand(spark):
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    value = encode(spark, [row("1.28", "m", epoch + dt.timedelta(milliseconds=-65), {"a": "ß"})], 258).first()["value"]
    assert bytes(value) == (b"\0\0\0\1\2" + b"\x02t" + b"\x06acc" + b"\x04\x00\x80" + b"\x06USD" + b"\x02" + b"\x06"
                            + b"\x02\x02m" + b"\x81\x01" + b"\x02\x02\x02a\x04\xc3\x9f\x00")


def test_round_trip_with_the_fewest_bytes(spark):
    amounts = ["0.00", "1.27", "1.28", "2.55", "2.56", "-0.01", "-1.28", "-1.29", "327.67", "327.68", "999999999999.99",
               "-999999999999.99"]
    rows = [row(a, txn_id="é" * i * 20) for i, a in enumerate(amounts)]
    rows += [row(metadata={}), row(metadata={f"key {i}": "v" * i for i in range(150)}), row(merchant="")]
    encoded = encode(spark, rows)
    for r in encoded.collect():
        cents = int(r["amount"] * 100)
        size = next(n for n in range(1, 9) if -(1 << 8 * n - 1) <= cents < 1 << 8 * n - 1)
        assert b"\x06acc" + bytes([2 * size]) + cents.to_bytes(size, "big", signed=True) + b"\x06USD" in bytes(r["value"])
    read = avro.read_avro(encoded.select("value"), 1)
    assert read.where("error is not null").count() == 0
    key = lambda r: (r["txn_id"], r["amount"], str(r["metadata"]), str(r["merchant_id"]))
    assert sorted(read.drop("error", "value").collect(), key=key) == sorted(encoded.drop("value").collect(), key=key)


def test_damaged_values_keep_their_bytes_and_get_a_reason(spark):
    whole = bytes(encode(spark, [row(merchant="m", metadata={"a": "b"})]).first()["value"])
    bad = [whole[:n] for n in range(len(whole))] + [whole + b"\0", b"\1" + whole[1:], whole[:4] + b"\2" + whole[5:], None]
    found = avro.read_avro(spark.createDataFrame([(v,) for v in bad], "value binary"), 1).collect()
    assert all(r["error"] and r["txn_id"] is None for r in found)
    assert {r["value"] and bytes(r["value"]) for r in found} == {v or v and b"" for v in bad}


def test_maps_in_several_blocks():
    head = b"\0\0\0\0\1" + b"\x02t\x02a\x02\x01\x06USD\0\0\0\0\x02"
    fields = avro.read_transaction(head + b"\x02\x02k\x02v" + b"\x01\x08\x02l\x02w" + b"\0", 1)
    assert fields[-1] == [("k", "v"), ("l", "w")] and fields[2] == Decimal("0.01")
    with pytest.raises(ValueError):
        avro.read_transaction(head + b"\x01\x08\x02l\x02w", 1)
