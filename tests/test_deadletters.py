"""Dead letters: what they keep, where they would go, and how far a replay has come."""

import datetime as dt

import pytest

from ledgerlark.operators import deadletters as dl
from ledgerlark.sources.records import ENVELOPE_SCHEMA

NOON = dt.datetime(2026, 3, 5, 12, tzinfo=dt.timezone.utc)
COMMITTED = "consumer_group string, topic string, partition int, committed bigint"


@pytest.fixture
def letters(spark):
    """Builds dead letters at offsets 20, 21, ... from their headers."""
    def build(*headers):
        rows = [("parcels.dlq", 4, 20 + i, NOON, None, b"\x00\x01", [(k, v) for k, v in own])
                for i, own in enumerate(headers)]
        return spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    return build


def test_letter_holds_the_record_and_its_failure(spark):
    failed = spark.createDataFrame(
        [("parcels", 5, 733, b"\xff", b"\x80 junk", "ParseError: odd\r\nbytes " + "z" * 600)],
        "topic string, partition int, offset bigint, key_bytes binary, value binary, error string")
    row = dl.dead_letters(failed, "sorter", NOON, attempts=2).first()
    text = {h["key"]: h["value"].decode() for h in row["headers"]}
    assert (row["key"], row["value"], list(text)) == (b"\xff", b"\x80 junk", dl.DLQ_HEADERS)
    message = text.pop("dlq.error.message")
    assert len(message) == 512 and "odd  bytes z" in message
    assert list(text.values()) == ["parcels", "5", "733", "ParseError", "2026-03-05T12:00:00Z", "sorter", "2"]


def test_headers_that_are_odd_or_missing(letters):
    rows = dl.dlq_headers(letters(
        [("dlq.original.topic", b"old"), ("dlq.attempts", b"4"), ("dlq.original.topic", b"new")],
        [("dlq.failed.at", b"yesterday"), ("dlq.original.offset", b"7th")],
    )).orderBy("offset").collect()
    assert (rows[0]["original_topic"], rows[0]["attempts"]) == ("new", 4)
    assert (rows[1]["failed_at"], rows[1]["failed_at_text"], rows[1]["original_offset"]) == (None, "yesterday", None)


ATTEMPTS = ("consumer_group string, topic string, partition int, offset bigint, attempt int, failed_at timestamp, "
            "key binary, value binary, causes array<struct<error_class:string,message:string,data:binary>>")


def test_failures_that_are_final(spark):
    decode, other = ("codec.RecordDecodeException", "bad", b"raw"), ("Timeout", None, None)
    rows = [("mail", "t", 0, offset, attempt, NOON, None, None, causes) for offset, attempt, causes in [
        (1, 1, [other, decode]), (2, 1, [other]), (2, 2, [other]), (3, 1, [other]), (3, 2, [other]), (3, 3, [other])]]
    failures = dl.consumer_failures(spark.createDataFrame(rows + rows[:1], ATTEMPTS), "mail")
    assert [(r["offset"], r["attempts"], r["raw_value"]) for r in failures.orderBy("offset").collect()] == [
        (1, 1, b"raw"), (3, 3, None)]
    judged = dl.failure_disposition(failures.withColumnRenamed("raw_value", "value").drop("attempts"))
    assert [r["disposition"] for r in judged.orderBy("offset").collect()] == ["DEAD_LETTER", "SKIP"]
