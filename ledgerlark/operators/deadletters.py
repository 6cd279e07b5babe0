"""Dead letters: quarantine, diagnostic headers, triage and replay.

A dead letter keeps the original key and value bytes unchanged and carries
eight text headers describing where the record came from and why it failed.
Replay republishes only key and value, to an override topic or to the
original topic named in the headers; records with neither are skipped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlark.functions.headers import header, last_header, last_header_text
from ledgerlark.functions.text import one_line_error, parse_utc_seconds, utc_seconds_text
from ledgerlark.sources.records import topic_records

# The diagnostic headers of a dead letter, in the order they are written.
DLQ_HEADERS = [
    "dlq.original.topic",
    "dlq.original.partition",
    "dlq.original.offset",
    "dlq.error.class",
    "dlq.error.message",
    "dlq.failed.at",
    "dlq.consumer.group",
    "dlq.attempts",
]

REPLAY, SKIP = "REPLAY", "SKIP"
DEFAULT_CLOCK = dt.datetime(2026, 3, 11, tzinfo=dt.timezone.utc)

DEAD_LETTER_COLUMNS = ["original_topic", "original_partition", "original_offset", "key", "value", "error_class",
                       "error_message", "failed_at", "consumer_group", "attempts"]


def failure_columns() -> list[Column]:
    """What dead letters need of a decoded record besides its position and key: the bytes of those that failed, and why."""
    return [F.when(~F.col("ok"), F.col("value")).alias("value"), F.col("error")]


def _error_class(error: Column) -> Column:
    """Error class: the text before the first colon of a reason."""
    return F.coalesce(F.nullif(F.substring_index(error, ":", 1), F.lit("")), F.lit("UnknownError"))


def _error_message(error: Column) -> Column:
    return F.ltrim(F.substring(error, F.length(F.substring_index(error, ":", 1)) + 2, 1 << 30))


def dead_letters(failed: DataFrame, group: str, failed_at: dt.datetime = DEFAULT_CLOCK,
                 attempts: int = 1) -> DataFrame:
    """Dead letters for failed records.

    ``failed`` needs the record position (topic, partition, offset), the
    original ``key_bytes`` and ``value`` and an ``error`` reason.  Output has
    the dead-letter columns plus ``headers`` holding the eight headers in their
    fixed order.
    """
    clock = utc_seconds_text(F.lit(failed_at).cast("timestamp"))
    out = failed.select(
        F.col("topic").alias("original_topic"),
        F.col("partition").alias("original_partition"),
        F.col("offset").alias("original_offset"),
        F.col("key_bytes").alias("key"),
        F.col("value"),
        _error_class(F.col("error")).alias("error_class"),
        one_line_error(_error_message(F.col("error"))).alias("error_message"),
        clock.alias("failed_at"),
        F.lit(group).alias("consumer_group"),
        F.lit(str(attempts)).alias("attempts"),
    )
    headers = F.array(
        header(DLQ_HEADERS[0], F.col("original_topic")),
        header(DLQ_HEADERS[1], F.col("original_partition").cast("string")),
        header(DLQ_HEADERS[2], F.col("original_offset").cast("string")),
        header(DLQ_HEADERS[3], F.col("error_class")),
        header(DLQ_HEADERS[4], F.col("error_message")),
        header(DLQ_HEADERS[5], F.col("failed_at")),
        header(DLQ_HEADERS[6], F.col("consumer_group")),
        header(DLQ_HEADERS[7], F.col("attempts")),
    )
    return out.withColumn("headers", headers)


def letter_records(letters: DataFrame, topic: str) -> DataFrame:
    """Dead letters as records of a dead-letter topic, each at the position of the record it holds."""
    return topic_records(letters, topic, F.col("original_partition"), F.col("original_offset"),
                         parse_utc_seconds(F.col("failed_at")), F.col("key"), F.col("value"), F.col("headers"))


def read_letters(records: DataFrame) -> DataFrame:
    """Dead letters read back from the records that ``letter_records`` made."""
    def text(name: str) -> Column:
        return last_header_text(F.col("headers"), name)

    cells = [text(DLQ_HEADERS[0]), text(DLQ_HEADERS[1]).cast("int"), text(DLQ_HEADERS[2]).cast("bigint"), F.col("key"),
             F.col("value"), *[text(name) for name in DLQ_HEADERS[3:]]]
    return records.select(*[cell.alias(name) for cell, name in zip(cells, DEAD_LETTER_COLUMNS, strict=True)])


def undecodable(decoded: DataFrame) -> DataFrame:
    """Records whose value is present but does not decode."""
    return decoded.filter(~F.col("ok") & F.col("value").isNotNull())


def null_values(decoded: DataFrame) -> DataFrame:
    """Records with a null value: they decode as nothing and cannot be judged by a rule."""
    return (decoded.filter(F.col("value").isNull())
            .withColumn("error", F.lit("ProcessingError: null value reached the amount rule")))


def dlq_headers(dead: DataFrame) -> DataFrame:
    """Diagnostic headers as typed columns; the last header of a name wins."""
    def text(name: str) -> Column:
        return last_header_text(F.col("headers"), name)

    attempts_bytes = last_header(F.col("headers"), "dlq.attempts")
    attempts_text = text("dlq.attempts")
    attempts_int = attempts_text.try_cast("int")
    unsigned = F.conv(F.hex(attempts_bytes), 16, 10).cast("long")
    signed = F.when(unsigned >= F.lit(1 << 31), unsigned - F.lit(1 << 32)).otherwise(unsigned)
    big_endian = F.when(F.length(attempts_bytes) == 4, signed.cast("int"))
    attempts = (F.when(attempts_bytes.isNull(), F.lit(1))
                .otherwise(F.coalesce(attempts_int, big_endian)))
    failed_text = text("dlq.failed.at")
    return dead.select(
        "topic", "partition", "offset",
        text("dlq.original.topic").alias("original_topic"),
        text("dlq.original.partition").try_cast("int").alias("original_partition"),
        text("dlq.original.offset").try_cast("bigint").alias("original_offset"),
        text("dlq.error.class").alias("error_class"),
        text("dlq.error.message").alias("error_message"),
        failed_text.alias("failed_at_text"),
        parse_utc_seconds(failed_text).alias("failed_at"),
        text("dlq.consumer.group").alias("consumer_group"),
        attempts.cast("int").alias("attempts"),
    )


def replay_plan(dead: DataFrame, target: str | None = None) -> DataFrame:
    """Per dead letter: the topic it would be republished to, or SKIP."""
    original = last_header_text(F.col("headers"), "dlq.original.topic")
    target_topic = F.lit(target) if target is not None else original
    return dead.select(
        "topic", "partition", "offset",
        F.when(target_topic.isNull(), F.lit(SKIP)).otherwise(F.lit(REPLAY)).alias("action"),
        target_topic.cast("string").alias("target_topic"),
        "key", "value",
    )


def pending_records(log: DataFrame, committed: DataFrame, group: str) -> DataFrame:
    """Records at or after the group's committed offset; all records where the group never committed.

    ``committed`` holds one row per (group, topic, partition), so it is as
    small as the topics' partition count; adaptive execution broadcasts it.
    """
    positions = (committed.filter(F.col("consumer_group") == F.lit(group))
                 .select("topic", "partition", "committed").dropDuplicates(["topic", "partition"]))
    return (log.join(positions, ["topic", "partition"], "left")
            .filter(F.col("committed").isNull() | (F.col("offset") >= F.col("committed")))
            .drop("committed"))


def limit_prefix(pending: DataFrame, n: int | None) -> DataFrame:
    """At most ``n`` records that form, per partition, a prefix in offset order.

    Taking the first ``n`` of the global (topic, partition, offset) order does
    that with a bounded top-n per task.
    """
    if n is None:
        return pending
    return pending.orderBy("topic", "partition", "offset").limit(n)


def replay_counts(plan: DataFrame, by: list[str]) -> DataFrame:
    """Replayed, skipped, failed and total per group; a dry run counts would-be replays as replayed."""
    return (plan.groupBy(*by)
            .agg(F.count(F.when(F.col("action") == F.lit(REPLAY), F.lit(1))).alias("replayed"),
                 F.count(F.when(F.col("action") == F.lit(SKIP), F.lit(1))).alias("skipped"))
            .withColumn("failed", F.lit(0).cast("bigint"))
            .withColumn("total", F.col("replayed") + F.col("skipped") + F.col("failed")))


def committed_after_replay(replayed: DataFrame, group: str) -> DataFrame:
    """New committed offsets: highest replayed offset + 1 per partition."""
    return (replayed.groupBy("topic", "partition")
            .agg((F.max("offset") + 1).alias("committed"))
            .select(F.lit(group).alias("consumer_group"), "topic", "partition", "committed"))


def dlq_triage(headers: DataFrame) -> DataFrame:
    """Dead letters by (topic, original topic, error class): counts, attempts and failure span."""
    return (headers.groupBy("topic", "original_topic", "error_class")
            .agg(F.count(F.lit(1)).alias("letters"),
                 F.max("attempts").cast("int").alias("max_attempts"),
                 F.min("failed_at").alias("first_failed"),
                 F.max("failed_at").alias("last_failed"),
                 F.count(F.when(F.col("original_topic").isNull(), F.lit(1))).alias("without_topic")))


# Failures whose cause chain holds a decode error are final; others are retried.
DECODE_ERROR_CLASSES = ["DecodeError", "codec.RecordDecodeException"]
DEFAULT_RETRIES = 2


def consumer_failures(attempts: DataFrame, group: str) -> DataFrame:
    """Deliveries that a consumer group failed to process for good, one row each.

    The attempt with the highest number decides.  A decode error is final at once; any other error is after
    ``1 + DEFAULT_RETRIES`` attempts.  ``raw_value`` is the record's bytes, or those that a decode error carries.
    """
    columns = ["attempt", "failed_at", "key", "value", "causes"]
    last = (attempts.filter(F.col("consumer_group") == F.lit(group)).groupBy("topic", "partition", "offset")
            .agg(F.max_by(F.struct(*columns), "attempt").alias("a")).select("topic", "partition", "offset", "a.*"))
    decode = F.filter("causes", lambda c: c["error_class"].isin(DECODE_ERROR_CLASSES))
    carried = F.filter(decode, lambda c: c["data"].isNotNull())
    return last.filter((F.size(decode) > 0) | (F.col("attempt") > DEFAULT_RETRIES)).select(
        "topic", "partition", "offset", F.col("attempt").cast("int").alias("attempts"), "failed_at", "key",
        F.transform("causes", lambda c: F.struct(c["error_class"].alias("error_class"), c["message"].alias("message")))
        .alias("causes"),
        F.coalesce(F.col("value"), F.get(carried, F.lit(0))["data"]).alias("raw_value"))


def failure_disposition(failures: DataFrame, retries: int = DEFAULT_RETRIES) -> DataFrame:
    """Classify consumer failures by their cause chain.

    ``failures`` has ``causes``: ``array<struct<error_class, message>>`` from
    outermost to deepest, and ``value`` (raw bytes or null).  The reported
    cause is the decode error in the chain if there is one, else the deepest
    cause.  Decode errors are final (no retries); other failures get
    ``retries`` more attempts.  After the last attempt a record with raw bytes
    is dead-lettered and one without is skipped.
    """
    decode_causes = F.filter(F.col("causes"), lambda c: c["error_class"].isin(DECODE_ERROR_CLASSES))
    reported = F.coalesce(F.try_element_at(decode_causes, F.lit(1)), F.try_element_at(F.col("causes"), F.lit(-1)))
    final = F.size(decode_causes) > 0
    return (failures
            .withColumn("reported", reported)
            .withColumn("retryable", ~final)
            .select("*",
                    F.col("reported.error_class").alias("reported_class"),
                    F.col("reported.message").alias("reported_message"),
                    F.when(F.col("retryable"), F.lit(retries)).otherwise(F.lit(0)).alias("retries"),
                    (F.when(F.col("retryable"), F.lit(retries)).otherwise(F.lit(0)) + 1).alias("attempts"),
                    F.when(F.col("value").isNotNull(), F.lit("DEAD_LETTER")).otherwise(F.lit("SKIP"))
                    .alias("disposition"))
            .drop("reported"))
