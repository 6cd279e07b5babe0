"""Typed records from the envelope, and keyed records back into it.

Payloads are UTF-8 JSON.  Decoding goes through Spark's ``VARIANT`` type so
every field's JSON type can be checked exactly (a text amount or a float epoch
is a decode error, not a silent cast), and the whole path stays inside the
JVM.  Nothing is inferred: each record type has a declared schema below.

A record that fails decoding keeps its original bytes and gets a reason in
``error``; later operators route such records to dead letters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlark.functions.text import json_before_end, only_json, valid_text

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("headers", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", T.BinaryType()),
    ]))),
])

POSITION = ["topic", "partition", "offset"]

# Allowed values of the enumerated payload fields, exact case.
TRANSACTION_TYPES = ["DEBIT", "CREDIT", "TRANSFER"]
TRANSACTION_CHANNELS = ["ATM", "POS", "ONLINE", "BRANCH"]
SEVERITIES = ["LOW", "MEDIUM", "HIGH"]
NOTIFICATION_CHANNELS = ["SMS", "EMAIL", "PUSH"]

AMOUNT = T.DecimalType(14, 2)

TRANSACTION_SCHEMA = T.StructType([
    T.StructField("txn_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("amount", AMOUNT),
    T.StructField("currency", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
])

FRAUD_ALERT_SCHEMA = T.StructType([
    T.StructField("alert_id", T.StringType()),
    T.StructField("txn_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("rule_name", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("detected_at", T.TimestampType()),
    T.StructField("details", T.MapType(T.StringType(), T.StringType())),
])

_INTEGRAL = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
_NUMERIC_PATTERN = r"^(DECIMAL\(|BIGINT$|INT$|SMALLINT$|TINYINT$|DOUBLE$|FLOAT$)"


def distinct_records(envelope: DataFrame) -> DataFrame:
    """One row per record position; rows repeating a position are copies."""
    return envelope.dropDuplicates(POSITION)


def _parse_payload(envelope: DataFrame, fields: list[str]) -> DataFrame:
    """Parse each value once and probe each field's JSON type once.

    The parsed variant and the type names are separate projections, so the
    checks and typed reads below reference computed columns instead of
    re-parsing the payload in every branch.  Of a field given twice the last
    value counts.
    """
    envelope.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col("value").cast("string")
    parsed = (envelope.withColumn("__utf8", F.is_valid_utf8(text))
              .withColumn("__parsed", F.when(F.col("__utf8"), json_before_end(text)))
              .withColumn("__v", only_json(F.col("__parsed"))).drop("__parsed"))
    v = F.col("__v")
    probes = [(v.isNotNull() & text.rlike(r"^\s*\{")).alias("__object")]
    probes += [F.schema_of_variant(F.variant_get(v, f"$.{f}", "variant")).alias(f"__t_{f}") for f in fields]
    return parsed.select("*", *probes)


def _read_fields(probed: DataFrame, reads: dict[str, tuple[str, str]]) -> DataFrame:
    """Typed reads ``name -> (field, type)`` of the parsed payload, each computed once."""
    return probed.select("*", *[F.try_variant_get(F.col("__v"), f"$.{field}", dtype).alias(f"__g_{name}")
                                for name, (field, dtype) in reads.items()])


def _t(field: str) -> Column:
    return F.col(f"__t_{field}")


def _get(name: str) -> Column:
    return F.col(f"__g_{name}")


def _is_string(field: str) -> Column:
    return F.coalesce(_t(field) == F.lit("STRING"), F.lit(False))


def _is_enum(field: str, allowed) -> Column:
    return _is_string(field) & F.coalesce(_get(field).isin(allowed), F.lit(False))


def _is_epoch_millis(field: str) -> Column:
    return F.coalesce(_t(field).isin(_INTEGRAL), F.lit(False))


def _is_optional_string(field: str) -> Column:
    return _t(field).isNull() | _t(field).isin("STRING", "VOID")


def _is_optional_string_map(field: str) -> Column:
    as_map = _get(f"{field}_variants")
    all_strings = F.forall(F.map_values(as_map), lambda x: F.schema_of_variant(x) == F.lit("STRING"))
    return (_t(field).isNull() | (_t(field) == F.lit("VOID"))
            | (_t(field).startswith("OBJECT<") & F.coalesce(all_strings, F.lit(False))))


def _is_money(field: str) -> Column:
    """A JSON number with at most two decimals and magnitude under 10^12."""
    exact = _get(f"{field}_exact")
    money = _get(field)
    return F.coalesce(_t(field).rlike(_NUMERIC_PATTERN) & money.isNotNull()
                      & (exact == money.cast("decimal(38,24)")), F.lit(False))


def _first_failure(checks) -> Column:
    """The reason of the first failing check, or null when all pass."""
    expr = None
    for ok, reason in checks:
        cond = ~F.coalesce(ok, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def _envelope_checks():
    return [
        (F.col("value").isNotNull(), "NullValue: record value is null"),
        (F.col("__utf8"), "DecodeError: value is not valid UTF-8"),
        (F.col("__v").isNotNull(), "DecodeError: value is not JSON"),
        (F.col("__object"), "DecodeError: value is not a JSON object"),
    ]


def _decoded_flag() -> Column:
    """``ok``: no check failed.

    The always-true ``spark_partition_id() >= 0`` makes the flag
    non-deterministic, which stops the optimizer from pushing filters on
    ``ok`` (or on the typed columns) below the decode and inlining the whole
    parse into them; the payload is then parsed once per record.
    """
    return F.col("error").isNull() & (F.spark_partition_id() >= F.lit(0))


def _typed(col: Column, name: str) -> Column:
    return F.when(F.col("ok"), col).alias(name)


TRANSACTION_FIELDS = ["txn_id", "account_id", "amount", "currency", "type", "channel", "event_time", "merchant_id",
                      "metadata", "geo_region"]
ALERT_FIELDS = ["alert_id", "txn_id", "account_id", "rule_name", "severity", "detected_at", "details"]

TRANSACTION_READS = {
    "txn_id": ("txn_id", "string"), "account_id": ("account_id", "string"), "amount": ("amount", "decimal(14,2)"),
    "amount_exact": ("amount", "decimal(38,24)"), "currency": ("currency", "string"), "type": ("type", "string"),
    "channel": ("channel", "string"), "merchant_id": ("merchant_id", "string"),
    "event_time": ("event_time", "bigint"), "metadata": ("metadata", "map<string,string>"),
    "metadata_variants": ("metadata", "map<string,variant>"), "geo_region": ("geo_region", "string"),
}
ALERT_READS = {
    "alert_id": ("alert_id", "string"), "txn_id": ("txn_id", "string"), "account_id": ("account_id", "string"),
    "rule_name": ("rule_name", "string"), "severity": ("severity", "string"),
    "detected_at": ("detected_at", "bigint"), "details": ("details", "map<string,string>"),
    "details_variants": ("details", "map<string,variant>"),
}


def decode_transactions(envelope: DataFrame) -> DataFrame:
    """Type every record as a Transaction; bad records keep bytes and a reason.

    Output: position, ``record_ts``, ``key`` (UTF-8 text of the key bytes),
    ``key_bytes``, ``value`` (original bytes), ``ok``, the Transaction columns
    (all null unless ``ok``) and ``error``.
    """
    checks = _envelope_checks() + [
        (_is_string("txn_id"), "DecodeError: txn_id missing or not a string"),
        (_is_string("account_id"), "DecodeError: account_id missing or not a string"),
        (_is_money("amount"), "DecodeError: amount is not a number with two decimals under 10^12"),
        (_is_string("currency"), "DecodeError: currency missing or not a string"),
        (_is_enum("type", TRANSACTION_TYPES), "DecodeError: type is not DEBIT, CREDIT or TRANSFER"),
        (_is_enum("channel", TRANSACTION_CHANNELS), "DecodeError: channel is not ATM, POS, ONLINE or BRANCH"),
        (_is_epoch_millis("event_time"), "DecodeError: event_time is not integer epoch milliseconds"),
        (_is_optional_string("merchant_id"), "DecodeError: merchant_id is not a string"),
        (_is_optional_string_map("metadata"), "DecodeError: metadata is not an object of strings"),
    ]
    probed = _read_fields(_parse_payload(envelope, TRANSACTION_FIELDS), TRANSACTION_READS)
    checked = probed.withColumn("error", _first_failure(checks)).withColumn("ok", _decoded_flag())
    return checked.select(
        "topic", "partition", "offset",
        F.col("timestamp").alias("record_ts"),
        valid_text(F.col("key")).alias("key"),
        F.col("key").alias("key_bytes"),
        "value", "ok",
        _typed(_get("txn_id"), "txn_id"),
        _typed(_get("account_id"), "account_id"),
        _typed(_get("amount"), "amount"),
        _typed(_get("currency"), "currency"),
        _typed(_get("type"), "type"),
        _typed(_get("channel"), "channel"),
        _typed(_get("merchant_id"), "merchant_id"),
        _typed(F.timestamp_millis(_get("event_time")), "event_time"),
        _typed(_get("metadata"), "metadata"),
        _typed(_t("geo_region").isNotNull(), "has_geo_region"),
        _typed(_get("geo_region"), "geo_region"),
        "error",
    )


def decode_alerts(envelope: DataFrame) -> DataFrame:
    """Type every record as a FraudAlert; bad records keep bytes and a reason."""
    checks = _envelope_checks() + [
        (_is_string("alert_id"), "DecodeError: alert_id missing or not a string"),
        (_is_string("txn_id"), "DecodeError: txn_id missing or not a string"),
        (_is_string("account_id"), "DecodeError: account_id missing or not a string"),
        (_is_string("rule_name"), "DecodeError: rule_name missing or not a string"),
        (_is_enum("severity", SEVERITIES), "DecodeError: severity is not LOW, MEDIUM or HIGH"),
        (_is_epoch_millis("detected_at"), "DecodeError: detected_at is not integer epoch milliseconds"),
        (_is_optional_string_map("details"), "DecodeError: details is not an object of strings"),
    ]
    probed = _read_fields(_parse_payload(envelope, ALERT_FIELDS), ALERT_READS)
    checked = probed.withColumn("error", _first_failure(checks)).withColumn("ok", _decoded_flag())
    return checked.select(
        "topic", "partition", "offset",
        F.col("timestamp").alias("record_ts"),
        valid_text(F.col("key")).alias("key"),
        F.col("key").alias("key_bytes"),
        "value", "ok",
        _typed(_get("alert_id"), "alert_id"),
        _typed(_get("txn_id"), "txn_id"),
        _typed(_get("account_id"), "account_id"),
        _typed(_get("rule_name"), "rule_name"),
        _typed(_get("severity"), "severity"),
        _typed(F.timestamp_millis(_get("detected_at")), "detected_at"),
        _typed(_get("details"), "details"),
        "error",
    )


def decode_notifications(envelope: DataFrame) -> DataFrame:
    """Type every record as a Notification; bad records keep bytes and a reason."""
    texts = ["notification_id", "customer_id", "alert_id", "channel"]
    checks = _envelope_checks() + [
        (_is_string(name), f"DecodeError: {name} missing or not a string") for name in texts[:3]] + [
        (_is_enum("channel", NOTIFICATION_CHANNELS), "DecodeError: channel is not SMS, EMAIL or PUSH"),
        (_is_epoch_millis("created_at"), "DecodeError: created_at is not integer epoch milliseconds")]
    reads = {name: (name, "string") for name in texts} | {"created_at": ("created_at", "bigint")}
    probed = _read_fields(_parse_payload(envelope, list(reads)), reads)
    checked = probed.withColumn("error", _first_failure(checks)).withColumn("ok", _decoded_flag())
    return checked.select("topic", "partition", "offset", "key", "value", "ok",
                          *[_typed(_get(name), name) for name in texts],
                          _typed(F.timestamp_millis(_get("created_at")), "created_at"), "error")


def geo_region(default: str = "unknown") -> Column:
    """The region of a decoded transaction; payloads written before the field existed take the default."""
    return F.when(F.col("has_geo_region"), F.col("geo_region")).otherwise(F.lit(default))


def read_with_defaults(decoded: DataFrame, default_geo_region: str = "unknown") -> DataFrame:
    """Read mixed producer versions into the newer reader schema.

    The newer schema adds ``geo_region`` with a default.  A payload that has
    the field keeps its value (an explicit null stays null); one without it
    takes the default.  Fields the reader does not know are dropped, and a
    missing required field is a decode error.  ``version`` is 2 when the
    payload carries the field, 1 when it decodes without it, null otherwise.
    """
    has = F.col("has_geo_region")
    return decoded.select(
        "topic", "partition", "offset", "ok", "txn_id",
        F.when(F.col("ok"), geo_region(default_geo_region)).alias("geo_region"),
        F.when(F.col("ok") & has, F.lit(2)).when(F.col("ok"), F.lit(1)).cast("int").alias("version"),
    )


def alert_json(alert: DataFrame) -> Column:
    """FraudAlert as JSON text; ``detected_at`` as integer epoch milliseconds."""
    return F.to_json(F.struct(
        F.col("alert_id"), F.col("txn_id"), F.col("account_id"), F.col("rule_name"),
        F.col("severity"), F.unix_millis(F.col("detected_at")).alias("detected_at"),
        F.col("details"),
    ), {"ignoreNullFields": "false"})


def topic_records(rows: DataFrame, topic: str, partition: Column, offset: Column, timestamp: Column, key: Column,
                  value: Column, headers: Column | None = None) -> DataFrame:
    """Rows as records in the layout of topic logs, one record each."""
    cells = [F.lit(topic), partition, offset, timestamp, key, value, F.lit(None) if headers is None else headers]
    return rows.select(*[cell.cast(field.dataType).alias(field.name)
                         for cell, field in zip(cells, ENVELOPE_SCHEMA.fields, strict=True)])


def encode_alert_records(alerts: DataFrame, topic: str) -> DataFrame:
    """Keyed sink records for alerts: JSON value keyed by the input record's key bytes."""
    return alerts.select(
        "partition", "offset", "rule_name",
        F.lit(topic).alias("topic"),
        F.col("key_bytes").alias("key"),
        alert_json(alerts).alias("value"),
    )
