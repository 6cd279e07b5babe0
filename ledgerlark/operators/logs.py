"""Container log lines: labelled store, error panels and the diagnostics tail.

Lines are JSON objects from the payment services (``timestamp``, ``level``,
``logger_name``, ...) or plain text.  Parsing goes through ``VARIANT`` so a
line that is not a JSON object simply has no fields.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlark.functions.text import json_before_end, only_json
from ledgerlark.operators.topk import top_k_per_group

PAYMENT_SERVICES = ["txn-producer", "fraud-detector", "notifier"]
# Services whose containers are included in the diagnostics bundle.
DIAGNOSTIC_SERVICES = ["kafka-1", "kafka-2", "kafka-3", "schema-registry", "connect", "txn-producer",
                       "fraud-detector", "notifier"]
ERROR_WORDS = r"(?i)(error|exception|fatal)"
RFC3339 = r"^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$"


def _rfc3339(text: F.Column) -> F.Column:
    """RFC 3339 text with any fraction, cut to microseconds; null when invalid."""
    m = F.regexp_extract(text, r"^(\d{4}-\d{2}-\d{2})[Tt ](\d{2}:\d{2}:\d{2})(?:\.(\d+))?([Zz]|[+-]\d{2}:\d{2})$", 0)
    date = F.regexp_extract(text, r"^(\d{4}-\d{2}-\d{2})", 1)
    clock = F.regexp_extract(text, r"^\d{4}-\d{2}-\d{2}[Tt ](\d{2}:\d{2}:\d{2})", 1)
    frac = F.rpad(F.substring(F.regexp_extract(text, r":\d{2}\.(\d+)", 1), 1, 6), 6, "0")
    zone = F.regexp_extract(text, r"([Zz]|[+-]\d{2}:\d{2})$", 1)
    zone = F.when(F.upper(zone) == F.lit("Z"), F.lit("+00:00")).otherwise(zone)
    normal = F.concat(date, F.lit("T"), clock, F.lit("."), frac, zone)
    parsed = F.try_to_timestamp(normal, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
    return F.when(text.isNotNull() & (F.length(m) > 0), parsed)


def parse_logs(lines: DataFrame) -> DataFrame:
    """Labelled log entries, one per distinct line row.

    The container loses one leading '/'.  For JSON object lines, level and
    logger are the ``level`` and ``logger_name`` strings and ``ts`` is the
    ``timestamp`` field; a missing or invalid timestamp, and every plain
    line, keeps the ingest time.
    """
    lines = (lines.dropDuplicates().withColumn("whole", json_before_end(F.col("line")))
             .withColumn("parsed", only_json(F.col("whole"))).drop("whole"))
    v = F.col("parsed")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))

    def string_field(name: str) -> F.Column:
        kind = F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))
        return F.when(is_object & (kind == F.lit("STRING")), F.variant_get(v, f"$.{name}", "string"))

    event_ts = _rfc3339(string_field("timestamp"))
    return (lines
            .select(F.regexp_replace("container", "^/", "").alias("container"), "service", "stream",
                    F.col("ts").alias("ingest_ts"),
                    F.coalesce(event_ts, F.col("ts")).alias("ts"),
                    string_field("level").alias("level"),
                    string_field("logger_name").alias("logger"),
                    "line"))


def service_errors(entries: DataFrame) -> DataFrame:
    """ERROR and WARN entries of the payment services (case-sensitive)."""
    return (entries.filter(F.col("service").isin(PAYMENT_SERVICES) & F.col("level").isin("ERROR", "WARN"))
            .select("container", "service", "ts", "level", "logger", "line"))


def error_tail(lines: DataFrame, as_of: dt.datetime, since_minutes: int = 60, k: int = 40) -> DataFrame:
    """The last ``k`` error-like lines per container in the hour before ``as_of``."""
    end = F.lit(as_of).cast("timestamp")
    recent = (lines.filter(F.col("service").isin(DIAGNOSTIC_SERVICES)
                           & (F.col("ts") >= end - F.make_dt_interval(mins=F.lit(since_minutes)))
                           & (F.col("ts") <= end)
                           & F.col("line").rlike(ERROR_WORDS))
              .dropDuplicates())
    ranked = top_k_per_group(recent, ["container"], [F.col("ts").desc(), F.col("line").asc()], k,
                             salt_cols=["line", "ts"])
    return ranked.select("container", "service", F.col("rank").cast("int"), "ts", "line")


def log_retention(lines: DataFrame, as_of: dt.datetime, hours: int = 168) -> DataFrame:
    """Entries whose ingest time is within ``hours`` before ``as_of`` (later ones kept)."""
    cutoff = F.lit(as_of).cast("timestamp") - F.make_dt_interval(hours=F.lit(hours))
    return lines.filter(F.col("ts") >= cutoff).dropDuplicates()
