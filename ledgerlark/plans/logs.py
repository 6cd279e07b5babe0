"""Container log queries and the log-store jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ledgerlark.operators import logs
from ledgerlark.session import ensure_utc, run_folder
from ledgerlark.sources.tables import read_table

DEFAULT_AS_OF = dt.datetime(2026, 3, 11, tzinfo=dt.timezone.utc)

DAY_FILES = 16  # a day's lines go to as many tasks


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, folder, "log_lines")


def write_log_store(entries: DataFrame, path: str, run: int) -> None:
    """Add the entries of one run to the store at ``path``, with one folder per day of ``ts``.

    A run that is repeated replaces its own entries only.
    """
    (entries.withColumn("date", F.to_date("ts"))
     .repartition("date", F.pmod(F.xxhash64("line"), F.lit(DAY_FILES)))
     .write.mode("overwrite").partitionBy("date").parquet(f"{path}/run={run}"))


def read_log_store(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """All entries of a store, none if it is empty; ``schema`` is that of the entries."""
    return spark.read.schema(schema).parquet(path)


def retain_log_store(spark: SparkSession, source: str, target: str, schema: StructType, as_of: dt.datetime,
                     hours: int = 168) -> DataFrame:
    """Copy a log store, keeping only entries inside the retention, and return what is left.

    ``schema`` is that of the entries.  Dates wholly before the cut-off are pruned at planning time and never read; the
    boundary date is filtered row by row.
    """
    cutoff = as_of - dt.timedelta(hours=hours)
    dated = StructType([*schema.fields, StructField("date", DateType())])
    live = (read_log_store(spark, source, dated)
            .filter(F.col("date") >= F.lit(cutoff.date()))
            .filter(F.col("ts") >= F.lit(cutoff).cast("timestamp")))
    write_log_store(live.select(*schema.names), target, 0)
    return read_log_store(spark, target, schema).select(*schema.names)


def log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parse container logs into the labelled store (written partitioned by date) and return its entries."""
    out, entries = f"{run_folder(spark, 'log-store')}/entries", logs.parse_logs(_lines(spark, folder))
    write_log_store(entries, out, 0)
    return read_log_store(spark, out, entries.schema).select("container", "service", "stream", "ingest_ts", "ts",
                                                             "level", "logger", "line")


def service_errors(spark: SparkSession, folder: str) -> DataFrame:
    """ERROR and WARN lines of the payment services."""
    return logs.service_errors(logs.parse_logs(_lines(spark, folder)))


def error_tail(spark: SparkSession, folder: str) -> DataFrame:
    """Last 40 error-like lines per container in the past hour."""
    return logs.error_tail(_lines(spark, folder), DEFAULT_AS_OF)


def log_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Log entries inside the 168-hour retention, after rewriting a date-partitioned copy of the log."""
    run, lines = run_folder(spark, "log-retention"), _lines(spark, folder).dropDuplicates()
    write_log_store(lines, f"{run}/raw", 0)
    return retain_log_store(spark, f"{run}/raw", f"{run}/live", lines.schema, DEFAULT_AS_OF).select(
        "container", "service", "stream", "ts", "line")
