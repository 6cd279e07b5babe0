"""Idempotent batch sinks.

Each batch writes a folder ``batch_id=<n>`` of its own, so rerunning a batch
replaces exactly its own rows, even if it now has none.  Tables keyed by a record position can be
read with ``read_keyed`` to collapse a record delivered again in a later
batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write (or rewrite) the rows of one batch under ``<path>/batch_id=<batch_id>``."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={int(batch_id)}")


def has_table(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table exists at ``path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def complete_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the table versions ``<path>/v=<n>`` whose write has finished, in order."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    folders = [status.getPath() for status in fs.listStatus(root)]
    return sorted(int(f.getName()[2:]) for f in folders
                  if f.getName().startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(f, "_SUCCESS")))


def read_sink(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """All committed batches of a sink; empty if none was written yet or none had rows."""
    found = spark.read.schema(schema).parquet(path) if has_table(spark, path) else None
    if found is None or not found.inputFiles():
        return spark.createDataFrame([], schema)
    return found


def read_keyed(spark: SparkSession, path: str, key: list[str], schema: str | StructType) -> DataFrame:
    """A sink as a table keyed by ``key``: a row written again in a later batch counts once."""
    return read_sink(spark, path, schema).drop("batch_id").dropDuplicates(key)
