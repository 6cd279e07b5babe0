"""Stream sources and query running."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlark.sources.records import ENVELOPE_SCHEMA


SLICE_PIECES = 8  # of each topic partition's part of a slice, written and read by tasks of their own


def stage_log_slices(log: DataFrame, path: str, slices: int, first: int = 0, count: int | None = None) -> None:
    """Write a topic log as numbered slices of several files.

    Records are cut into ``slices`` slices by offset range within their
    partition, so each partition is streamed in offset order.  Slices
    ``first`` to ``first + count - 1`` are written (all by default) as
    ``slice=<n>`` folders, letting a caller release the log in steps.
    """
    bounds = log.groupBy("topic", "partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    share = (F.col("offset") - F.col("lo")) / (F.col("hi") - F.col("lo") + F.lit(1))
    sliced = (log.join(bounds, ["topic", "partition"])
              .withColumn("slice", F.floor(share * F.lit(slices)).cast("int"))
              .withColumn("piece", F.floor(share * F.lit(slices * SLICE_PIECES)).cast("int"))
              .drop("lo", "hi"))
    last = slices if count is None else first + count
    (sliced.filter((F.col("slice") >= F.lit(first)) & (F.col("slice") < F.lit(last)))
     .repartition("slice", "topic", "partition", "piece").sortWithinPartitions("slice", "topic", "partition", "offset")
     .drop("piece")
     .write.mode("append").partitionBy("slice").parquet(path))


def envelope_stream(spark: SparkSession, path: str) -> DataFrame:
    """Envelope records of a folder read as a stream.

    All files that a trigger finds make one micro-batch, read by many tasks.  What is added to the folder at once should
    go on from the offsets before it; each file holds its records in offset order.
    """
    schema = T.StructType(list(ENVELOPE_SCHEMA.fields) + [T.StructField("slice", T.IntegerType())])
    return spark.readStream.schema(schema).parquet(path).drop("slice")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
