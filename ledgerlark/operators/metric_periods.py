"""Metrics kept beyond their retention as one summary per series and five minutes.

Each run summarises the samples that came since the last one.  A summary keeps its first and last sample, so the step of
a counter from one run, or one period, to the next is worked out from summaries alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlark.functions.series import series_name

PERIOD = "5 minutes"
SAMPLE = "struct<ts: timestamp, value: double>"
SUMMARY_SCHEMA = (f"series string, period_start timestamp, samples bigint, min_value double, max_value double, "
                  f"total double, first {SAMPLE}, last {SAMPLE}, increase double")


def _step(value: Column, before: Column) -> Column:
    """How much a counter grew between two samples; a drop is a reset, and no earlier sample is no step."""
    return F.when(before.isNull(), 0.0).when(value < before, value).otherwise(value - before)


def summarise_samples(samples: DataFrame) -> DataFrame:
    """One summary per series and period of the given samples.

    Of samples at the same time the largest value counts; NaN is no sample.
    """
    distinct = (samples.where(~F.isnan("value"))
                .groupBy(series_name(F.col("metric"), F.col("labels")).alias("series"), "ts")
                .agg(F.max("value").alias("value"))
                .withColumn("period_start", F.window("ts", PERIOD)["start"]))
    before = F.lag("value").over(Window.partitionBy("series", "period_start").orderBy("ts"))
    return (distinct.withColumn("step", _step(F.col("value"), before)).groupBy("series", "period_start")
            .agg(F.count("*").alias("samples"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
                 F.sum("value").alias("total"), F.min(F.struct("ts", "value")).alias("first"),
                 F.max(F.struct("ts", "value")).alias("last"), F.sum("step").alias("increase")))


def metric_periods(summaries: DataFrame) -> DataFrame:
    """The history by series and period, from the summaries of all runs; runs may have cut a period anywhere."""
    before = F.lag("last.value").over(Window.partitionBy("series").orderBy("first.ts"))
    return (summaries.withColumn("increase", F.col("increase") + _step(F.col("first.value"), before))
            .groupBy("series", "period_start")
            .agg(F.sum("samples").alias("samples"), F.min("min_value").alias("min_value"),
                 F.max("max_value").alias("max_value"), (F.sum("total") / F.sum("samples")).alias("mean_value"),
                 F.max("last")["value"].alias("last_value"), F.sum("increase").alias("increase")))
