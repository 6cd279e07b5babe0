"""Latency of producer sends over any span, from small hourly summaries.

A summary holds the counts of one stage and hour and a quantile sketch of its latencies.  Sketches merge, so days and
whole periods are answered from the summaries, and sends that have been summarised are never read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Latencies that a sketch keeps at most: ranks are then right within about 0.13 % of the count.
SKETCH_SIZE = 4096
SUMMARY_SCHEMA = "stage string, hour timestamp, sends bigint, acked bigint, latencies binary"


def summarise_hours(sends: DataFrame) -> DataFrame:
    """One summary per stage and UTC hour of sending.

    Acknowledged sends are those with outcome OK and an acknowledgement time; their latency is in milliseconds.
    """
    acked = (F.col("outcome") == "OK") & F.col("acked_at").isNotNull()
    latency = F.when(acked, (F.unix_micros("acked_at") - F.unix_micros("sent_at")) / F.lit(1000.0))
    return sends.groupBy("stage", F.date_trunc("hour", "sent_at").alias("hour")).agg(
        F.count("*").alias("sends"), F.count(latency).alias("acked"),
        F.kll_sketch_agg_double(latency, SKETCH_SIZE).alias("latencies"))


def latency_spans(summaries: DataFrame, target_ms: float) -> DataFrame:
    """Sends, acknowledgements, p50 and p99 by hour, by day and in all; per stage, and for all stages (stage null).

    Summaries of one stage and hour that come from several runs are merged.
    """
    def span(name: str, start: Column) -> Column:
        return F.struct(F.lit(name).alias("span"), start.cast("timestamp").alias("period_start"))

    spans = F.array(span("hour", F.col("hour")), span("day", F.date_trunc("day", "hour")), span("all", F.lit(None)))
    stages = F.array(F.struct(F.lit(True).alias("own"), "stage"),
                     F.struct(F.lit(False).alias("own"), F.lit(None).cast("string").alias("stage")))
    found = (summaries.select(F.explode(spans).alias("s"), stages.alias("stages"), "sends", "acked", "latencies")
             .select("s.*", F.explode("stages").alias("g"), "sends", "acked", "latencies")
             .groupBy("span", "g", "period_start")
             .agg(F.sum("sends").alias("sends"), F.sum("acked").alias("acked"),
                  F.kll_merge_agg_double(F.when(F.col("acked") > 0, F.col("latencies"))).alias("latencies")))

    def quantile(q: float) -> Column:
        return F.when(F.col("acked") > 0, F.kll_sketch_get_quantile_double("latencies", F.lit(q)))

    return found.select("span", "g.stage", "period_start", "sends", "acked", quantile(0.5).alias("p50_ms"),
                        quantile(0.99).alias("p99_ms")).withColumn("meets_target", F.col("p99_ms") < target_ms)
