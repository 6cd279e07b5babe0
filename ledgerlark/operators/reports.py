"""Producer delivery, load-test and soak-test reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LATENCY_TARGET_MS = 200.0
# Relative rank accuracy of the p99 sketch is 1 / this value.
P99_ACCURACY = 100_000


def delivery_reconciliation(sends: DataFrame, received: DataFrame) -> DataFrame:
    """Lost, duplicated and unexpected transactions.

    ``sends`` are producer send attempts; ``received`` are decoded log
    records, one per position.  Classes are taken in order: lost (sent, never
    received), duplicated (received more than once), unexpected (received,
    never sent).  Transactions received once and sent are fine and omitted.
    """
    sent = (sends.filter(F.col("outcome") == F.lit("OK")).groupBy("txn_id")
            .agg(F.count(F.lit(1)).alias("sent")))
    got = received.groupBy("txn_id").agg(F.count(F.lit(1)).alias("received"))
    both = sent.join(got, "txn_id", "full_outer").select(
        "txn_id", F.coalesce("sent", F.lit(0)).alias("sent"), F.coalesce("received", F.lit(0)).alias("received"))
    status = (F.when((F.col("sent") > 0) & (F.col("received") == 0), F.lit("lost"))
              .when(F.col("received") > 1, F.lit("duplicated"))
              .when((F.col("sent") == 0) & (F.col("received") > 0), F.lit("unexpected")))
    return both.withColumn("status", status).filter(F.col("status").isNotNull())


def delivery_counters(sends: DataFrame) -> DataFrame:
    """Sends that succeeded and failed per UTC minute, with running totals.

    The running sums work on the per-minute aggregate, whose size is bounded
    by the time span covered (one row per minute), not by the send volume.
    """
    per_minute = (sends.groupBy(F.date_trunc("minute", F.col("sent_at")).alias("minute"))
                  .agg(F.count(F.when(F.col("outcome") == F.lit("OK"), F.lit(1))).alias("ok"),
                       F.count(F.when(F.col("outcome") == F.lit("FAILED"), F.lit(1))).alias("failed")))
    running = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_minute.select("minute", "ok", "failed", F.sum("ok").over(running).alias("ok_total"),
                             F.sum("failed").over(running).alias("failed_total"))


def staged_load_report(sends: DataFrame, target_ms: float = LATENCY_TARGET_MS) -> DataFrame:
    """Per load stage: sends, acknowledged sends, span, throughput and p99 latency against the target."""
    acked = F.col("outcome") == F.lit("OK")
    latency_ms = F.when(acked, (F.unix_micros("acked_at") - F.unix_micros("sent_at")) / F.lit(1000.0))
    out = (sends.groupBy("stage")
           .agg(F.count(F.lit(1)).alias("sends"),
                F.count(F.when(acked, F.lit(1))).alias("acked"),
                ((F.unix_micros(F.max("sent_at")) - F.unix_micros(F.min("sent_at"))) / F.lit(1e6)).alias("span_s"),
                F.percentile_approx(latency_ms, 0.99, P99_ACCURACY).alias("p99_ms")))
    return out.select(
        "stage", "sends", "acked", "span_s",
        F.when(F.col("span_s") > 0, F.col("acked") / F.col("span_s")).alias("throughput"),
        F.col("p99_ms").cast("double").alias("p99_ms"),
        (F.col("p99_ms") < F.lit(target_ms)).alias("meets_target"),
    )


def daily_fraud_report(transactions: DataFrame, flagged: DataFrame) -> DataFrame:
    """Transactions, amounts and what the fraud rules flagged, by day, channel and currency.

    ``transactions`` has one row per transaction, ``flagged`` the ids of those with an alert.  Subtotals have a null
    channel, those of all days a null date as well.  Amounts of different currencies are never added.
    """
    rows = transactions.join(flagged.select("txn_id", F.lit(True).alias("alert")).distinct(), "txn_id", "left")
    hit = F.col("alert").isNotNull()
    money = "decimal(24,2)"
    groups = [["event_date", "channel", "currency"], ["event_date", "currency"], ["currency"]]
    return rows.groupingSets(groups, "event_date", "channel", "currency").agg(
        F.count("*").alias("transactions"), F.sum("amount").cast(money).alias("amount"),
        F.count(F.when(hit, F.lit(1))).alias("flagged"),
        F.coalesce(F.sum(F.when(hit, F.col("amount"))), F.lit(0)).cast(money).alias("flagged_amount"),
        F.countDistinct(F.when(hit, F.col("account_id"))).alias("flagged_accounts"))


# Readings such as 5d or NaN, which a cast takes for numbers, are not.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
SOAK_METRICS = ["notifier_heap_mb", "broker_log_gb", "notifier_lag"]


def soak_drift_report(samples: DataFrame, warmup_minutes: int = 30) -> DataFrame:
    """Per run and metric, the trend after warm-up; missing readings (NA, empty, not numbers) are ignored."""
    parsed = samples.withColumn(
        "t", F.when(F.col("timestamp").rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"),
                    F.try_to_timestamp(F.col("timestamp"), F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'"))))
    t0 = parsed.groupBy("run").agg(F.min("t").alias("t0"))
    after = (parsed.join(t0, "run")
             .filter(F.col("t") >= F.col("t0") + F.make_dt_interval(mins=F.lit(warmup_minutes))))
    stack = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("raw")) for m in SOAK_METRICS]))
    long = after.select("run", "t", "t0", stack.alias("m")).select(
        "run", "t", "t0", "m.metric",
        F.when(F.col("m.raw").rlike(NUMBER), F.col("m.raw").try_cast("double")).alias("value"))
    hours = (F.unix_micros("t") - F.unix_micros("t0")) / F.lit(3.6e9)
    readings = long.withColumn("value", F.when(~F.isnan("value") & ~F.col("value").isin(float("inf"), float("-inf")),
                                               F.col("value"))).withColumn("h", hours)
    stats = (readings.groupBy("run", "metric")
             .agg(F.count("value").alias("n"),
                  F.regr_slope("value", F.when(F.col("value").isNotNull(), F.col("h"))).alias("slope"),
                  F.avg("value").alias("mean"),
                  F.min_by("value", F.when(F.col("value").isNotNull(), F.col("t"))).alias("first"),
                  F.max_by("value", F.when(F.col("value").isNotNull(), F.col("t"))).alias("last")))
    runs = samples.select("run").distinct()
    names = F.explode(F.array(*[F.lit(m) for m in SOAK_METRICS])).alias("metric")
    grid = runs.select("run", names)
    return (grid.join(stats, ["run", "metric"], "left")
            .select("run", "metric", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    F.when(F.col("n") >= 2, F.col("slope")).alias("slope_per_hour"),
                    "mean", "first", "last"))


# Reference SQL (DuckDB dialect) for the per-minute delivery counters.
DELIVERY_COUNTERS_SQL = """
WITH m AS (
  SELECT date_trunc('minute', sent_at) AS minute,
         count(*) FILTER (WHERE outcome = 'OK') AS ok,
         count(*) FILTER (WHERE outcome = 'FAILED') AS failed
  FROM producer_sends GROUP BY 1
)
SELECT minute, ok, failed,
       CAST(sum(ok) OVER (ORDER BY minute) AS BIGINT) AS ok_total,
       CAST(sum(failed) OVER (ORDER BY minute) AS BIGINT) AS failed_total
FROM m
"""
