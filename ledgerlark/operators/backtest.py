"""What the fraud rules would have flagged with other settings."""

from __future__ import annotations

from decimal import Decimal
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlark.operators.rules import AMOUNT_RULE, VELOCITY_RULE
from ledgerlark.operators.velocity import velocity_flags

THRESHOLDS = (1000, 10000, 20000, 40000)
LIMITS = (3, 5, 10)
WINDOWS_S = (30, 60, 300)
FLAGGED = ["alerts", "high_alerts", "transactions", "accounts"]


def _flagged(hits: DataFrame, by: list[str]) -> DataFrame:
    return hits.groupBy(*by).agg(
        F.count(F.lit(1)).alias("alerts"), F.count_if("high").alias("high_alerts"),
        F.countDistinct("txn_id").alias("transactions"), F.countDistinct("account_id").alias("accounts"))


def backtest(transactions: DataFrame, thresholds=THRESHOLDS, limits=LIMITS, windows_s=WINDOWS_S) -> DataFrame:
    """Alerts, transactions and accounts flagged by each threshold, and by each velocity limit and window.

    ``transactions`` are decoded records, one per position, with ``key``, ``t_ms``, ``txn_id``, ``account_id`` and
    ``amount``.  Every setting gives a row.  The history that the velocity rule keeps does not depend on the limit, so
    one scan per window serves all limits.
    """
    spark = transactions.sparkSession
    amounts = spark.createDataFrame([(Decimal(t),) for t in thresholds], "threshold decimal(14,2)")
    levels = F.array(*[F.lit(Decimal(t)).cast("decimal(14,2)") for t in thresholds])
    above = transactions.select("txn_id", "account_id", "amount", F.explode(
        F.filter(levels, lambda level: F.col("amount") > level)).alias("threshold"))
    by_amount = _flagged(above.withColumn("high", F.col("amount") > F.col("threshold") * 2), ["threshold"])

    keyed = transactions.filter(F.col("key").isNotNull()).select(
        "key", "partition", "offset", "t_ms", "txn_id", "account_id")
    pairs = spark.createDataFrame(list(product(limits, windows_s)), "velocity_limit int, window_seconds int")
    fired = None
    for seconds in windows_s:
        flags = velocity_flags(keyed, seconds * 1000, sizes=limits).select(
            F.col("history_size").alias("velocity_limit"), F.lit(seconds).alias("window_seconds"), "txn_id",
            "account_id", F.lit(False).alias("high"))
        fired = flags if fired is None else fired.unionByName(flags)
    by_velocity = _flagged(fired, ["velocity_limit", "window_seconds"])

    rows = (amounts.join(by_amount, "threshold", "left").withColumn("rule_name", F.lit(AMOUNT_RULE))
            .unionByName(pairs.join(by_velocity, ["velocity_limit", "window_seconds"], "left")
                         .withColumn("rule_name", F.lit(VELOCITY_RULE)), allowMissingColumns=True))
    return rows.select("rule_name", "threshold", "velocity_limit", "window_seconds",
                       *[F.coalesce(c, F.lit(0)).alias(c) for c in FLAGGED])
