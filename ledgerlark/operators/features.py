"""What was known about an account just before each of its transactions, as training rows for a fraud model.

A history holds the account's transactions at strictly earlier event times, so nothing later ever changes a row.  Most
accounts have few transactions a week: theirs are brought together once, and each looks back over its spans.

For busy accounts, counts over a trailing span are the difference of two running totals, which takes one pass over the
points in time, however many transactions a span holds.  Running totals are made in pieces of bounded time and then joined
up, so a busy account is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS
PIECE_MS = HOUR_MS
BUSY = 1000  # transactions in a week; looking back over more of them takes longer than running totals

FEATURE_COLUMNS = ["txn_id", "account_id", "event_time", "amount", "txns_1h", "txns_24h", "txns_7d", "amount_24h",
                   "merchants_7d", "ms_since_last", "new_merchant", "alerted"]


def totals_before(points: DataFrame, keys: list[str], sums: list[str] = (), latest: list[str] = (),
                  piece_ms: int = PIECE_MS) -> DataFrame:
    """Replace the named columns by their sum or maximum over the points of equal ``keys`` with a smaller ``at``.

    Sums of nothing are 0 and maxima null.
    """
    figures = {c: F.sum for c in sums} | {c: F.max for c in latest}
    points = points.withColumn("piece", F.floor(F.col("at") / F.lit(piece_ms)))
    earlier = Window.partitionBy(*keys).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (points.groupBy(*keys, "piece").agg(*[f(c).alias(c) for c, f in figures.items()])
              .select(*keys, "piece", *[f(c).over(earlier).alias(f"{c}_earlier") for c, f in figures.items()]))
    within = Window.partitionBy(*keys, "piece").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)

    def joined_up(name: str) -> Column:
        parts = [F.col(f"{name}_within"), F.col(f"{name}_earlier")]
        if name in latest:
            return F.greatest(*parts)
        return F.coalesce(parts[0], F.lit(0)) + F.coalesce(parts[1], F.lit(0))

    return (points.select("*", *[f(c).over(within).alias(f"{c}_within") for c, f in figures.items()])
            .join(pieces, [*keys, "piece"])
            .select(*[c for c in points.columns if c not in figures and c != "piece"],
                    *[joined_up(c).alias(c) for c in figures]))


def _with_span_starts(moments: DataFrame, spans: list[int], **nothing: Column) -> DataFrame:
    """Each moment, and a point without transactions at the start of each span that ends there."""
    starts = (moments.withColumn("moment", F.col("at")).withColumn("span", F.explode(F.array(*map(F.lit, spans))))
              .withColumn("at", F.col("at") - F.col("span")))
    for name, value in nothing.items():
        starts = starts.withColumn(name, value)
    return moments.withColumn("moment", F.col("at")).withColumn("span", F.lit(0)).unionByName(starts)


def _over(name: str, span: int) -> Column:
    """A total at the moment less that at the start of the span."""
    return F.max(F.when(F.col("span") == 0, F.col(name))) - F.max(F.when(F.col("span") == span, F.col(name)))


def looked_back(txns: DataFrame) -> DataFrame:
    """``txns`` with the history columns, each from the rows before it; they move between tasks once, by account."""
    def before(span: int | None, *keys: str) -> WindowSpec:
        start = Window.unboundedPreceding if span is None else -span
        return Window.partitionBy("account_id", *keys).orderBy("at").rangeBetween(start, -1)

    return txns.select(
        "txn_id", "account_id", "event_time", "amount",
        F.count("*").over(before(HOUR_MS)).alias("txns_1h"), F.count("*").over(before(DAY_MS)).alias("txns_24h"),
        F.count("*").over(before(WEEK_MS)).alias("txns_7d"),
        F.coalesce(F.sum("amount").over(before(DAY_MS, "currency")), F.lit(0)).cast("decimal(24,2)").alias("amount_24h"),
        F.size(F.collect_set("merchant_id").over(before(WEEK_MS))).cast("bigint").alias("merchants_7d"),
        (F.col("at") - F.max("at").over(before(None))).alias("ms_since_last"),
        (F.col("merchant_id").isNotNull() & (F.count("*").over(before(None, "merchant_id")) == 0)).alias("new_merchant"))


def totalled(txns: DataFrame, piece_ms: int = PIECE_MS) -> DataFrame:
    """``txns`` with the history columns, from running totals over pieces of time."""
    shop = ["account_id", "merchant_id"]
    # A merchant counts from each visit on until a week later or the next visit, whichever is first.
    visits = totals_before(txns.where(F.col("merchant_id").isNotNull()).select(*shop, "at").distinct()
                           .withColumn("visited", F.col("at")), shop, latest=["visited"], piece_ms=piece_ms)
    came = F.struct("at", F.lit(1).alias("merchants"))
    went = F.struct(F.least("at", F.col("visited") + WEEK_MS).alias("at"), F.lit(-1).alias("merchants"))
    shops = (visits.select("account_id", F.inline(F.when(F.col("visited").isNull(), F.array(came))
                                                  .otherwise(F.array(came, went))))
             .unionByName(visits.groupBy(*shop).agg((F.max("at") + WEEK_MS).alias("at"))
                          .select("account_id", "at", F.lit(-1).alias("merchants"))))

    none = F.lit(None).cast("bigint")
    moments = (txns.groupBy("account_id", "at").agg(F.count("*").alias("txns")).withColumn("last", F.col("at")))
    points = (_with_span_starts(moments, [HOUR_MS, DAY_MS, WEEK_MS], txns=F.lit(0).cast("bigint"), last=none)
              .withColumn("merchants", F.lit(0))
              .unionByName(shops, allowMissingColumns=True))
    known = (totals_before(points, ["account_id"], ["txns", "merchants"], ["last"], piece_ms)
             .where(F.col("moment").isNotNull()).groupBy("account_id", F.col("moment").alias("at"))
             .agg(_over("txns", HOUR_MS).alias("txns_1h"), _over("txns", DAY_MS).alias("txns_24h"),
                  _over("txns", WEEK_MS).alias("txns_7d"),
                  F.max(F.when(F.col("span") == 0, F.col("merchants"))).alias("merchants_7d"),
                  F.max(F.when(F.col("span") == 0, F.col("last"))).alias("last")))

    purse = ["account_id", "currency"]
    spent = txns.groupBy(*purse, "at").agg(F.sum("amount").alias("spent"))
    spent = (totals_before(_with_span_starts(spent, [DAY_MS], spent=F.lit(0).cast("decimal(24,2)")), purse, ["spent"],
                           piece_ms=piece_ms)
             .groupBy(*purse, F.col("moment").alias("at"))
             .agg(_over("spent", DAY_MS).cast("decimal(24,2)").alias("amount_24h")))

    return (txns.join(known, ["account_id", "at"]).join(spent, [*purse, "at"])
            .join(visits, [*shop, "at"], "left")
            .withColumn("ms_since_last", F.col("at") - F.col("last"))
            .withColumn("new_merchant", F.col("merchant_id").isNotNull() & F.col("visited").isNull())
            .select(*[c for c in FEATURE_COLUMNS if c != "alerted"]))


def transaction_features(transactions: DataFrame, alerted: DataFrame, piece_ms: int = PIECE_MS,
                         busy: int = BUSY) -> DataFrame:
    """One row per transaction with its account's history before it.

    ``transactions`` has one row per ``txn_id`` with account_id, event_time, amount, currency and merchant_id; only the
    last may be null.  ``alerted`` has the ``txn_id`` of each alert, repeats allowed.  Accounts with more than ``busy``
    transactions in some week are spread over many tasks; the rows are the same for every ``busy`` and ``piece_ms``.
    """
    txns = transactions.withColumn("at", F.unix_millis("event_time"))
    # At most one account for every ``busy`` transactions, so the list stays small beside them.
    crowded = F.broadcast(txns.groupBy("account_id", F.floor(F.col("at") / F.lit(WEEK_MS))).agg(F.count("*").alias("n"))
                          .where(F.col("n") > busy).select("account_id").distinct())
    known = (looked_back(txns.join(crowded, "account_id", "left_anti"))
             .unionByName(totalled(txns.join(crowded, "account_id", "left_semi"), piece_ms)))
    return (known.join(alerted.select("txn_id", F.lit(True).alias("alerted")).distinct(), "txn_id", "left")
            .withColumn("alerted", F.coalesce("alerted", F.lit(False)))
            .select(*FEATURE_COLUMNS))
