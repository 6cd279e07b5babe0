"""Account versions over time, and the state an account was in when a transaction arrived.

One account may carry a large share of all events, so nothing is ordered per account alone: rows are ordered within
an account's pieces of bounded span, and one summary row per piece carries what the later pieces need to know.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlark.operators.changelog import ACCOUNT_COLUMNS, UPSERT_OPS, change_events

POSITION_SPAN = 100_000  # change positions in one piece
TIME_SPAN_S = 60  # seconds of events and transactions in one piece
SNAPSHOT_PIECE = -(1 << 63)
MISSING = "MISSING"
BLOCKED_STATES = ["FROZEN", "CLOSED", MISSING]


def account_history(snapshot: DataFrame, changes: DataFrame, span: int = POSITION_SPAN) -> DataFrame:
    """Every version of every account, with the change positions and times between which it was valid.

    The snapshot row is an account's first version, and each create or update starts another.  The account's next
    event ends a version; a delete starts none, and numbering goes on after it.
    """
    images = [F.col(f"after.{c}").alias(c) for c in ACCOUNT_COLUMNS[1:]]
    events = change_events(changes).filter(F.col("account").isNotNull()).select(
        F.col("account").alias("account_id"), F.floor(F.col("position") / span).cast("long").alias("piece"),
        "position", "ts", F.col("op").isin(UPSERT_OPS).cast("int").alias("starts"), *images)
    first = snapshot.select("account_id", F.lit(SNAPSHOT_PIECE).alias("piece"),
                            F.lit(None).cast("bigint").alias("position"), F.col("updated_at").alias("ts"),
                            F.lit(1).alias("starts"), *ACCOUNT_COLUMNS[1:])
    rows = first.unionByName(events)

    event = F.struct("position", "ts")
    inside = Window.partitionBy("account_id", "piece").orderBy("position")
    across = Window.partitionBy("account_id").orderBy("piece")
    pieces = (rows.groupBy("account_id", "piece").agg(F.sum("starts").alias("started"), F.min(event).alias("opening"))
              .select("account_id", "piece",
                      F.coalesce(F.sum("started").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
                      .alias("before"),
                      F.lead("opening").over(across).alias("next_opening")))
    numbered = (rows.withColumn("nth", F.sum("starts").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
                .withColumn("following", F.lead(event).over(inside))
                .filter(F.col("starts") == 1)
                .join(pieces, ["account_id", "piece"])
                .withColumn("end", F.coalesce("following", "next_opening")))
    return numbered.select(
        "account_id", (F.col("before") + F.col("nth")).cast("int").alias("version"), *ACCOUNT_COLUMNS[1:],
        F.col("position").alias("from_position"), F.col("end.position").alias("to_position"),
        F.col("ts").alias("valid_from"), F.col("end.ts").alias("valid_to"))


def blocked_account_transactions(transactions: DataFrame, snapshot: DataFrame, changes: DataFrame,
                                 span_s: int = TIME_SPAN_S) -> DataFrame:
    """Transactions made while their account was frozen, closed, deleted or not yet created.

    Of the account's changes up to the record's time, the one with the highest position tells the state.  Without any,
    the snapshot does; an account that has neither is missing.
    """
    state = F.when(F.col("op").isin(UPSERT_OPS), F.col("after.status")).otherwise(F.lit(MISSING))
    events = change_events(changes).filter(F.col("account").isNotNull()).select(
        F.col("account").alias("account_id"), "ts", F.struct("position", state.alias("state")).alias("change"))
    records = transactions.select("account_id", F.col("record_ts").alias("ts"),
                                  F.struct("partition", "offset", "txn_id", "amount").alias("record"))
    rows = (records.unionByName(events, allowMissingColumns=True)
            .withColumn("piece", F.floor(F.unix_seconds("ts") / span_s)))

    # Ordered by time alone, the frame includes rows of the same instant: a change counts from its own time on.
    inside = Window.partitionBy("account_id", "piece").orderBy("ts").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("account_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy("account_id", "piece").agg(F.max("change").alias("newest"))
               .select("account_id", "piece", F.max("newest").over(earlier).alias("carried")))
    known = snapshot.select("account_id", F.struct("status").alias("snapshot"))
    judged = (rows.withColumn("latest", F.max("change").over(inside)).filter(F.col("record").isNotNull())
              .join(carried, ["account_id", "piece"])
              .withColumn("latest", F.greatest("latest", "carried"))
              .join(known, "account_id", "left"))
    account_state = (F.when(F.col("latest").isNotNull(), F.col("latest.state"))
                     .when(F.col("snapshot").isNotNull(), F.col("snapshot.status")).otherwise(F.lit(MISSING)))
    return (judged.select("record.partition", "record.offset", "record.txn_id", "account_id", "record.amount",
                          F.col("ts").alias("record_ts"), account_state.alias("account_state"))
            .filter(F.col("account_state").isin(BLOCKED_STATES)))
