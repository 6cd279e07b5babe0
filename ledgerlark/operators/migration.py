"""Moving a topic to a new version with another number of partitions.

Records of one key stay together and in order.  What all consumer groups have read comes first in each new partition,
then what some have read, so a group that goes on at its new committed offset gets hardly anything twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIECE = 100_000  # offsets of an old partition that are numbered together


def _groups(committed: DataFrame) -> Column:
    names = [r[0] for r in committed.select("consumer_group").distinct().collect()]  # one short row per group
    return F.array(*[F.lit(n) for n in sorted(names)]).cast("array<string>")


def _with_unread(records: DataFrame, committed: DataFrame) -> DataFrame:
    """Records with the groups that have not read them; a group without a committed offset has read nothing."""
    reached = committed.groupBy("partition").agg(
        F.map_from_entries(F.collect_list(F.struct("consumer_group", "committed"))).alias("reached"))
    unread = F.filter(_groups(committed), lambda g: F.coalesce(F.col("offset") >= F.col("reached")[g], F.lit(True)))
    return records.join(reached, "partition", "left").withColumn("unread", unread).drop("reached")


def new_positions(log: DataFrame, committed: DataFrame, partitions: int, piece: int = PIECE) -> DataFrame:
    """Where each record of the old topic goes: ``partition, offset, new_partition, new_offset``.

    ``log`` has one row per position.  New offsets start at 0 and have no gaps.  Records without a key are spread.
    """
    spread = F.when(F.col("key").isNull(), F.xxhash64("partition", "offset")).otherwise(F.xxhash64("key"))
    rows = (_with_unread(log.select("partition", "offset", F.when(F.col("key").isNotNull(), F.xxhash64("key")).alias("k"),
                                    F.pmod(spread, F.lit(partitions)).cast("int").alias("new_partition")), committed)
            .withColumn("stage", F.size("unread")).drop("unread"))
    # A key that has records in several old partitions must not get ahead of its records in an earlier one.
    earlier = Window.partitionBy("k").orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    held = (rows.where(F.col("k").isNotNull()).groupBy("k", "partition").agg(F.max("stage").alias("stage"))
            .select("k", "partition", F.max("stage").over(earlier).alias("held")).where(F.col("held") > 0))
    rows = (rows.join(held, ["k", "partition"], "left").withColumn("stage", F.greatest("stage", "held"))
            .withColumn("piece", F.floor(F.col("offset") / F.lit(piece))))
    order = ["stage", "partition", "piece"]
    before = Window.partitionBy("new_partition").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sizes = (rows.groupBy("new_partition", *order).agg(F.count("*").alias("n"))
             .select("new_partition", *order, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    place = F.row_number().over(Window.partitionBy("new_partition", *order).orderBy("offset"))
    return (rows.withColumn("place", place).join(sizes, ["new_partition", *order])
            .select("partition", "offset", "new_partition", (F.col("start") + F.col("place") - 1).alias("new_offset")))


def new_committed(positions: DataFrame, committed: DataFrame, topic: str, partitions: int) -> DataFrame:
    """Each group's committed offset in every new partition: its first unread record, else the partition's end."""
    first = (_with_unread(positions, committed)
             .select("new_partition", "new_offset", F.explode("unread").alias("consumer_group"))
             .groupBy("consumer_group", "new_partition").agg(F.min("new_offset").alias("first")))
    ends = positions.groupBy("new_partition").agg((F.max("new_offset") + 1).alias("end"))
    every = positions.sparkSession.range(partitions).select(
        F.col("id").cast("int").alias("new_partition"), F.explode(_groups(committed)).alias("consumer_group"))
    return (every.join(first, ["consumer_group", "new_partition"], "left").join(ends, "new_partition", "left")
            .select("consumer_group", F.lit(topic).alias("topic"), F.col("new_partition").alias("partition"),
                    F.coalesce("first", "end", F.lit(0)).cast("bigint").alias("committed")))
