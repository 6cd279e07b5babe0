"""Connected components of a graph given as pairs of numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _smallest_neighbour(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a").agg(F.min("b").alias("m"))


def components(pairs: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest number of its component) for every node but the roots.

    ``pairs`` has the number columns a and b.  Each round hangs every node's larger neighbours, and then its smaller
    ones, on the smallest neighbour, which turns each component into a star in few rounds.  A node with many
    neighbours only ever meets their minimum, and no group of neighbours is gathered.
    """
    edges = pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = edges.checkpoint(), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_smallest_neighbour(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        small = large.join(_smallest_neighbour(large), "a")
        edges = (small.select("a", F.col("m").alias("b"))
                 .union(small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")))
                 .distinct().checkpoint())
