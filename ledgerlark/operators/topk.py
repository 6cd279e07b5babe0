"""Top-k rows per group without putting a hot group on one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALT_BUCKETS = 32


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    salt_cols: list[str], rank_col: str = "rank",
                    salt_buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Rows ranked 1..k per group by ``order`` (which must be a total order).

    Ranking is done twice: first within (group, salt) slices, keeping k rows
    per slice, then within the group over at most ``k * salt_buckets`` rows.
    A group holding a large share of the data is thus ranked by many tasks,
    and the final window per group is bounded.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(salt_buckets))
    slice_w = Window.partitionBy(*group_cols, "__slice").orderBy(*order)
    kept = (df.withColumn("__slice", salt)
            .withColumn("__slice_rank", F.row_number().over(slice_w))
            .filter(F.col("__slice_rank") <= k)
            .drop("__slice", "__slice_rank"))
    group_w = Window.partitionBy(*group_cols).orderBy(*order)
    return (kept.withColumn(rank_col, F.row_number().over(group_w))
            .filter(F.col(rank_col) <= k))
