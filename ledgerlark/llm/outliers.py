"""Robust multivariate outliers within groups, by minimum covariance determinant.

Each group's centre and covariance come from the three quarters of its rows that lie closest together, so a quarter of
junk can't shift or widen them.  From the medians on, each step keeps the rows nearest to the last estimate and
estimates anew from them; the determinant falls with every step until the rows stay the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlark.session import run_folder

SHARE = 0.75  # of a group's rows that its estimate rests on
LEAST_FALL = 1e-3  # of the determinant, relative, for another step


def _group_names(groups: list[str]) -> list[str]:
    return [f"_group{i}" for i in range(len(groups))]


def with_distances(points: DataFrame, estimates: DataFrame, groups: list[str], vector: list[str]) -> DataFrame:
    """The rows with ``distance``, the squared Mahalanobis distance from their group's centre, and the estimate.

    Null is a group like any other.  A row whose group has no estimate has a null distance.  The estimates come from
    storage, so Spark knows their size and broadcasts them only while they are small.
    """
    same = F.lit(True)
    for own, name in zip(_group_names(groups), groups, strict=True):
        same &= estimates[own].eqNullSafe(points[name])
    size = len(vector)
    off = [F.col(name) - F.get("centre", F.lit(i)) for i, name in enumerate(vector)]
    terms = [off[i] * off[j] * F.get("inverse", F.lit(i * size + j)) for i in range(size) for j in range(size)]
    return points.join(estimates, same, "left").withColumn("distance", sum(terms, F.lit(0.0)))


def _invert(moments: DataFrame, tolerances: list[float]) -> DataFrame:
    """Add the squared tolerances to each covariance and turn it into its inverse and determinant."""
    size = len(tolerances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spread = np.array(batch.column("spread").to_pylist(), float).reshape(-1, size, size)
            spread += np.diag(np.square(tolerances))
            inverse = np.linalg.inv(spread).reshape(len(spread), -1)
            at = batch.schema.get_field_index("spread")
            batch = batch.set_column(at, "inverse", pa.array(list(inverse), pa.list_(pa.float64())))
            yield batch.append_column("log_determinant", pa.array(np.linalg.slogdet(spread)[1]))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in moments.schema).replace("`spread`", "`inverse`")
    return moments.mapInArrow(run, f"{fields}, log_determinant double")


def fit(points: DataFrame, groups: list[str], vector: list[str], tolerances: list[float]) -> DataFrame:
    """Each group's ``centre``, ``inverse`` covariance and its ``log_determinant``.

    ``tolerances`` say which deviation of each column is ordinary even where all rows agree; they keep the covariance
    invertible, and they decide for groups of a few rows.  ``points`` is read twice per step, so it should be stored.
    """
    spark, size = points.sparkSession, len(vector)
    folder, names = run_folder(spark, "outliers"), _group_names(groups)
    keys = [F.col(name).alias(own) for own, name in zip(names, groups, strict=True)]

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def spread(i: int, j: int) -> Column:
        return F.covar_pop(vector[min(i, j)], vector[max(i, j)])

    start = np.diag(1 / np.square(tolerances)).ravel().tolist()
    estimates = stored(points.groupBy(*keys).agg(
        F.array(*[F.percentile_approx(name, 0.5) for name in vector]).alias("centre"),
        F.lit(start).alias("inverse"), F.lit(float("inf")).alias("log_determinant")), "start")
    step = 0
    while True:
        limits = stored(with_distances(points, estimates, groups, vector).groupBy(*keys).agg(
            F.percentile_approx("distance", SHARE).alias("limit"), F.first("centre").alias("centre"),
            F.first("inverse").alias("inverse"), F.first("log_determinant").alias("before")), f"limits-{step}")
        near = with_distances(points, limits, groups, vector).where("distance <= limit")
        moments = near.groupBy(*keys).agg(
            F.array(*[F.avg(name) for name in vector]).alias("centre"),
            F.array(*[spread(i, j) for i in range(size) for j in range(size)]).alias("spread"),
            F.first("before").alias("before"))
        estimates = stored(_invert(moments, tolerances), f"estimates-{step}")
        if not estimates.where(F.col("before") - F.col("log_determinant") > LEAST_FALL).limit(1).count():
            return estimates.drop("before")
        step += 1


def usual_distance(size: int, deviations: float) -> float:
    """The squared distance below which ``size`` normal values lie, as surely as one within so many deviations.

    This is Wilson and Hilferty's form of the chi-square quantile.
    """
    return size * (1 - 2 / (9 * size) + deviations * (2 / (9 * size)) ** 0.5) ** 3
