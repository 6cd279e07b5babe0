"""Nearest neighbours by inner product: inverted lists with an adaptive dimension scan.

Vectors get one more component that makes all lengths equal, so the largest inner product is the smallest distance,
and are then turned by a random rotation, which spreads every distance evenly over the components.  A query reads the
lists nearest to it in blocks of components.  After each block a hypothesis test on the distance so far abandons the
candidates that are very unlikely to come among the best; the others are scored on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

LISTS = 32
PROBED = 25  # lists that each query reads
SAMPLE = 8192  # vectors that the lists' centres are fitted to, at most about
PART_ROWS = 4096  # longer lists are read in parts of about this size, or up to four times that in large tables
QUERY_ROWS = 16384  # more queries are dealt into blocks of about this size
PAIRS = 1 << 19  # query and row pairs compared at a time, about
BLOCK = 16  # components between two tests
DOUBT = 2.1  # the test's width in standard errors
FEW = 0.05  # share of open pairs below which they are looked at one by one


def _centres(sample: np.ndarray, lists: int) -> np.ndarray:
    centres = sample[np.random.default_rng(3).permutation(len(sample))[:lists]]
    for _ in range(10):
        nearest = (sample @ centres.T - (centres ** 2).sum(axis=1) / 2).argmax(axis=1)
        centres = np.stack([
            sample[nearest == i].mean(axis=0) if (nearest == i).any() else centres[i] for i in range(len(centres))])
    return centres


def _turned(vectors: np.ndarray, longest: float | None, rotation: np.ndarray) -> np.ndarray:
    """Rows made equally long and turned; queries (without a longest length) keep their own length."""
    rest = np.zeros(len(vectors)) if longest is None else np.sqrt(
        np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0))
    return np.column_stack([vectors, rest]) @ rotation


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all pairs, by one matrix product."""
    return np.einsum("ij,ij->i", a, a)[:, None] + np.einsum("ij,ij->i", b, b) - 2 * a @ b.T


def scan(queries: np.ndarray, rows: np.ndarray, k: int, doubt: float = DOUBT) -> Iterator[tuple[int, np.ndarray]]:
    """For each turned query its k nearest rows and those that tie with the last; a test may miss one now and then.

    While many pairs are open, a block of components is added for all of them by a matrix product.  Once few are left,
    only these are looked at.
    """
    size, first = rows.shape[1], min(len(rows), max(4 * k, len(rows) // 8))
    blocks = [(low, min(low + BLOCK, size)) for low in range(0, size, BLOCK)]
    rounding = 1e-11 * float((rows ** 2).sum(axis=1).max(initial=0) + (queries ** 2).sum(axis=1).max(initial=0))
    step = max(1, min(128, PAIRS // max(1, len(rows))))
    for start in range(0, len(queries), step):
        own = queries[start:start + step]
        limit = np.full(len(own), np.inf)
        if first >= k:
            limit = np.partition(_distances(own, rows[:first]), k - 1, axis=1)[:, k - 1] + rounding
        so_far, open_pairs = np.zeros((len(own), len(rows))), None
        for low, high in blocks:
            slack = (1 + doubt / np.sqrt(high)) ** 2 * high / size if high < size else 1.0
            if open_pairs is None:
                so_far += _distances(own[:, low:high], rows[:, low:high])
                stay = so_far <= (limit * slack)[:, None]
                if np.count_nonzero(stay) < FEW * stay.size:
                    open_pairs = np.nonzero(stay)
                    so_far = so_far[open_pairs]
                else:
                    so_far[~stay] = np.inf
            else:
                q, r = open_pairs
                so_far = so_far + ((own[q, low:high] - rows[r, low:high]) ** 2).sum(axis=1)
                stay = so_far <= limit[q] * slack
                open_pairs, so_far = (q[stay], r[stay]), so_far[stay]
        if open_pairs is None:
            open_pairs = np.nonzero(so_far < np.inf)
            so_far = so_far[open_pairs]
        cuts = np.searchsorted(open_pairs[0], np.arange(len(own) + 1))
        for i in range(len(own)):
            near, distance = open_pairs[1][cuts[i]:cuts[i + 1]], so_far[cuts[i]:cuts[i + 1]]
            if len(near) > k:
                near = near[distance <= np.partition(distance, k - 1)[k - 1] + rounding]
            yield start + i, near


def tiles(asked: DataFrame, filed: DataFrame, n_asked: int, part_rows: int, query_rows: int) -> tuple[DataFrame, DataFrame]:
    """Both sides with part and block, so that each query meets each row of its list once and all groups are bounded.

    ``n_asked`` is the number of different queries; a query asks a list once.
    """
    counts = filed.groupBy("list").agg(F.ceil(F.count("*") / part_rows).cast("int").alias("parts"))
    parts = {row["list"]: row["parts"] for row in counts.collect()}  # one row for each list
    n_parts = F.coalesce(F.get(F.array(*[F.lit(parts.get(i, 0)) for i in range(max(parts, default=0) + 1)]), F.col("list")), F.lit(0))
    n_blocks = max(1, -(-n_asked // query_rows))
    filed = filed.withColumn("part", F.pmod(F.xxhash64("vec_id"), n_parts).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    asked = asked.where(n_parts > 0).withColumn("part", F.explode(F.sequence(F.lit(0), n_parts - 1))).withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int"))
    return asked, filed


def nearest(vectors: DataFrame, is_query, k: int = 20, lists: int = LISTS, probed: int = PROBED) -> DataFrame:
    """query_id, rank (from 1), vec_id and score for the k nearest vectors found to each query.

    ``is_query`` is a condition on vec_id.  The score is the inner product of the original vectors in double
    precision; ties go to the smaller vec_id.  Vectors take no part if they or their id are null, if a component is
    null or not finite, if all are zero, or if their length is not the most common one.  Of rows with the same id one
    counts.  Other columns are ignored.
    """
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
            .where(F.col("vec_id").isNotNull() & usable & F.exists("v", lambda x: x != 0))
            .groupBy("vec_id").agg(F.min("v").alias("v")).checkpoint())
    sizes = rows.groupBy(F.size("v").alias("size")).agg(
        F.count("*").alias("n"), F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)).alias("longest"))
    most = sizes.orderBy(F.desc("n"), "size").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if most is None:
        return vectors.sparkSession.createDataFrame([], schema)
    dims, longest = most["size"], float(np.sqrt(most["longest"])) * (1 + 1e-12)
    rows = rows.where(F.size("v") == dims)
    drawn = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) <= int((1 << 20) * min(1.0, SAMPLE / most["n"])))
    sample = np.array([row["v"] for row in drawn.select("v").limit(2 * SAMPLE).collect()] or [np.ones(dims)])
    rotation = np.linalg.qr(np.random.default_rng(5).normal(size=(dims + 1, dims + 1)))[0]
    centres = _centres(_turned(sample, longest, rotation), lists)

    def file(column: str, n: int, longest: float | None):
        """Adds the n lists nearest to each vector."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own = np.array(batch.column("v").flatten()).reshape(-1, dims)
                near = _turned(own, longest, rotation) @ centres.T - (centres ** 2).sum(axis=1) / 2
                found = np.argsort(-near, axis=1)[:, :n].astype(np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found.tolist(), pa.list_(pa.int32()))],
                                                 [*batch.schema.names, column])
        return run

    filed = (rows.mapInArrow(file("list", 1, longest), "vec_id long, v array<double>, list array<int>")
             .withColumn("list", F.col("list")[0]).checkpoint())
    asked = (rows.where(is_query).mapInArrow(file("lists", probed, None), "vec_id long, v array<double>, lists array<int>")
             .select("vec_id", "v", F.explode("lists").alias("list")))
    part_rows = min(4 * PART_ROWS, max(PART_ROWS, most["n"] // 256))
    asked, filed = tiles(asked, filed, rows.where(is_query).count(), part_rows, QUERY_ROWS)

    def search(asked: pa.Table, filed: pa.Table) -> pa.Table:
        found: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if asked.num_rows and filed.num_rows:
            read = lambda t: np.array(t.column("v").combine_chunks().flatten()).reshape(-1, dims)
            ids, own = filed.column("vec_id").to_numpy(), read(filed)
            asking, queries = asked.column("vec_id").to_numpy(), read(asked)
            turned = _turned(own, longest, rotation)
            for i, near in scan(_turned(queries, None, rotation), turned, k + 1):
                near = near[ids[near] != asking[i]]
                scores = (own[near] * queries[i]).sum(axis=1)
                best = np.lexsort((ids[near], -scores))[:k]
                found["query_id"] += [asking[i]] * len(best)
                found["vec_id"] += ids[near][best].tolist()
                found["score"] += scores[best].tolist()
        return pa.table(found, pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    found = asked.groupBy("list", "part", "block").cogroup(filed.groupBy("list", "part", "block")).applyInArrow(
        search, "query_id long, vec_id long, score double")
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
