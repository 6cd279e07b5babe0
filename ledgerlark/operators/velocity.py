"""The velocity rule: per-key trailing-window counting in arrival order.

For each keyed transaction, in order of (partition, offset), the key's history
of record times is pruned of every time below ``t - window`` (``t - window``
itself stays) and then ``t`` is added.  The record fires when the history then
holds exactly ``limit`` times.  Late records are judged against the newer
history they arrive after, so the rule is sequential per key.

Running one sequential scan per key would put a hot account (which may carry a
large share of all traffic) on one task.  Instead the arrival sequence of every
key is cut into chunks of bounded offset span, and the scan is done as a
parallel prefix scan:

1. Per chunk, which records survive to the chunk's end depends only on the
   later records of the chunk (a time survives iff it is not below the largest
   later time minus the window).  So each chunk is summarised, in parallel and
   with built-in window functions, as ``(max_t, survivors)``.
2. Per key, the history entering each chunk is folded from the summaries of
   the chunks before it: ``entry' = prune(entry, max_t - window) + survivors``.
   Only keys spanning several chunks need this step, and its input is one row
   per chunk.
3. Each chunk is judged exactly once more, in parallel, starting from its
   entry history.  The records travel as Arrow batches sorted by chunk and
   offset, and the sizes of all histories in a batch are found together.

Every group handled by Python holds at most ``chunk_span`` offsets of one
partition, whatever the key's share of the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_LIMIT = 5
DEFAULT_WINDOW_MS = 60_000
# Offsets per chunk of a key's arrival sequence; bounds the rows one task scans.
DEFAULT_CHUNK_SPAN = 1_000_000

_GROUP = ["key", "partition", "chunk"]
_LOWEST, _END = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def _fold_entries(window_ms: int):
    """Histories that chunks start with, from chunk summaries sorted by key, partition and chunk."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, history = None, []
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["key"] != current:
                    current, history = row["key"], []
                if history:
                    found.append({c: row[c] for c in _GROUP} | {"entry": history})
                history = sorted([t for t in history if t >= row["max_t"] - window_ms] + row["survivors"])
            yield pa.RecordBatch.from_pylist(found, pa.schema([
                ("key", pa.string()), ("partition", pa.int32()), ("chunk", pa.int64()), ("entry", pa.list_(pa.int64()))]))

    return fold


def _outlived(times: np.ndarray, window_ms: int) -> np.ndarray:
    """For each time, the place of the first later one that is more than the window after it; the length if none is.

    ``_END`` lies between histories and outlives all times before it.  The largest times of ever longer stretches are
    noted while some time outlasts a whole stretch; then each time takes the longest stretches that it outlasts.
    """
    last = np.where(times == _END, _LOWEST, times) + window_ms
    at = np.arange(1, len(times) + 1)
    largest = [np.append(times, _END)]
    while (largest[-1][at] <= last).any():
        shorter, step = largest[-1], 1 << (len(largest) - 1)
        longer = shorter.copy()
        longer[:-step] = np.maximum(shorter[:-step], shorter[step:])
        largest.append(longer)
    for level in reversed(range(len(largest))):
        at += (largest[level][at] <= last).astype(np.int64) << level
    return at


def _numbers(column: pa.Array, missing: int) -> np.ndarray:
    return pc.fill_null(column, missing).to_numpy(zero_copy_only=False).astype(np.int64)


def scan_chunks(window_ms: int, limit: int,
                sizes: Iterable[int] | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The rule over every chunk of a Spark partition, rows sorted by (key, partition, chunk, offset).

    A row without an offset comes first in its chunk and tells how it starts: ``entry`` is its history in ascending
    order, and offsets up to ``applied`` have been counted before.  Chunks may span Arrow batches, so the running
    history is carried on.  Only records whose history has one of ``sizes`` are returned, if given.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, history, offset_before, counted_before = None, np.empty(0, np.int64), _LOWEST, _LOWEST
        for batch in batches:
            if not batch.num_rows:
                continue
            new = np.zeros(batch.num_rows, bool)
            for column in map(batch.column, _GROUP):
                new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
            new[0] = group != [batch.column(c)[0].as_py() for c in _GROUP]
            counted = _numbers(batch.column("applied"), _LOWEST)
            if new[0]:
                history = history[:0]
            else:
                counted[0] = counted_before
            counted = counted[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
            offsets = _numbers(batch.column("offset"), _LOWEST)
            repeated = ~new & (offsets == np.append(offset_before, offsets[:-1]))
            judged = (offsets > counted) & ~repeated

            # All histories of the batch in one row of times: what each starts with, then its records.
            lengths = _numbers(pc.list_value_length(batch.column("entry")), 0)
            width = lengths + new + judged
            at = len(history) + np.cumsum(width) - width + new
            times = np.full(len(history) + width.sum(), _END)
            times[:len(history)] = history
            times[at[judged]] = _numbers(batch.column("t_ms"), 0)[judged]
            starts = batch.column("entry").flatten().to_numpy(zero_copy_only=False)
            within = np.arange(len(starts)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            times[np.repeat(at + lengths - 1, lengths) - within] = starts  # largest first, so none outlives another

            outlived, counts = _outlived(times, window_ms), times != _END
            left = np.bincount(outlived[counts], minlength=len(times) + 1)[:-1]
            size = (np.cumsum(counts) - np.cumsum(left))[at[judged]].astype(np.int32)
            history = times[counts & (outlived == len(times))]
            group = [batch.column(c)[-1].as_py() for c in _GROUP]
            offset_before, counted_before = offsets[-1], counted[-1]

            if sizes is not None:
                wanted = np.isin(size, list(sizes))
                judged[judged], size = wanted, size[wanted]
            rows = batch.drop_columns(["entry", "applied"]).filter(pa.array(judged))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(size), pa.array(size == limit)],
                                             [*rows.schema.names, "history_size", "fires"])

    return scan


def judge_chunks(records: DataFrame, starts: DataFrame, window_ms: int, limit: int,
                 sizes: Iterable[int] | None = None) -> DataFrame:
    """Records with their ``chunk``, each chunk judged from its row of ``starts``, or from nothing if it has none."""
    schema = T.StructType([*records.schema.fields, T.StructField("history_size", T.IntegerType()),
                           T.StructField("fires", T.BooleanType())])
    return (records.unionByName(starts, allowMissingColumns=True)
            .repartition(*_GROUP).sortWithinPartitions(*_GROUP, "offset")
            .mapInArrow(scan_chunks(window_ms, limit, sizes), schema))


def velocity_flags(keyed: DataFrame, window_ms: int = DEFAULT_WINDOW_MS, limit: int = DEFAULT_LIMIT,
                   chunk_span: int = DEFAULT_CHUNK_SPAN, sizes: Iterable[int] | None = None) -> DataFrame:
    """Velocity decision for every keyed record, or for those whose history has one of ``sizes``.

    ``keyed`` needs ``key`` (grouping text), ``partition``, ``offset`` and
    ``t_ms`` (epoch milliseconds); any other columns are carried through.
    Rows repeating a (key, partition, offset) count once.  Adds ``chunk``,
    ``history_size`` and ``fires``.
    """
    v = keyed.withColumn("chunk", F.floor(F.col("offset") / F.lit(chunk_span)).cast("long"))

    # Largest later time in the chunk, as a running max in descending offset order
    # (a frame that grows one row at a time, so the window stays linear).
    later = (Window.partitionBy(*_GROUP).orderBy(F.col("offset").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    summary = (v.select(*_GROUP, "offset", "t_ms").repartition(*_GROUP).dropDuplicates([*_GROUP, "offset"])
               .withColumn("later_max", F.max("t_ms").over(later))
               .withColumn("survives", F.col("later_max").isNull()
                           | (F.col("t_ms") >= F.col("later_max") - F.lit(window_ms)))
               .groupBy(*_GROUP)
               .agg(F.max("t_ms").alias("max_t"),
                    F.collect_list(F.when(F.col("survives"), F.col("t_ms"))).alias("survivors")))
    entries = (summary.repartition("key").sortWithinPartitions(*_GROUP)
               .mapInArrow(_fold_entries(window_ms), "key string, partition int, chunk bigint, entry array<bigint>"))
    return judge_chunks(v, entries.withColumn("applied", F.lit(None).cast("bigint")), window_ms, limit, sizes)
