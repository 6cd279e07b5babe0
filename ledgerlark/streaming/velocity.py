"""The velocity rule as a stateful stream that no busy account can hold up.

The rule is sequential per account, but only through the few record times that may still matter.  Each micro-batch
therefore runs in three steps:

1. every task summarises the records it reads: per account and stretch of offsets, the largest time and the times that
   outlast the stretch (``summaries``);
2. a stateful step takes these summaries, not the records.  Per account it keeps the last times and the last offset of
   each partition in one value state, and returns the history that each chunk of offsets starts with;
3. the batch's records are judged chunk by chunk in parallel, each chunk from its own starting history (``fired``).

A history holds the ``limit`` largest times: a record that finds more of them within the window can't fire.  It never
expires, so a late record is judged against the newer history, as in the batch rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ledgerlark.operators.velocity import judge_chunks

CHUNK_SPAN = 100_000  # offsets of a partition that one task judges for an account
STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
GROUP = ["key", "partition", "chunk"]
SUMMARY = ("key string, partition int, chunk bigint, first_offset bigint, last_offset bigint, max_t bigint, "
           "offsets array<bigint>, times array<bigint>")
ENTRY = "key string, partition int, chunk bigint, applied bigint, entry array<bigint>"


def outlasting(rows: pd.DataFrame, window_ms: int, limit: int) -> pd.DataFrame:
    """One row per account and chunk for records that each partition gives in offset order.

    A time outlasts its chunk if no later record of the chunk is more than the window after it; the ``limit`` largest
    are kept, with their offsets.
    """
    rows = rows.sort_values([*GROUP, "offset"], kind="stable").drop_duplicates([*GROUP, "offset"])
    backwards = rows[::-1]
    later = backwards.groupby(GROUP, sort=False)["t_ms"].cummax().groupby(
        [backwards[c] for c in GROUP], sort=False).shift(fill_value=np.iinfo(np.int64).min + window_ms)
    kept = rows[rows["t_ms"] >= later.reindex(rows.index) - window_ms]
    kept = kept.sort_values("t_ms", ascending=False, kind="stable").groupby(GROUP, sort=False).head(limit)
    found = rows.groupby(GROUP, sort=False).agg(
        first_offset=("offset", "min"), last_offset=("offset", "max"), max_t=("t_ms", "max"))
    lists = kept.groupby(GROUP, sort=False).agg(offsets=("offset", list), times=("t_ms", list))
    return found.join(lists).reset_index()


def summaries(keyed: DataFrame, window_ms: int, limit: int, chunk_span: int = CHUNK_SPAN) -> DataFrame:
    """Chunk summaries of a keyed transaction stream, made where the records are read."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                yield outlasting(rows.assign(chunk=rows["offset"] // chunk_span), window_ms, limit)

    return keyed.select("key", "partition", "offset", "t_ms").mapInPandas(run, SUMMARY)


class AccountHistory(StatefulProcessor):
    """An account's last record times, and the last offset counted from each partition.

    A record that is delivered again in a later micro-batch lies at or below that offset and counts once.
    """

    def __init__(self, window_ms: int, limit: int):
        self.window_ms, self.limit = window_ms, limit

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.kept = handle.getValueState("history", "times array<bigint>, partitions array<int>, offsets array<bigint>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        kept = self.kept.get()
        history, applied = (list(kept[0]), dict(zip(kept[1], kept[2], strict=True))) if kept else ([], {})
        found = {}
        parts = [part for batch in rows for part in batch.itertuples(index=False)]
        for part in sorted(parts, key=lambda p: (p.partition, p.first_offset, p.last_offset)):
            last = applied.get(part.partition, -1)
            found.setdefault((part.partition, part.chunk), (last, list(history)))
            if part.last_offset <= last:
                continue
            history = [t for t in history if t >= part.max_t - self.window_ms]
            history += [int(t) for o, t in zip(part.offsets, part.times, strict=True) if o > last]
            history = sorted(history)[-self.limit:]
            applied[int(part.partition)] = int(part.last_offset)
        self.kept.update((history, list(applied), list(applied.values())))
        yield pd.DataFrame([(key[0], p, c, last, entry) for (p, c), (last, entry) in found.items()],
                           columns=["key", "partition", "chunk", "applied", "entry"])

    def close(self) -> None:
        pass


def with_entries(decoded: DataFrame, keyed: DataFrame, window_ms: int, limit: int,
                 chunk_span: int = CHUNK_SPAN) -> DataFrame:
    """The decoded stream as column ``record``, and the histories that its chunks start with as column ``start``.

    Each row has one of the two.  Both come out of the same micro-batch, so a batch's function can put them together.
    """
    decoded.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_PROVIDER)
    starts = summaries(keyed, window_ms, limit, chunk_span).groupBy("key").transformWithStateInPandas(
        AccountHistory(window_ms, limit), ENTRY, "append", "none")
    rows = decoded.select(F.struct("*").alias("record"))
    return rows.unionByName(starts.select(F.struct("*").alias("start")), allowMissingColumns=True)


def fired(keyed: DataFrame, starts: DataFrame, window_ms: int, limit: int, chunk_span: int = CHUNK_SPAN) -> DataFrame:
    """The micro-batch's records at which the rule fires, each chunk judged from its own starting history."""
    rows = keyed.withColumn("chunk", F.floor(F.col("offset") / chunk_span).cast("long"))
    return judge_chunks(rows, starts, window_ms, limit, [limit])
