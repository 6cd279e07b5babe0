"""Periodic runs in the word sequences of documents, found through string synchronising sets.

A run is a stretch of words that repeats itself every ``period`` words at least four times, has no smaller period and
cannot be made longer on either side.  Menus, log lines and text generators caught in a loop leave such runs.

Comparing a text with itself at every distance would take quadratic time.  Instead, positions are selected at scales of
8, 16, 32, ... words.  Whether a position is selected at scale t depends on the hashes of the next 2t words alone, so a
repeated passage has the same positions selected in each of its copies.  Every run with a period from t up to 2t has a
selected position among its first t words, and the same words stand one period later.  Two selected positions with the
same next 2t words, one after the other, therefore propose the distance between them as a period, and the words around
them tell how far the run goes.

Windows that are themselves runs of a much smaller period would all look alike, so no position is selected by them.
Their periods are known by then: those below 8 are found first, by comparing neighbours, and larger ones at the smaller
scales.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerlark.llm.batches import text_slices
from ledgerlark.llm.words import marked, mix, pair_hashes, split_words, word_numbers

REPEATS = 4  # periods that a run must hold; the selection's guarantee rests on four
SMALL = 8  # periods below it are found by comparing neighbours
LEAST_WORDS = 6
NEVER = np.iinfo(np.uint64).max


class _Sequences:
    """Word sequences laid end to end, each behind a number of its own that occurs nowhere else."""

    def __init__(self, words: np.ndarray, sizes: np.ndarray, owners: np.ndarray):
        self.sizes, self.owners = sizes, owners  # owners: the place of each sequence in the batch
        self.starts = np.cumsum(sizes + 1) - sizes
        self.words = np.full(len(words) + len(sizes) + 1, -1, np.int64)
        is_word = np.ones(len(self.words), bool)
        is_word[np.append(self.starts - 1, len(self.words) - 1)] = False
        self.words[is_word] = words
        self.words[~is_word] = -1 - np.arange(len(sizes) + 1)
        self.is_word = is_word

    def at_least(self, size: int) -> _Sequences:
        """Only the sequences of ``size`` words or more."""
        long = self.sizes >= size
        if long.all():
            return self
        kept = self.words[self.is_word][np.repeat(long, self.sizes)]
        return _Sequences(kept, self.sizes[long], self.owners[long])


def _near_periods(words: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches with this period, by comparing words that far apart."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], words[:-period] == words[period:], [False]])))
    starts, ends = edges[::2], edges[1::2] + period
    long = ends - starts >= REPEATS * period
    return starts[long], ends[long]


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _selected(hashes: np.ndarray, scale: int, looping: np.ndarray, room: np.ndarray) -> np.ndarray:
    """The synchronising set: where the least hash of ``scale`` + 1 neighbouring windows is the first or the last.

    ``looping`` marks windows that are runs of a much smaller period; ``room`` counts the words left at a position.
    """
    hashes = np.where(looping, NEVER, hashes)
    least = _window_minima(hashes, scale + 1)
    first, last = hashes[:len(least)], hashes[scale:scale + len(least)]
    return np.flatnonzero((least != NEVER) & ((least == first) | (least == last)) & (room[:len(least)] >= 2 * scale))


def _proposals(contexts: np.ndarray, places: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches (start, end) whose words recur at a distance from ``scale`` up to twice it, and the distance."""
    order = np.argsort(contexts, kind="stable")
    before, after = places[order[:-1]], places[order[1:]]
    distance = after - before
    near = (contexts[order[:-1]] == contexts[order[1:]]) & (distance >= scale) & (distance < 2 * scale)
    before, distance = before[near], distance[near]
    order = np.lexsort((before, distance))
    before, distance = before[order], distance[order]
    # Pairs of one distance that overlap belong to one stretch.
    opens = np.ones(len(before) + 1, bool)
    opens[1:-1] = (distance[1:] != distance[:-1]) | (before[1:] > before[:-1] + 2 * scale)
    return before[opens[:-1]], before[opens[1:]] + 2 * scale, distance[opens[:-1]]


def _extend(words: np.ndarray, at: np.ndarray, distance: np.ndarray, step: int, direction: int) -> np.ndarray:
    """Move each place on while the word there equals the one ``distance`` later.

    The numbers between sequences equal nothing, so no place leaves its sequence.
    """
    at, open_ = at.copy(), np.arange(len(at))
    while len(open_):
        look = at[open_, None] + direction * np.arange(step)
        differ = (words.take(look, mode="clip") != words.take(look + distance[open_, None], mode="clip"))
        ends = differ.any(axis=1)
        at[open_] += direction * np.where(ends, differ.argmax(axis=1), step)
        open_ = open_[~ends]
    return at


def find_runs(words: np.ndarray, sizes: np.ndarray, least_words: int = LEAST_WORDS) -> np.ndarray:
    """Rows (sequence, start, length, period) of all runs, in that order, for word numbers laid end to end."""
    text = _Sequences(words, sizes, np.arange(len(sizes)))
    found = np.empty((0, 4), np.int64)

    def add(starts: np.ndarray, ends: np.ndarray, periods: np.ndarray) -> np.ndarray:
        own = np.searchsorted(text.starts, starts, side="right") - 1
        rows = np.column_stack([text.owners[own], starts - text.starts[own], ends - starts, periods])
        rows = np.concatenate([found, rows])
        rows = rows[np.lexsort(rows.T[[3, 2, 1, 0]])]
        # One stretch is reported with its smallest period.
        return rows[np.append(True, (rows[1:, :3] != rows[:-1, :3]).any(axis=1))] if len(rows) else rows

    for period in range(1, SMALL):
        text = text.at_least(REPEATS * period)
        if not len(text.sizes):
            return found[found[:, 2] >= least_words]
        starts, ends = _near_periods(text.words, period)
        found = add(starts, ends, np.full(len(starts), period))

    scale = SMALL
    while len((text := text.at_least(REPEATS * scale)).sizes):
        size = len(text.words)
        hashes, width = mix(text.words), 1
        while width < scale:
            hashes, width = pair_hashes(hashes[:-width], hashes[width:]), width * 2
        place = np.full(len(sizes), -1)
        place[text.owners] = text.starts
        loops = found[(found[:, 3] * REPEATS <= scale) & (found[:, 2] >= scale) & (place[found[:, 0]] >= 0)]
        loop_starts = place[loops[:, 0]] + loops[:, 1]
        looping = marked(size, loop_starts, loop_starts + loops[:, 2] - scale + 1)[:len(hashes)]
        room = np.repeat(np.append(text.starts + text.sizes, 0), np.append(text.sizes + 1, 1)) - np.arange(size)
        places = _selected(hashes, scale, looping, room)
        starts, ends, periods = _proposals(pair_hashes(hashes[places], hashes[places + scale]), places, scale)
        step = max(8, scale // 4)
        starts = _extend(text.words, starts - 1, periods, step, -1) + 1
        ends = _extend(text.words, ends, periods, step, 1) + periods
        long = ends - starts >= REPEATS * periods
        found = add(starts[long], ends[long], periods[long])
        scale *= 2
    return found[found[:, 2] >= least_words]


def find(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The periodic runs of every document's whole text, and the text without their repeats.

    Columns: doc_id, n_words, runs (start, length and period in words, by start and then period) and collapsed: the
    words, joined by single spaces, without those that a run holds after its first period.  Only runs of
    ``least_words`` or more count.

    A null or empty text has no words, no runs and an empty collapsed text.  Rows are independent: repeated rows and
    ids each get their own result, and columns other than doc_id and text are ignored.  An empty table gives an empty
    result.  A text of any length is taken whole; memory grows with the longest text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words, starts = split_words(batch.column("text"))
            sizes = np.diff(starts)
            found = find_runs(word_numbers(words), sizes, least_words)
            first = starts[found[:, 0]] + found[:, 1]
            kept = ~marked(len(words), first + found[:, 3], first + found[:, 2])
            offsets = np.append(0, np.cumsum(kept))[starts]
            left = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words.filter(pa.array(kept)))
            rows = pa.StructArray.from_arrays([pa.array(found[:, k]) for k in (1, 2, 3)], ["start", "length", "period"])
            per_text = np.searchsorted(found[:, 0], np.arange(len(sizes) + 1))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.array(sizes),
                pa.ListArray.from_arrays(pa.array(per_text, pa.int32()), rows),
                pc.binary_join(left, " "),
            ], ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text")).mapInArrow(
        run, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
