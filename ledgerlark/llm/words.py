"""The words of whole texts, taken from Arrow batches.

Words are runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words laid end to end, and where each text's words start (with the total at the end).

    A null text has no words.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
    words, starts = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    full = pc.not_equal(words, "").to_numpy(zero_copy_only=False)  # an empty text splits into one empty word
    if full.all():
        return words, starts - starts[0]
    return words.filter(pa.array(full)), np.append(0, np.cumsum(full))[starts - starts[0]]


def word_numbers(words: pa.Array) -> np.ndarray:
    """A number for each word; equal words have equal numbers."""
    return words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers, one to one."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def pair_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ordered pair of hashes."""
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + right)


def marked(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in any of the stretches from a start up to its end."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0
