"""Language identification word by word with a linear-chain conditional random field.

Each word is scored by its letter n-grams, those at its start and end (affixes) apart from inner ones, and by a
lexicon entry if it is a frequent word.  Learned transitions link neighbouring words, and forward-backward gives each
word's probabilities, so a text that switches between languages is labelled in parts.  A document gets the language
with the largest share of its words' probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlark.llm.batches import text_slices, texts_of

NGRAMS = (2, 3)  # letters; a word's edge counts as one, which makes prefixes and suffixes
GRAM_SLOTS = 1 << 16
LEXICON_SLOTS = 1 << 14
SAMPLE_DOCS = 300  # of each language, about
SAMPLE_CHARS = 800  # of each sampled document, from a place that its hash picks
SWITCH_WORDS = 20  # training text changes document after as many words
STEPS = 25
UNDETERMINED = "und"

_LETTERS = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@dataclass(frozen=True)
class Model:
    languages: list[str]
    weights: np.ndarray  # slots x languages: n-grams, then lexicon, then an unused row
    transitions: np.ndarray  # from x to
    lexicon: np.ndarray  # for each lexicon slot the hash of its word, or 0


@dataclass(frozen=True)
class Features:
    """Weight rows of all words in some texts, laid end to end."""

    grams: list[np.ndarray]  # for each n one row for each letter and for each word's end
    firsts: np.ndarray  # where each word starts in them
    entries: np.ndarray  # the lexicon's row of each word
    sizes: np.ndarray  # words in each text

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """The score of each word for each language."""
        total = sum(weights.take(rows, axis=0) for rows in self.grams)
        return np.add.reduceat(total, self.firsts, axis=0) + weights[self.entries]


def _features(texts: list[str], lexicon: np.ndarray) -> Features:
    text = "".join(f" {t.lower()} " for t in texts)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _LETTERS[codes]
    codes = np.where(letter, codes, 0).astype(np.uint64)
    starts = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
    ends = np.flatnonzero(letter[:-1] & ~letter[1:]) + 1
    if not len(starts):
        return Features([], starts, starts, np.zeros(len(texts), np.int64))
    sizes = ends - starts
    # One row for each letter: the n-gram that ends on it or, for the last row, on the edge after the word.
    odd, unused = np.uint64(0x9E3779B97F4A7C15), GRAM_SLOTS + LEXICON_SLOTS
    mixed = (codes + np.uint64(1)) * odd
    firsts = np.cumsum(sizes + 1) - sizes - 1
    places = np.repeat(starts - firsts, sizes + 1) + np.arange(len(sizes) + sizes.sum())
    before = places - np.repeat(starts, sizes + 1)  # letters of the word before this place
    value, grams = mixed[places], []
    for n in range(2, max(NGRAMS) + 1):
        value = value * np.uint64(0x100000001B3) + mixed[places - (n - 1)]
        if n in NGRAMS:
            slots = ((value * odd) >> np.uint64(65 - GRAM_SLOTS.bit_length())).astype(np.int64)
            grams.append(slots if n == 2 else np.where(before + 2 >= n, slots, unused))
    words = _word_hashes(mixed, places, before, sizes)
    slot = (words >> np.uint64(40)).astype(np.int64) % LEXICON_SLOTS
    entries = np.where(lexicon[slot] == words, GRAM_SLOTS + slot, unused)
    limits = np.cumsum([len(t.lower()) + 2 for t in texts])
    return Features(grams, firsts, entries, np.diff(np.searchsorted(starts, limits), prepend=0))


def _word_hashes(mixed: np.ndarray, places: np.ndarray, before: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each word from its letters and their positions; never 0."""
    factor = (before.astype(np.uint64) * np.uint64(2) + np.uint64(3)) * np.uint64(0xC2B2AE3D27D4EB4F)
    inner = before < np.repeat(sizes, sizes + 1)
    parts = np.where(inner, (mixed[places] ^ factor) * np.uint64(0x165667B19E3779F9), np.uint64(0))
    parts ^= parts >> np.uint64(29)
    return np.add.reduceat(parts, np.cumsum(sizes + 1) - sizes - 1) | np.uint64(1)


def forward_backward(scores: np.ndarray, transitions: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each word's label, and the forward messages, for many texts laid end to end.

    ``new`` marks the first word of each text.  The chain is cut into rows of equal length.  All rows are multiplied
    through at once, then the messages between rows are passed on, and then those within all rows at once.
    """
    n, k = scores.shape
    width = max(1, int(n ** 0.5))
    rows = -(-n // width)
    potential = np.ones((rows * width, k))
    potential[:n] = np.exp(scores - scores.max(axis=1, keepdims=True))
    start = np.ones(rows * width, bool)
    start[:n] = new
    # By place first, as the steps below go from place to place.
    potential = np.ascontiguousarray(potential.reshape(rows, width, k).swapaxes(0, 1))
    start = start.reshape(rows, width).T
    move = np.exp(transitions - transitions.max())

    def sweep(potential: np.ndarray, start: np.ndarray, move: np.ndarray) -> np.ndarray:
        product = np.tile(np.eye(k), (rows, 1, 1))
        for at in range(width):
            moved = (product.reshape(-1, k) @ move).reshape(rows, k, k)
            if start[at].any():
                moved[start[at]] = product[start[at]].sum(axis=2, keepdims=True)
            product = moved * potential[at][:, None]
            if at % 8 == 7:
                product /= product.max(axis=(1, 2), keepdims=True)
        entry, message = np.empty((rows, k)), np.full(k, 1 / k)
        for row in range(rows):
            entry[row] = message
            message = message @ product[row]
            message = message / message.sum()
        out = np.empty_like(potential)
        for at in range(width):
            moved = entry @ move
            moved[start[at]] = 1
            entry = moved * potential[at]
            entry /= entry.sum(axis=1, keepdims=True)
            out[at] = entry
        return out

    forward = sweep(potential, start, move)
    # Backwards, a text starts at its last word.
    last = np.append(start.T.ravel()[1:], True).reshape(rows, width).T
    backward = sweep(potential[::-1, ::-1], last[::-1, ::-1], move.T)[::-1, ::-1]
    both = (forward * backward / potential).swapaxes(0, 1).reshape(-1, k)[:n]
    forward = forward.swapaxes(0, 1).reshape(-1, k)[:n]
    return both / both.sum(axis=1, keepdims=True), forward


def train(texts: list[str], labels: list[str], steps: int = STEPS) -> Model:
    """Fit the model to labelled texts by gradient ascent on the likelihood of their words' labels."""
    languages = sorted(set(labels))
    k = len(languages)
    counts: dict[str, Counter] = {language: Counter() for language in languages}
    for text, label in zip(texts, labels, strict=True):
        counts[label].update("".join(c if c.isalpha() else " " for c in text.lower()).split())
    lexicon = np.zeros(LEXICON_SLOTS, np.uint64)
    frequent = [word for own in counts.values() for word, n in own.most_common(500) if n >= 5]
    if frequent:
        hashes = _lexicon_hashes(frequent)
        lexicon[(hashes >> np.uint64(40)).astype(np.int64) % LEXICON_SLOTS] = hashes
    weights = np.zeros((GRAM_SLOTS + LEXICON_SLOTS + 1, k), np.float32)
    transitions = np.zeros((k, k))
    features = _features(texts, lexicon)
    n_words = len(features.firsts)
    if k < 2 or not n_words:
        return Model(languages, weights, transitions, lexicon)

    # Pieces of the texts in an order without pattern: one long text that switches languages.
    order = np.random.default_rng(7)
    label = np.repeat(np.searchsorted(languages, labels), features.sizes)
    piece = np.arange(len(label)) // SWITCH_WORDS
    words = np.argsort(order.permutation(piece[-1] + 1)[piece], kind="stable")
    label, new = label[words], np.arange(len(label)) == 0
    truth = np.eye(k)[label]
    owner = np.repeat(np.arange(n_words), np.diff(np.append(features.firsts, len(features.grams[0]))))
    seen_moves = np.zeros((k, k))
    np.add.at(seen_moves, (label[:-1], label[1:]), 1)
    size, unused = len(weights), len(weights) - 1
    means = [np.zeros_like(weights), np.zeros_like(transitions)]
    squares = [np.zeros_like(weights), np.zeros_like(transitions)]
    for step in range(1, steps + 1):
        scores = features.scores(weights)[words]
        found, forward = forward_backward(scores, transitions, new)
        miss = np.empty((len(words), k))
        miss[words] = truth - found
        spread = miss[owner]
        slope = np.stack([
            sum((np.bincount(rows, spread[:, j], size) for rows in features.grams),
                np.bincount(features.entries, miss[:, j], size))
            for j in range(k)
        ], axis=1)
        slope = slope / len(words) - 1e-6 * weights
        slope[unused] = 0
        # Expected moves: what comes in by the forward message, and goes on to the next word's probabilities.
        arrive = forward[:-1, :, None] * np.exp(transitions)
        arrive = arrive / arrive.sum(axis=1, keepdims=True)
        moves = (arrive * found[1:, None, :]).sum(axis=0)
        for at, (value, own) in enumerate(((weights, slope), (transitions, (seen_moves - moves) / len(words)))):
            means[at] = 0.9 * means[at] + 0.1 * own
            squares[at] = 0.99 * squares[at] + 0.01 * own ** 2
            value += 0.1 * (means[at] / (1 - 0.9 ** step)) / (np.sqrt(squares[at] / (1 - 0.99 ** step)) + 1e-8)
    return Model(languages, weights, transitions, lexicon)


def _lexicon_hashes(words: list[str]) -> np.ndarray:
    codes = np.frombuffer("".join(f" {w} " for w in words).encode("utf-32-le", "surrogatepass"), np.uint32)
    mixed = (np.where(_LETTERS[codes], codes, 0).astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    sizes = np.array([len(w) for w in words])
    starts = np.cumsum(sizes + 2) - sizes - 1
    places = np.repeat(starts - (np.cumsum(sizes + 1) - sizes - 1), sizes + 1) + np.arange((sizes + 1).sum())
    return _word_hashes(mixed, places, places - np.repeat(starts, sizes + 1), sizes)


def label_words(texts: list[str], model: Model) -> list[np.ndarray]:
    """For each text the probabilities of its words (runs of letters) for each of the model's languages."""
    features = _features(texts, model.lexicon)
    sizes = features.sizes
    if not sizes.sum():
        return [np.zeros((0, len(model.languages)))] * len(texts)
    new = np.zeros(sizes.sum(), bool)
    new[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
    found, _ = forward_backward(features.scores(model.weights), model.transitions, new)
    return np.split(found, np.cumsum(sizes)[:-1])


def fit(labelled: DataFrame, docs_each: int = SAMPLE_DOCS, chars: int = SAMPLE_CHARS) -> Model | None:
    """A model from about ``docs_each`` documents of each language and at most ``chars`` characters of each.

    The columns are ``text`` and ``lang``; rows without either take no part.  The sample follows a hash of the text.
    Returns None if nothing is labelled.
    """
    usable = labelled.where("lang is not null and text is not null and text rlike '\\\\p{L}'")
    counts = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}
    if not counts:
        return None
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    wanted = F.lit(False)
    for language, n in counts.items():
        wanted = wanted | ((F.col("lang") == language) & (draw < int((1 << 30) * min(1.0, docs_each / n))))
    room = F.greatest(F.length("text") - chars, F.lit(0)) + 1
    start = F.pmod(F.xxhash64(F.lit(1), "text"), room).cast("int") + 1
    rows = (usable.where(wanted).select("lang", F.substring("text", start, F.lit(chars)).alias("text"))
            .limit(2 * docs_each * len(counts)).collect())
    rows.sort()
    return train([row["text"] for row in rows], [row["lang"] for row in rows])


def predict(docs: DataFrame, model: Model | None, columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The given columns with lang_pred and score (0 to 1: the language's share of the words' probability).

    Whole texts are labelled.  A null text, one without letters, or any text without a model, is ``und`` with score 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 2 << 20):
            languages, scores = [], []
            for found in label_words(texts_of(batch, "text"), model) if model else [[]] * batch.num_rows:
                share = found.mean(axis=0) if len(found) else np.zeros(1)
                best = int(share.argmax())
                languages.append(model.languages[best] if len(found) else UNDETERMINED)
                scores.append(min(1.0, float(share[best])))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                [*columns, "lang_pred", "score"])

    own = docs.select(*dict.fromkeys([*columns, "text"]))
    schema = ", ".join(f"`{c}` {own.schema[c].dataType.simpleString()}" for c in columns)
    return own.mapInArrow(run, f"{schema}, lang_pred string, score double")
