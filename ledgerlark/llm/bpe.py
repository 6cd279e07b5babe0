"""Byte-level BPE encoding and decoding with the tokenizers library over Arrow batches.

A rank file lists every token's bytes and its rank, which is also its id.  The tokenizers library wants
characters instead of bytes, so each byte is written as one printable character; decoding reverses that table
and joins the bytes before any text is made, which keeps characters that were split over two tokens whole.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models

from ledgerlark.llm.batches import text_slices, texts_of

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# The rank files' split pattern: tokens never cross from one match to the next.
PIECES = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
NEXT_TO_SPACE = re.compile(r" \s|\s ")
KNOWN_WORDS = 1_000_000  # words remembered by a worker before it starts anew


def byte_characters() -> list[str]:
    """The printable character that stands for each byte.

    Visible Latin-1 characters stand for themselves; the others take the code points from 256 on, in order.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


class Sequences:
    """Id sequences laid end to end, so that any choice of them is joined by one numpy gather."""

    def __init__(self, parts: list[list[int]]):
        self.flat = np.array(list(chain.from_iterable(parts)), np.int32)
        self.sizes = np.array([len(p) for p in parts], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def join(self, which: np.ndarray) -> np.ndarray:
        sizes = self.sizes[which]
        shift = self.starts[which] - (np.cumsum(sizes) - sizes)
        return self.flat[np.repeat(shift, sizes) + np.arange(sizes.sum())]

    def add(self, more: "Sequences") -> None:
        self.starts = np.concatenate([self.starts, more.starts + len(self.flat)])
        self.sizes = np.concatenate([self.sizes, more.sizes])
        self.flat = np.concatenate([self.flat, more.flat])


class ByteBpe:
    """Encoder and decoder for the contents of one rank file."""

    def __init__(self, rank_lines: bytes):
        pairs = (line.split() for line in rank_lines.splitlines() if line)
        self.token_bytes = {int(rank): base64.b64decode(token) for token, rank in pairs}
        table = byte_characters()
        names = {rank: "".join(table[b] for b in token) for rank, token in self.token_bytes.items()}
        ids = {name: rank for rank, name in names.items()}
        # Any two neighbours whose joined bytes are a token may merge, the lowest rank first.
        merges = [
            (name[:cut], name[cut:])
            for _, name in sorted(names.items())
            for cut in range(1, len(name))
            if name[:cut] in ids and name[cut:] in ids
        ]
        self.tokenizer = Tokenizer(models.BPE(vocab=ids, merges=merges, ignore_merges=True, cache_capacity=0))
        self.characters = dict(enumerate(table))
        top = max(names) + 1
        # Text is joined much faster than bytes: one character stands for each byte.
        self.bytes = [self.token_bytes.get(i, b"").decode("latin-1") for i in range(top)]
        self.sizes = np.array([len(token) for token in self.bytes])
        self.decimals = [str(i) for i in range(top)]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}  # words that follow a space
        self.known_ids = Sequences([])

    def _encode_parts(self, parts: list[str]) -> list[list[int]]:
        """Ids of texts or words.  The library gets the bytes of each piece as one character each."""
        pieces = [PIECES.findall(part) for part in parts]
        found = iter(self.tokenizer.encode_batch_fast(
            [p.encode().decode("latin-1").translate(self.characters) for own in pieces for p in own],
            add_special_tokens=False))
        return [[i for _ in own for i in next(found).ids] for own in pieces]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of every whole text.

        No token crosses a single space from the visible text before it, so such texts are encoded word by word,
        and a word that comes again is looked up.  Texts with longer white space are encoded in one piece.
        """
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        words = [[text] if NEXT_TO_SPACE.search(text) else text.split(" ") for text in texts]
        new = list(set(chain.from_iterable(own[1:] for own in words)).difference(self.known))
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        self.known_ids.add(Sequences(self._encode_parts([f" {word}" for word in new])))
        return [
            np.concatenate([
                np.array(first, "int32"),
                self.known_ids.join(np.fromiter(map(self.known.__getitem__, own[1:]), np.int64, len(own) - 1)),
            ])
            for own, first in zip(words, self._encode_parts([own[0] for own in words]), strict=True)
        ]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of all tokens, joined before any text is made of them."""
        return "".join(map(self.bytes.__getitem__, ids.tolist())).encode("latin-1")

    def written(self, ids: np.ndarray) -> bytes:
        """The decimal ids, joined by commas."""
        return ",".join(map(self.decimals.__getitem__, ids.tolist())).encode()

    def offsets(self, text: str, ids: np.ndarray) -> list[tuple[int, int]]:
        """For each id the span of characters that its bytes belong to; a split character is in both spans."""
        owner = [at for at, c in enumerate(text) for _ in range(len(c.encode()))]
        spans, at = [], 0
        for end in np.cumsum(self.sizes[ids]).tolist():
            spans.append((owner[at], owner[end - 1] + 1))
            at = end
        return spans

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids))


@lru_cache(maxsize=2)
def _codec(rank_lines: bytes) -> ByteBpe:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    return ByteBpe(rank_lines)


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """The rank file's contents, read once by the driver; tasks receive them with their code."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """doc_id, ids, starts and ends (character offsets) for every whole text; null text has no ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks)
        for batch in text_slices(batches, "text", 1 << 20):
            texts = texts_of(batch, "text")
            found = [(ids, codec.offsets(text, ids)) for text, ids in zip(texts, codec.encode(texts), strict=True)]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.array([ids for ids, _ in found], pa.list_(pa.int32())),
                pa.array([[a for a, _ in spans] for _, spans in found], pa.list_(pa.int32())),
                pa.array([[b for _, b in spans] for _, spans in found], pa.list_(pa.int32())),
            ], ["doc_id", "ids", "starts", "ends"])

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, ids array<int>, starts array<int>, ends array<int>")


def encode_ids(docs: DataFrame, ranks: bytes) -> DataFrame:
    """doc_id, n_tokens and ids for every whole text; null text has no ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks)
        for batch in text_slices(batches, "text", 1 << 20):
            found = codec.encode(texts_of(batch, "text"))
            sizes = np.array([len(ids) for ids in found], np.int64)
            ids = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()),
                                           pa.array(np.concatenate(found), pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), ids],
                                             ["doc_id", "n_tokens", "ids"])

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids array<int>")


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """doc_id and the decoded bytes of every row of ids; null ids give no bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                data = [codec.decode(np.array(ids or [], np.int64)) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(data, pa.binary())],
                                                 ["doc_id", "data"])

    return encoded.select(encoded["doc_id"].cast("long").alias("doc_id"), "ids").mapInArrow(
        run, "doc_id long, data binary")


def round_trip(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Encode every whole text, decode the ids, and return the digests of both.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas), decoded_sha256 (of the decoded
    bytes).  A null or empty text has no tokens, and both digests are those of an empty string.  Rows are
    independent: repeated ids and rows each get their own result row, and other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks)
        for batch in text_slices(batches, "text", 1 << 20):
            found = codec.encode(texts_of(batch, "text"))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.array([len(ids) for ids in found], pa.int64()),
                pa.array([hashlib.sha256(codec.written(ids)).hexdigest() for ids in found], pa.string()),
                pa.array([hashlib.sha256(codec.decode(ids)).hexdigest() for ids in found], pa.string()),
            ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
