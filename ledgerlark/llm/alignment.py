"""Alignment of two tokenizers over the same texts, and how often each pair of their tokens meets.

Wherever a token of both tokenizers ends at the same byte, the texts are cut into groups.  Tokens whose byte ranges
overlap are linked.  Counted over a corpus, the links say which token of one vocabulary stands for which of the other;
embeddings can be carried over or models compared by them.

The work runs on Arrow tables of a few megabytes of text, the slices: each counts its own pairs, Spark adds the counts
up, and each slice gets back the totals of its own pairs only.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlark.llm.batches import text_slices, texts_of
from ledgerlark.llm.bpe import Sequences, byte_characters
from ledgerlark.session import run_folder

SLICE_BYTES = 2 << 20
KNOWN_WORDS = 300_000  # words remembered by a worker before it starts anew
KNOWN_TOKENS = 2_000_000
TOGETHER = 64  # new words that are encoded in one text
INNER_SPACE = re.compile(r"(?<=\S) (?=\S)")  # both tokenizers start a new token at such a space
WIDE_SPACE = re.compile(r"\s\s")
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


class TokenizerPair:
    """A byte-level BPE (A) and a piece model (B), both applied to a space and the text."""

    def __init__(self, bpe_json: bytes, piece_model: bytes):
        self.a = Tokenizer.from_str(bpe_json.decode())
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        as_byte = {c: i for i, c in enumerate(byte_characters())}
        tokens = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.a_bytes = [bytes(as_byte[c] for c in t) if all(c in as_byte for c in t) else t.encode() for t in tokens]
        self.b_bytes = [self._piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in own]) for own in (self.a_bytes, self.b_bytes))
        # Each id as text with what may follow it in a written group.
        self.a_written = pa.array([f"{i}{end}" for end in ",|" for i in range(len(self.a_bytes))])
        self.b_written = pa.array([f"{i}{end}" for end in ",;" for i in range(len(self.b_bytes))])
        self._forget()

    @staticmethod
    def _piece_bytes(piece: str) -> bytes:
        byte = BYTE_PIECE.fullmatch(piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.known_a, self.known_b, self.faithful = Sequences([]), Sequences([]), np.empty(0, bool)

    def _encode_apart(self, words: list[str]) -> tuple[Sequences, Sequences, np.ndarray]:
        """The ids of each word behind a space, and whether both rows of tokens give its bytes back."""
        a = [e.ids for e in self.a.encode_batch_fast([f" {w}" for w in words], add_special_tokens=False)]
        b = self.b.encode(words, num_threads=1)  # this library adds the space itself
        same = [self._joined(self.a_bytes, x) == self._joined(self.b_bytes, y) == f" {w}".encode()
                for w, x, y in zip(words, a, b, strict=True)]
        return Sequences(a), Sequences(b), np.array(same, bool)

    def _encode_together(self, words: list[str]) -> tuple[Sequences, Sequences, np.ndarray]:
        """The same for words without outer white space, many of them in one text, which takes half the time."""
        texts = [" ".join(words[i:i + TOGETHER]) for i in range(0, len(words), TOGETHER)]
        a = Sequences([e.ids for e in self.a.encode_batch_fast([f" {t}" for t in texts], add_special_tokens=False)])
        b = Sequences(self.b.encode(texts, num_threads=1))
        data = "".join(f" {t}" for t in texts).encode()
        if not self._joined(self.a_bytes, a.flat.tolist()) == self._joined(self.b_bytes, b.flat.tolist()) == data:
            return self._encode_apart(words)
        word_ends = np.cumsum([len(w.encode()) + 1 for w in words])
        for known, sizes in ((a, self.a_sizes), (b, self.b_sizes)):
            ends = np.searchsorted(np.cumsum(sizes[known.flat]), word_ends) + 1
            known.sizes = np.diff(ends, prepend=0)
            known.starts = ends - known.sizes
        return a, b, np.ones(len(words), bool)

    @staticmethod
    def _joined(token_bytes: list[bytes], ids: list[int]) -> bytes:
        return b"".join(map(token_bytes.__getitem__, ids))

    def _learn(self, words: set[str]) -> None:
        plain = [w for w in words if w and w == w.strip() and "▁" not in w]
        for own, encode in ((plain, self._encode_together), (list(words.difference(plain)), self._encode_apart)):
            if own:
                a, b, faithful = encode(own)
                self.known.update(zip(own, range(len(self.known), len(self.known) + len(own)), strict=True))
                self.known_a.add(a)
                self.known_b.add(b)
                self.faithful = np.append(self.faithful, faithful)

    def encode(self, texts: list[str]) -> tuple[pa.ListArray, pa.ListArray]:
        """The ids of both tokenizers for a space and each whole text.

        Empty texts, and those that either row of tokens does not give back byte for byte, have no ids.  No token
        crosses a single space from the visible text before it, so each word is encoded once and then looked up.
        """
        if len(self.known) > KNOWN_WORDS or len(self.known_a.flat) > KNOWN_TOKENS:
            self._forget()
        words = [
            [] if not t else t.split(" ") if t == t.strip() and not WIDE_SPACE.search(t) else INNER_SPACE.split(t)
            for t in texts
        ]
        self._learn(set(chain.from_iterable(words)).difference(self.known))
        sizes = np.array([len(own) for own in words], np.int64)
        which = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64, sizes.sum())
        owners = np.repeat(np.arange(len(texts)), sizes)
        bad = np.zeros(len(texts), bool)
        bad[owners[~self.faithful[which]]] = True
        which, owners = which[~bad[owners]], owners[~bad[owners]]

        def lists(known: Sequences) -> pa.ListArray:
            per_text = np.bincount(owners, known.sizes[which], len(texts)).astype(np.int64)
            return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(per_text)), pa.int32()), known.join(which))

        return lists(self.known_a), lists(self.known_b)


@lru_cache(maxsize=1)
def _pair(bpe_json: bytes, piece_model: bytes) -> TokenizerPair:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    return TokenizerPair(bpe_json, piece_model)


def _token_ends(ids: pa.ListArray, sizes: np.ndarray) -> pa.Table:
    """Every token with its document, the byte of that document where it ends, and its place among all tokens."""
    flat, document = ids.flatten(), pc.list_parent_indices(ids)
    ends = pc.cumulative_sum(pa.array(sizes[flat.to_numpy()], pa.int64()))
    before = np.append(0, ends.to_numpy())[ids.offsets.to_numpy()]
    return pa.table({"document": pc.cast(document, pa.int64()), "end": pc.subtract(ends, pa.array(before).take(document)),
                     "place": pa.array(np.arange(len(flat))), "id": flat})


def _document_ends(ends: pa.Table) -> np.ndarray:
    """Document and end as one number, rising from token to token."""
    return ends["document"].to_numpy() << 32 | ends["end"].to_numpy()


def _written(pair: TokenizerPair, a: pa.Table, b: pa.Table, a_cut: np.ndarray, b_cut: np.ndarray, n: int) -> pa.Array:
    """The groups of each of ``n`` documents: ids joined by commas, A and B by a bar, groups by semicolons."""
    order = np.argsort(np.concatenate([np.append(0, np.cumsum(a_cut))[:-1] * 2, np.append(0, np.cumsum(b_cut))[:-1] * 2 + 1]),
                       kind="stable")
    parts = pa.concat_arrays([
        pair.a_written.take(pa.array(a["id"].to_numpy() + a_cut * len(pair.a_bytes))),
        pair.b_written.take(pa.array(b["id"].to_numpy() + b_cut * len(pair.b_bytes))),
    ]).take(pa.array(order))
    sizes = np.bincount(a["document"].to_numpy(), minlength=n) + np.bincount(b["document"].to_numpy(), minlength=n)
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), parts), "")
    return pc.utf8_slice_codeunits(joined, 0, -1)  # without the last semicolon


def align_slice(pair: TokenizerPair, texts: list[str]) -> tuple[dict[str, pa.Array], pa.Table]:
    """The columns of ``align`` for some texts, and the table (a, b, n) of their linked id pairs."""
    a_ids, b_ids = pair.encode(texts)
    a, b = _token_ends(a_ids, pair.a_sizes), _token_ends(b_ids, pair.b_sizes)
    a_key, b_key = _document_ends(a), _document_ends(b)
    common = pa.table({"end": a_key, "a": a["place"]}).join(
        pa.table({"end": b_key, "b": b["place"]}), "end", join_type="inner", use_threads=False)
    a_cut, b_cut = np.zeros(len(a), bool), np.zeros(len(b), bool)
    a_cut[common["a"].to_numpy()] = True
    b_cut[common["b"].to_numpy()] = True

    # A link's shared bytes end where one of its tokens ends: look up the other token there.
    b_only = np.flatnonzero(~b_cut)
    left = np.concatenate([np.arange(len(a)), np.searchsorted(a_key, b_key[b_only])])
    right = np.concatenate([np.searchsorted(b_key, a_key), b_only])
    links = pa.table({"document": a["document"].to_numpy()[left],
                      "pair": a["id"].to_numpy()[left].astype(np.int64) << 32 | b["id"].to_numpy()[right]})
    per_document = links.group_by(["document", "pair"], use_threads=False).aggregate([([], "count_all")])
    per_slice = per_document.group_by("pair", use_threads=False).aggregate([("count_all", "sum")])
    codes, order = per_slice["pair"].to_numpy(), np.argsort(per_document["document"].to_numpy(), kind="stable")
    by_code = np.argsort(codes)
    place = by_code[np.searchsorted(codes, per_document["pair"].to_numpy()[order], sorter=by_code)]
    n, document = len(texts), a["document"].to_numpy()
    offsets = np.searchsorted(per_document["document"].to_numpy()[order], np.arange(n + 1))

    def lists(values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))

    return {
        "n_a": pc.cast(pc.list_value_length(a_ids), pa.int64()),
        "n_b": pc.cast(pc.list_value_length(b_ids), pa.int64()),
        "n_groups": pa.array(np.bincount(document[a_cut], minlength=n)),
        "groups": _written(pair, a, b, a_cut, b_cut, n),
        "pairs": lists(place),
        "times": lists(per_document["count_all"].to_numpy()[order]),
    }, pa.table({"a": codes >> 32, "b": codes & 0xFFFFFFFF, "n": per_slice["count_all_sum"]})


def read_vocabularies(folder: str | None = None, a: str = "byte_bpe_50k.json", b: str = "piece_bpe_32k.model") -> tuple:
    """The contents of both tokenizers' files, read once by the driver; tasks receive them with their code."""
    found = []
    for name in (a, b):
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
            found.append(f.read())
    return tuple(found)


COUNTED = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())]))


def align(docs: DataFrame, vocabularies: tuple) -> DataFrame:
    """Both tokenizers' tokens of every document, aligned by bytes.

    Columns: doc_id, n_a, n_b, n_groups and groups (``a1,a2|b1;a3|b2,b3``: decimal ids in order), and for the counts
    slice, pairs and times (the document's linked id pairs, as places in its slice's list, and how often each is
    linked) and counted (the slice's list, on the first of its rows only).

    Texts that are null, empty or not given back byte for byte by both tokenizers have no tokens.  Rows are independent:
    repeated rows and ids each get their own result; columns other than doc_id and text are ignored.  An empty table
    gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, first = _pair(*vocabularies), TaskContext.get().partitionId() << 32
        for number, batch in enumerate(text_slices(batches, "text", SLICE_BYTES), first):
            columns, counted = align_slice(pair, texts_of(batch, "text"))
            counted = pa.StructArray.from_arrays(
                [counted[k].combine_chunks().cast(COUNTED.value_type.field(k).type) for k in "abn"], fields=list(COUNTED.value_type))
            offsets = np.full(batch.num_rows + 1, len(counted))
            offsets[0] = 0
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), **columns, "slice": pa.array(np.full(batch.num_rows, number)),
                "counted": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), counted),
            })

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text")).mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, groups string, pairs array<int>, times array<int>, "
             "slice long, counted array<struct<a:int,b:int,n:long>>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """a, b and total: how many links of the whole corpus hold each pair of ids."""
    return aligned.select(F.inline("counted")).groupBy("a", "b").agg(F.sum("n").alias("total"))


def with_counts(aligned: DataFrame) -> DataFrame:
    """The rows of ``align`` with n_links, n_best and count_sum instead of the columns of the slices.

    A link's count is that of its id pair in the whole corpus.  n_best counts the document's links that no other pair
    with the same B id exceeds; count_sum adds up the counts of all its links.
    """
    spark, folder = aligned.sparkSession, run_folder(aligned.sparkSession, "alignment")
    aligned.write.parquet(f"{folder}/aligned")
    aligned = spark.read.parquet(f"{folder}/aligned")
    pair_counts(aligned).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    counts = counts.join(counts.groupBy("b").agg(F.max("total").alias("most")), "b").select(
        "a", "b", "total", (F.col("total") == F.col("most")).alias("best"))
    own = aligned.where("size(counted) > 0").select(
        F.col("slice").alias("part"), F.posexplode("counted").alias("place", "pair"))
    own = own.select("part", "place", "pair.a", "pair.b").join(counts, ["a", "b"]).select("part", "place", "total", "best")
    documents = aligned.drop("counted")
    kept = [name for name in documents.columns if name not in ("slice", "pairs", "times")]

    def add_up(rows: pa.Table, totals: pa.Table) -> pa.Table:
        total, best = np.zeros((2, len(totals)), np.int64)
        total[totals["place"].to_numpy()] = totals["total"].to_numpy()
        best[totals["place"].to_numpy()] = totals["best"].to_numpy()
        pairs, times = (rows[name].combine_chunks() for name in ("pairs", "times"))
        owner = pc.list_parent_indices(pairs).to_numpy()
        place, often = pairs.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        found = rows.select(kept)
        for name, values in (("n_links", often), ("n_best", often * best[place]), ("count_sum", often * total[place])):
            sums = np.zeros(len(rows), np.int64)
            np.add.at(sums, owner, values)
            found = found.append_column(name, pa.array(sums))
        return found

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(kept).schema)
    return documents.groupBy("slice").cogroup(own.groupBy("part")).applyInArrow(
        add_up, f"{fields}, n_links long, n_best long, count_sum long")
