"""SimHash near-duplicate groups: 64-bit fingerprints, compared tile by tile.

Equal fingerprints are first reduced to one.  Two fingerprints that differ in at most r bits agree on at least one
of r + 1 blocks of bits, so each is filed under its r + 1 block values, and rows are compared within a value only.
The sorted rows are cut into tiles; tiles are compared by exclusive-or and bit counts, and a pair of tiles is skipped
where its value ranges or population counts rule out any link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlark.llm.batches import free_name, text_slices, texts_of
from ledgerlark.llm.components import components

SHINGLE_WORDS = 3
RADIUS = 3
TILE = 512
BLOCK_ROWS = 1 << 16  # fingerprints of one block value that a task compares, at most about
TO_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprints(texts: list[str], words: int = SHINGLE_WORDS) -> np.ndarray:
    """The fingerprint of each text: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A text of fewer words is one shingle;
    a text without words gets zero.
    """
    hashes, sizes, digest = [], [], xxhash.xxh64_intdigest
    for text in texts:
        own = text.encode("utf-8", "surrogatepass").translate(TO_LOWER).split()
        if len(own) < words:
            shingles = [b" ".join(own)] if own else []
        else:
            shingles = map(b" ".join, zip(*(own[i:] for i in range(words)), strict=False))
        before = len(hashes)
        hashes += [digest(s, 42) for s in shingles]
        sizes.append(len(hashes) - before)
    out, counts = np.zeros(len(texts), np.uint64), np.array(sizes, np.int64)
    filled = np.flatnonzero(counts)
    if len(filled):
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        starts = (np.cumsum(counts) - counts)[filled]
        votes = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
        set_bits = (2 * votes > counts[filled, None]).astype(np.uint8)
        out[filled] = np.packbits(set_bits, axis=1, bitorder="little").view("<u8").ravel()
    return out


def add_fingerprints(docs: DataFrame, column: str, words: int = SHINGLE_WORDS) -> DataFrame:
    """The same rows with the text's fingerprint as a long; null text counts as empty."""
    names = [*docs.columns, column]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            prints = fingerprints(texts_of(batch, "text"), words).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(prints)], names)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{schema}, `{column}` long")


def _hang(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of linked rows a and b; root holds each row's smallest known member."""
    while True:
        x, y = root[a], root[b]
        open_ = x != y
        if not open_.any():
            return
        np.minimum.at(root, np.maximum(x, y)[open_], np.minimum(x, y)[open_])
        while (root[root] != root).any():
            root[:] = root[root]


def link_tiles(keys: np.ndarray, prints: np.ndarray, radius: int, tile: int = TILE) -> np.ndarray:
    """For each row the first row of its group; rows link at equal keys and ``radius`` or fewer differing bits.

    Rows are sorted by key and population count.
    """
    root, ones = np.arange(len(keys)), np.bitwise_count(prints).astype(np.int64)
    for a in range(0, len(keys), tile):
        left = slice(a, min(a + tile, len(keys)))
        for b in range(a, len(keys), tile):
            right = slice(b, min(b + tile, len(keys)))
            if keys[b] != keys[left.stop - 1]:
                if b > a:
                    break  # keys only grow from here
            elif keys[a] == keys[right.stop - 1] and ones[b] - ones[left.stop - 1] > radius:
                break  # one key throughout, and population counts only grow from here
            near = np.bitwise_count(prints[left, None] ^ prints[None, right]) <= radius
            near &= keys[left, None] == keys[None, right]
            i, j = np.nonzero(near)
            _hang(root, i[i + a < j + b] + a, j[i + a < j + b] + b)
    return root


def file_blocks(prints: DataFrame, radius: int, most: int = BLOCK_ROWS) -> DataFrame:
    """print and block: fingerprints within the radius share a block.

    The rows of a block value with more than ``most`` are dealt into tiles, and each pair of tiles is a block.
    """
    edges = np.linspace(0, 64, radius + 2).astype(int).tolist()
    blocks = F.array(*[
        F.shiftrightunsigned("print", low).bitwiseAND(F.lit((1 << (high - low)) - 1)) * F.lit(radius + 1) + F.lit(i)
        for i, (low, high) in enumerate(zip(edges, edges[1:], strict=False))
    ])
    filed = prints.select("print", F.explode(blocks).alias("block"))
    large = filed.groupBy("block").count().where(F.col("count") > most).select(
        F.col("block").alias("large"), F.ceil(F.col("count") / most).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("print"), F.col("tiles")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda other: F.xxhash64(
        "block", F.least(tile, other), F.greatest(tile, other)))
    # There are few large blocks: fewer than rows by ``most``.
    return filed.join(F.broadcast(large), F.col("block") == F.col("large"), "left").select(
        "print", F.explode(F.when(F.col("tiles").isNull(), F.array("block")).otherwise(pairs)).alias("block"))


def _links(prints: DataFrame, radius: int) -> DataFrame:
    """Pairs a, b of linked fingerprints, at most one for each row of each block."""
    filed = file_blocks(prints, radius).repartition("block").sortWithinPartitions("block", F.bit_count("print"))

    def compare(keys: np.ndarray, own: np.ndarray) -> pa.RecordBatch:
        root = link_tiles(keys, own.view(np.uint64), radius)
        moved = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(own[moved]), pa.array(own[root[moved]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, own = np.array([], np.int64), np.array([], np.int64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column("block").to_numpy()])
            own = np.concatenate([own, batch.column("print").to_numpy()])
            whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0  # the last value may go on
            if whole:
                yield compare(keys[:whole], own[:whole])
                keys, own = keys[whole:], own[whole:]
        yield compare(keys, own)

    return filed.mapInArrow(run, "a long, b long")


def group(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """doc_id, print (the fingerprint as a long) and component_id for every document.

    ``component_id`` is the smallest doc_id that links of ``radius`` or fewer differing bits reach, the document's own
    included; null ids take no part in it.  Repeated rows keep a result row each, and other columns are ignored.
    """
    own = add_fingerprints(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "print", words)
    own = own.select("doc_id", "print").checkpoint()
    return own.join(_components(own, "doc_id", radius), "print", "left").select(
        "doc_id", "print", F.col("first").alias("component_id"))


def _components(rows: DataFrame, order: str, radius: int) -> DataFrame:
    """``print`` and ``first``, the smallest value of ``order`` in its component, for every fingerprint."""
    prints = rows.groupBy("print").agg(F.min(order).alias("first")).checkpoint()
    roots = components(_links(prints, radius)).withColumnRenamed("node", "print")
    rooted = prints.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("least"))
    return rooted.join(firsts, "root").select("print", F.col("least").alias("first"))


def keep_one(docs: DataFrame, folder: str, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The documents with one row left of each group: that of the smallest doc_id, ids before nulls.

    ``folder`` is a new folder on storage that all executors reach; the rows are written there once with their
    fingerprints, so that texts are hashed once and row numbers stay the same for the join.
    """
    row, mark = free_name("row_number", docs.columns), free_name("print", docs.columns)
    marked = add_fingerprints(docs, mark, words).withColumn(row, F.monotonically_increasing_id())
    marked.write.parquet(folder)
    marked = docs.sparkSession.read.schema(marked.schema).parquet(folder)
    order = F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("doc_id"), F.col(row).alias("row"))
    rows = marked.select(F.col(mark).alias("print"), order.alias("order"))
    kept = _components(rows, "order", radius).select(F.col("first.row").alias(row)).distinct()
    return marked.join(kept, row, "left_semi").select(*docs.columns)
