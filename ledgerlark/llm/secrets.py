"""Finding secrets in text: three plain patterns, and the novelty of strings in a sensitive context.

A secret is random: a compressor that has seen the code around it and a dictionary of common identifiers still
needs nearly all of its bytes, while an ordinary identifier, path or word costs next to nothing.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from math import log2
from string import ascii_lowercase

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from ledgerlark.llm.batches import text_slices, texts_of

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")  # the same runs as [0-9a-f]+ of 32 characters or more
KINDS = ("assign", "access", "hex", "novel")

# Words that, anywhere in an identifier, make the strings after it worth a look.
SENSITIVE = re.compile(
    r"(?:key|secret|token|passphrase|passw(?:or)?d|pwd|credential|bearer|signature|private|auth)\w{0,64}", re.A | re.I)
REACH = 56  # characters from there to a string or from one string to the next, other strings not counted
SENSITIVE_WORDS = ("key", "secret", "token", "pass", "pwd", "credential", "bearer", "auth", "signature", "private")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9_])(?=[A-Za-z0-9+/_=-]{16})[A-Za-z0-9+/_-]{14,}={0,2}")
PIECE = 20  # characters measured at a time, at least
IDENTIFIERS = (
    "access account address admin api application argument array async auth authentication authorization await "
    "backend base64 boolean bucket buffer build cache callback class client cloud cluster commit config configuration "
    "connection console const container content context controller cookie count create credential customer data "
    "database default delete deploy description dev development directory document domain element email enabled "
    "encoding endpoint environment error event example exception export false file filter format frontend function "
    "gateway generate get group handler hash header host http https identifier image import index initialize input "
    "instance integer interface internal item json key kubernetes label language length library list load local log "
    "login manager map master message method model module name namespace network node null number object option "
    "output package page parameter parse passphrase password path payload permission placeholder pointer port private "
    "process prod production profile project property protected protocol provider proxy public query queue read "
    "redirect refresh register release remote render repository request require response result return role root "
    "route sample schema scope script search secret secure security select server service session set settings "
    "signature size source staging start state static status storage stream string struct style system table target "
    "task template temporary test text thread time timestamp token topic true type undefined update upload url user "
    "username utils uuid value variable vendor version view volume warning web window worker workspace write your "
    "changeme insert-here 0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ"
).encode()



def _rarity(words: str) -> dict[str, float]:
    """For each pair of letters, the bits that its second letter takes after the first in the given words."""
    pairs = Counter(a + b for a, b in pairwise(words))
    firsts = Counter(a for a, b in pairwise(words) if b != " ")
    return {a + b: -log2((pairs[a + b] + 0.3) / (firsts[a] + 0.3 * 26)) for a in ascii_lowercase for b in ascii_lowercase}


RARITY = _rarity(IDENTIFIERS.decode().partition(" changeme")[0])
Span = tuple[int, int, int]  # start, index in KINDS, end


def base_spans(text: str) -> list[Span]:
    """Matches of the three patterns, each kind's leftmost and free of overlaps."""
    spans = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    return spans + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def _packed(data: bytes, words: bytes) -> int:
    """Compressed size of data for a compressor that knows the given bytes."""
    known = zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(level=9, dict_data=known, write_content_size=False, write_checksum=False)
    return len(packer.compress(data))


def novelty(text: str, start: int, end: int, around: int = 400) -> float:
    """Marginal compressed bytes of text[start:end] for each of its characters: near 1 if nothing of it is known.

    The compressor knows the identifier dictionary and the text before and after the string.
    """
    candidate = text[start:end]
    before, after = text[max(0, start - around):start], text[end:end + around]
    words = IDENTIFIERS + after.encode() + before.encode()
    marginal = _packed(before[-32:].encode() + candidate.encode(), words) - _packed(before[-32:].encode(), words)
    return marginal / len(candidate)


def novelty_in_pieces(text: str, start: int, end: int) -> float:
    """Mean novelty of the string's pieces, each of which knows the others.

    In a long string the compressor also codes frequent characters shorter, which makes random ones look known; pieces
    are too short for that.
    """
    n = max(1, (end - start) // PIECE)
    cuts = [start + (end - start) * i // n for i in range(n + 1)]
    return sum(novelty(text, a, b) * (b - a) for a, b in pairwise(cuts)) / (end - start)


def _scrambled(letters: str, least: float = 5.2) -> bool:
    """Whether letters follow each other as at random, by the rarity of their pairs and the changes of case.

    Unknown words of any language are as new to the compressor as a secret, but are written in common pairs.
    """
    pairs = [(a, b) for a, b in pairwise(letters) if a.isalpha() and b.isalpha()]
    rarity = sum(RARITY[a.lower() + b.lower()] for a, b in pairs)
    return rarity + 2 * sum(a.islower() != b.islower() for a, b in pairs) >= least * len(pairs)


def novel_spans(text: str, base: list[Span], least: float = 0.93) -> list[Span]:
    """Strings in a sensitive context that hardly compress, outside the base spans."""
    lower = text.lower()
    if not any(word in lower for word in SENSITIVE_WORDS):
        return []
    taken, found = sorted((start, end) for start, _, end in base), []
    seen = 0
    for context in SENSITIVE.finditer(text):
        at, left = max(seen, context.end()), REACH
        while match := CANDIDATE.search(text, at, at + left + 16):
            start = match.start()
            left -= start - at
            if left < 0 or "\n" in text[max(at, context.end() + 1):start]:
                break
            seen = at = end = CANDIDATE.match(text, start).end()
            own = text[start:end]
            mixed = re.search(r"[A-Za-z]", own) and (re.search(r"\d", own) or _scrambled(own))
            if mixed and not any(a < end and start < b for a, b in taken) and novelty_in_pieces(text, start, end) >= least:
                found.append((start, 3, end))
    return found


def find_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Base spans and added spans, each by start and then kind."""
    base = sorted(base_spans(text))
    return base, novel_spans(text, base)


def written(spans: list[Span]) -> str:
    """kind:start:end of each span in code points, the end exclusive, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def scan(docs: DataFrame) -> DataFrame:
    """Secrets of every whole text: doc_id, base_spans and spans (all of them), as written by ``written``.

    Null and empty texts have none.  Every input row gives one row, repeated ones too; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = [find_spans(text) for text in texts_of(batch, "text")]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.array([written(base) for base, _ in found], pa.string()),
                pa.array([written(base + more) for base, more in found], pa.string()),
            ], ["doc_id", "base_spans", "spans"])

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, base_spans string, spans string")


def redact(docs: DataFrame, marker: str = "[secret]") -> DataFrame:
    """The same rows and columns with each secret (overlapping spans as one) replaced by the marker in ``text``.

    ``n_chars``, where there is one, follows the new text.  Null texts stay null.
    """
    columns, schema = docs.columns, docs.schema

    def clean(text: str) -> str:
        base, more = find_spans(text)
        parts, at = [], 0
        for start, _, end in sorted(base + more):
            if start >= at:
                parts += [text[at:start], marker]
            at = max(at, end)
        return "".join(parts) + text[at:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            texts = [None if t is None else clean(t) for t in batch.column("text").to_pylist()]
            arrays = list(batch.columns)
            arrays[columns.index("text")] = pa.array(texts, pa.string())
            if "n_chars" in columns:
                at = columns.index("n_chars")
                arrays[at] = pa.array([None if t is None else len(t) for t in texts], arrays[at].type)
            yield pa.RecordBatch.from_arrays(arrays, columns)

    return docs.mapInArrow(run, schema)


