"""Token alignment against both libraries' own output, compared token by token."""

import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerlark.llm import alignment
from ledgerlark.llm.bpe import byte_characters


@pytest.fixture(scope="module")
def libraries():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def spans(tokens):
    at = 0
    for i, data in tokens:
        yield i, at, at + len(data)
        at += len(data)


def plainly(libraries, texts):
    """Every document's groups and links by comparing all tokens with each other."""
    a, b = libraries
    as_byte = {c: i for i, c in enumerate(byte_characters())}
    rows = []
    for text in texts:
        ids = a.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        own_a = [(i, bytes(as_byte[c] for c in a.id_to_token(i))) for i in ids]
        own_b = []
        for i in b.encode(text) if text else []:
            piece = b.id_to_piece(i)
            own_b.append((i, bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()))
        if any(b"".join(data for _, data in own) != f" {text}".encode() for own in (own_a, own_b)):
            own_a = own_b = []
        left, right = list(spans(own_a)), list(spans(own_b))
        cuts, groups, start = sorted({e for _, _, e in left} & {e for _, _, e in right}), [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for i, s, e in own if start <= s and e <= cut) for own in (left, right)))
            start = cut
        links = [(i, j) for i, s, e in left for j, s2, e2 in right if max(s, s2) < min(e, e2)]
        rows.append((len(left), len(right), len(groups), ";".join(groups), links))
    counts, most = Counter(link for row in rows for link in row[4]), defaultdict(int)
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    return [(*row[:4], len(row[4]), sum(counts[x] == most[x[1]] for x in row[4]), sum(counts[x] for x in row[4]))
            for row in rows]


def made_up_texts():
    dice = random.Random(4)
    parts = ["The", "tokenizers", "don't", "überall", "日本語", "🙂", "x=1;", "<|endoftext|>", "</s>", "<0x41>", "é", " ",
             "1234567", "naïve", "\n", "\t", "  ", "   ", "\r\n", "﻿", "\x00", "\x1c", "ﬁ", "<unk>", "　", "\x85"]
    texts = [None, "", " ", "  ", " a", "a ", "a  b", "\n", "a▁b", "a▁ b", "▁"]
    return texts + ["".join(dice.choice(parts) + dice.choice(["", " ", " ", " "]) for _ in range(dice.randint(1, 40)))
                    for _ in range(300)]


def test_alignment_equals_all_comparisons(spark, libraries):
    texts = made_up_texts() * 2
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(None, "a b", None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, slice string").repartition(5)
    found = alignment.with_counts(alignment.align(docs, alignment.read_vocabularies())).select(
        "doc_id", "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum").collect()
    expected = plainly(libraries, [text for _, text, _ in rows])
    ids = [i for i, _, _ in rows]
    assert {r[0]: tuple(r[1:]) for r in found} == dict(zip(ids, expected, strict=True))
    assert len(found) == len(rows)
    assert sum(n > 0 for n, *_ in expected) > 500


def test_slices_are_counted_together(libraries):
    texts = [t or "" for t in made_up_texts()]
    pair = alignment.TokenizerPair(*alignment.read_vocabularies())
    whole = alignment.align_slice(pair, texts)[1].to_pylist()
    parts = Counter()
    for start in range(0, len(texts), 7):
        for row in alignment.align_slice(pair, texts[start:start + 7])[1].to_pylist():
            parts[row["a"], row["b"]] += row["n"]
    assert parts == {(r["a"], r["b"]): r["n"] for r in whole}


def test_empty_table_and_long_text(spark):
    vocabularies = alignment.read_vocabularies()
    docs = spark.createDataFrame([(1, "one long text without an end " * 40_000)], "doc_id long, text string")
    row = alignment.with_counts(alignment.align(docs, vocabularies).drop("groups")).first()
    assert row.n_a >= 240_000 and row.n_links == row.n_a + row.n_b - row.n_groups
    assert alignment.with_counts(alignment.align(docs.where("false"), vocabularies)).collect() == []
