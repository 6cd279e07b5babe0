"""Periodic runs against a search at every distance."""

import random

import numpy as np
import pytest

from ledgerlark.llm import periodic


def every_run(words, least_words=6):
    """All runs by comparing the words at every distance."""
    seen, found = set(), []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if length >= max(least_words, 4 * period) and (at, length) not in seen:
                seen.add((at, length))
                found.append((at, length, period))
            at = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping_text(dice):
    """Made-up words with loops, loops inside loops and broken loops."""
    words = []
    for _ in range(dice.randint(0, 6)):
        unit = [dice.randint(0, dice.choice([1, 3, 50])) for _ in range(dice.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 33, 40]))]
        if dice.random() < 0.4:  # the unit itself holds a loop
            unit += unit[:dice.randint(1, 3)] * dice.randint(3, 30)
        part = unit * dice.randint(1, 7) + unit[:dice.randint(0, len(unit))]
        if dice.random() < 0.3:
            part[dice.randrange(len(part))] = 99
        words += part
    return words


@pytest.mark.parametrize("seed", range(6))
def test_runs_equal_a_search_at_every_distance(seed):
    dice = random.Random(seed)
    texts = [looping_text(dice) for _ in range(60)]
    found = periodic.find_runs(np.array(sum(texts, []), np.int64), np.array([len(t) for t in texts]))
    by_text = [[tuple(r[1:]) for r in found.tolist() if r[0] == i] for i in range(len(texts))]
    assert by_text == [every_run(t) for t in texts]
    assert any(r[2] >= 32 for own in by_text for r in own)


def test_odd_rows(spark):
    long = " ".join(f"w{i % 5000}" for i in range(60_000))
    docs = spark.createDataFrame([
        (1, None, "x"), (2, "", "x"), (3, " \t\n\x0b\f\r ", "x"), (4, "a b a b a b a b", "x"), (4, "a b a b a b a b", "x"),
        (None, "go go\ngo  go go go stop", None), (5, "a a a a a", "x"), (6, "ä b ä b", "x"), (7, long, "x"),
    ], "doc_id int, text string, runs string")
    rows = {(r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.collapsed) for r in periodic.find(docs).collect()}
    assert rows == {
        (1, 0, (), ""), (2, 0, (), ""), (3, 0, (), ""), (4, 8, ((0, 8, 2),), "a b"), (None, 7, ((0, 6, 1),), "go stop"),
        (5, 5, (), "a a a a a"), (6, 2, (), "ä b ä b"),
        (7, 60_000, ((0, 60_000, 5000),), " ".join(f"w{i}" for i in range(5000))),
    }
    assert periodic.find(docs).count() == 9
    assert periodic.find(docs.where("false")).collect() == []
