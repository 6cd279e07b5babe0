"""Document statistics against plain counting, and robust estimates against one group's own numbers."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from ledgerlark.llm import outliers, quality


def plainly(text):
    """The statistics by looking at every window and line."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if line.strip(" \t\n\r\x0b\x0c")]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(c in "#*$%&|<>" for c in text),
            "n_lines": len(lines), "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)),
            "n_repeat_words": len(repeated)}


def test_statistics_equal_plain_counts():
    dice = random.Random(5)
    texts = [None, "", " \n\t", "a", "a\na\n\n a\na", "é ü x <b> 日本 #", "x " * 40]
    for _ in range(80):
        line = " ".join(dice.choice(["no", "ßtill", "go#", "&", "tea"]) for _ in range(dice.randint(1, 12)))
        texts.append(dice.choice(["\n", " ", "\n\n "]).join([line, "one more of these", line, "end"] * dice.randint(1, 3)))
    found = quality.statistics(pa.array(texts))
    assert [{k: int(v[i]) for k, v in found.items()} for i in range(len(texts))] == [plainly(t) for t in texts]


def test_junk_neither_shifts_nor_widens_an_estimate(spark):
    dice = np.random.default_rng(1)
    clean = dice.multivariate_normal([1, 5], [[1, 0.8], [0.8, 1]], 4000)
    junk = dice.normal([9, -9], 0.1, (900, 2))
    rows = [("a", *map(float, r)) for r in np.concatenate([clean, junk])] + [(None, 3.0, 3.0)]
    points = spark.createDataFrame(rows, "kind string, x double, y double")
    estimates = outliers.fit(points, ["kind"], ["x", "y"], [0.01, 0.01])
    by_kind = {r["_group0"]: r for r in estimates.collect()}
    assert by_kind[None].centre == [3, 3]
    assert by_kind["a"].centre == pytest.approx([1, 5], abs=0.1)
    spread = np.linalg.inv(np.reshape(by_kind["a"].inverse, (2, 2)))
    assert 0.5 < spread[0, 0] < 1.1 and 0.3 < spread[0, 1] < 0.9
    found = outliers.with_distances(points, estimates, ["kind"], ["x", "y"])
    far = found.where(found.distance > outliers.usual_distance(2, 4.0)).select("x").collect()
    assert 900 <= len(far) < 915 and sum(r.x > 8 for r in far) == 900


def test_usual_distance():
    # Chi-square quantiles from printed tables: 95 % for 4 and 97.5 % for 10 degrees of freedom.
    assert outliers.usual_distance(4, 1.6449) == pytest.approx(9.488, rel=0.01)
    assert outliers.usual_distance(10, 1.96) == pytest.approx(20.483, rel=0.01)


def test_verdicts_and_odd_rows(spark):
    dice = random.Random(2)

    def prose(n):
        return " ".join("".join(dice.choice("aeilnrst") for _ in range(dice.randint(2, 8))) for _ in range(n))

    # Texts are made up for the test: prose, prose with symbols after each word, and odd rows.
    rows = [(i, prose(60 + i), "xx", "site", 1) for i in range(120)]
    rows += [(1000 + i, prose(80).replace(" ", "### "), "xx", "site", 1) for i in range(20)]
    rows += [(2000, None, None, None, 1), (2001, "", "xx", None, 1), (2002, prose(30), None, None, 1),
             (2003, "say it once more and then again please " * 9, "xx", "site", 1), (2004, prose(150_000), "xx", "site", 1)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id int, text string, lang string, source string, kept int")
    found = quality.judge(docs).collect()
    assert len(found) == len(rows) + 1
    kept = {r.doc_id: r.kept for r in found}
    assert all(kept[i] for i in range(120)) and not any(kept[1000 + i] for i in range(20))
    assert [kept[2000 + i] for i in range(5)] == [False, False, True, False, True]
    assert quality.judge(docs.where("false")).collect() == []
