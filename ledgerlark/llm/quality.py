"""Documents that read unlike the others of their language and source.

Fixed limits on word length or symbols fit one language and one kind of page.  Here two plain rules drop very short and
very repetitive texts; the rest is compared with its own group, by statistics of the whole text, and documents far from
the group's robust centre are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlark.llm import outliers
from ledgerlark.llm.batches import text_slices
from ledgerlark.llm.words import marked, mix, pair_hashes, split_words, word_numbers
from ledgerlark.session import run_folder

WINDOW = 8  # words
LEAST_WORDS = 20
MOST_REPEATED = 30  # percent of the words
DEVIATIONS = 4.0  # one clean text in some thirty thousand lies farther out, if values are normal
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

# What is compared, and the deviation that is ordinary in any group.  Shares of short texts vary most, so some ordinary
# words or lines are added to each text; roots bring shares closer to a normal distribution.
VECTOR = {
    "word_length": ("ln(word_chars / n_words)", 0.05),
    "symbols": ("sqrt(n_symbols / (n_words + 30))", 0.1),
    "same_lines": ("sqrt(n_dup_lines / (n_lines + 5))", 0.1),
    "same_words": ("sqrt(n_repeat_words / (n_words + 30))", 0.1),
}


def _per_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of the values between neighbouring starts."""
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[starts])


def repeated_words(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Words of each text that lie in a stretch of eight words found twice or more in that text."""
    owners = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    hashes, width = mix(words), 1
    while width < WINDOW:
        hashes, width = pair_hashes(hashes[:-width], hashes[width:]), width * 2
    whole = np.flatnonzero(owners[:len(hashes)] == owners[WINDOW - 1:])
    found = word_numbers(pa.array(pair_hashes(mix(owners[whole]), hashes[whole])))
    again = whole[np.bincount(found)[found] > 1]
    return _per_text(marked(len(words), again, again + WINDOW), starts)


def repeated_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word in each text, and how many of them equal an earlier line."""
    lists = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    lines = lists.flatten()
    owners = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())
    full = pc.not_equal(pc.ascii_trim_whitespace(lines), "").to_numpy(zero_copy_only=False)
    keys = (owners * len(lines) + word_numbers(lines))[full]
    n_lines = np.bincount(owners[full], minlength=len(texts))
    different = np.bincount(np.unique(keys) // max(1, len(lines)), minlength=len(texts))
    return n_lines, n_lines - different


def statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """The columns of STATISTICS for every text; null counts as empty."""
    words, starts = split_words(texts)
    n_lines, n_dup_lines = repeated_lines(texts)
    return {
        "n_words": np.diff(starts),
        "word_chars": _per_text(pc.utf8_length(words).to_numpy(zero_copy_only=False), starts),
        "n_symbols": pc.count_substring_regex(pc.fill_null(texts, ""), "[#*$%&|<>]").to_numpy().astype(np.int64),
        "n_lines": n_lines,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": repeated_words(word_numbers(words), starts),
    }


def measure(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the statistics of every document's whole text.

    n_words and word_chars count words and their characters, n_symbols those of ``#*$%&|<>``, n_lines the lines with a
    word, n_dup_lines those among them that equal an earlier line, and n_repeat_words the words in stretches of eight
    that the text holds twice or more.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = statistics(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column(name) for name in ("doc_id", "lang", "source")]
                + [pa.array(found[name], pa.int64()) for name in STATISTICS], ["doc_id", "lang", "source", *STATISTICS])

    kinds = {"doc_id": "long", "text": "string", "lang": "string", "source": "string"}
    return docs.select(*[docs[name].cast(kind).alias(name) for name, kind in kinds.items()]).mapInArrow(
        run, "doc_id long, lang string, source string, " + ", ".join(f"{name} long" for name in STATISTICS))


def judge(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of every document.

    Columns: those of ``measure``, base_failed (under 20 words, or over 30 percent of them repeated), distance (squared,
    from the centre of the documents with the same language and source that pass these rules) and kept.

    A null or empty text has no words and fails.  Null is a language and a source like any other.  Repeated rows each
    count and get the same verdict; other columns are ignored.  An empty table gives an empty result.  In a group of few
    documents the fixed tolerances decide, so one that differs little from its neighbours is kept.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "quality")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    measure(docs).withColumn("base_failed", failed).withColumns({
        name: F.when(~F.col("base_failed"), F.expr(value)) for name, (value, _) in VECTOR.items()
    }).write.parquet(f"{folder}/statistics")
    rows, groups = spark.read.parquet(f"{folder}/statistics"), ["lang", "source"]
    estimates = outliers.fit(rows.where("not base_failed"), groups, list(VECTOR), [t for _, t in VECTOR.values()])
    limit = outliers.usual_distance(len(VECTOR), DEVIATIONS)
    return outliers.with_distances(rows, estimates, groups, list(VECTOR)).select(
        "doc_id", *groups, *STATISTICS, "base_failed", "distance",
        (~F.col("base_failed") & (F.col("distance") <= limit)).alias("kept"))
