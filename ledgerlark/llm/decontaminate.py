"""Benchmark passages in documents, found by their template.

Numbers, names and units of measure become placeholders, so a question that was given new values still has the same
template.  Windows of five template words are joined by their hash.  A passage counts as found if the document has at
least four fifths of its windows, and if it is either word for word the same or fills every slot consistently: one
value of the passage always stands for one value in the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlark.llm import bits
from ledgerlark.llm.columns import computed_once

WINDOW = 5
LEAST = 0.8

UNITS = (
    "mm|cm|dm|m|km|in|ft|yd|mi|mg|g|kg|t|lb|lbs|oz|ml|cl|l|s|min|h|kmh|mph|kph|w|kw|kwh|v|hz|mhz|ghz|kb|mb|gb|tb|"
    "inch|inches|foot|feet|yards?|miles?|met(?:er|re)s?|kilomet(?:er|re)s?|centimet(?:er|re)s?|grams?|kilograms?|"
    "pounds?|ounces?|lit(?:er|re)s?|gallons?|seconds?|minutes?|hours?|days?|weeks?|months?|years?|degrees?|percent|"
    "dollars?|cents?|euros?|usd|eur|gbp"
)
NAME_MARK, UNIT_MARK, NUMBER = "~", "^", "0"
# Capitalised words are taken for names.  So is the first word of a sentence in any case: it may be a name, and a copy
# in lower case still has the same template.
NAME = r"(?=\p{Lu}\p{Ll})(?<![\p{L}\p{M}])|(?:^|(?<=[.?!]\s))(?=\p{Ll}\p{Ll})"
UNIT = rf"(?<=\d)\s?(?=(?i:{UNITS})\b)"
TOKEN = r"[~^]?[\p{L}\p{M}]+|\d+(?:[.,:]\d+)*"


def tokens(text: Column) -> Column:
    """Words and numbers as written; names and units carry a mark in front."""
    marked = F.regexp_replace(text, F.lit(NAME), F.lit(NAME_MARK))
    marked = F.when(text.rlike(r"\d"), F.regexp_replace(marked, F.lit(UNIT), F.lit(f" {UNIT_MARK}"))).otherwise(marked)
    return F.regexp_extract_all(marked, F.lit(TOKEN), F.lit(0))


def template(words: Column) -> Column:
    """The words with names, units and numbers as placeholders, all else in lower case."""
    return F.transform(words, lambda w: (
        F.when(w < ":", NUMBER).when(w >= NAME_MARK, F.when(w.startswith(NAME_MARK), NAME_MARK).otherwise(F.lower(w)))
        .when(w.startswith(UNIT_MARK), UNIT_MARK).otherwise(F.lower(w))))


def windows(words: Column, size: int = WINDOW) -> Column:
    """The hash of every run of ``size`` words; none for shorter texts."""
    def hashes(own: Column) -> Column:
        return F.when(F.size(own) >= size, F.transform(
            F.sequence(F.lit(0), F.size(own) - size), lambda i: F.xxhash64(*[F.get(own, i + k) for k in range(size)])))

    # The inner function gets the words as a value: they are not worked out again for every window.
    found = F.get(F.transform(F.array(words), hashes), F.lit(0))
    return F.coalesce(found, F.array().cast("array<bigint>"))


def _share(own: Column, other: Column) -> Column:
    return F.size(F.array_intersect(own, other)) / F.size(F.array_distinct(own))


def _ordinary(items: DataFrame) -> DataFrame:
    """item_id, item and those of its placeholder words that some passage writes in lower case inside a sentence."""
    words = items.select("item_id", "item", F.explode(F.array_distinct("item")).alias("word"))
    known = words.where(F.col("word").rlike(r"^\p{Ll}")).select("word").distinct()
    marked = words.where(F.col("word").startswith(NAME_MARK))
    found = marked.withColumn("plain", F.lower(F.substring("word", 2, 1000))).join(known.toDF("plain"), "plain")
    found = found.groupBy("item_id", "item").agg(F.collect_set("word").alias("ordinary")).toDF("id", "own", "ordinary")
    same = F.col("item_id").eqNullSafe(F.col("id")) & (F.col("item") == F.col("own"))
    return items.join(found, same, "left").select(
        "item_id", "item", F.coalesce("ordinary", F.array().cast("array<string>")).alias("ordinary"))


def _slots(item: Column, doc: Column, shift: Column) -> Column:
    """Pairs of slot values (passage, document) where the document, read from the shift on, has the same slot."""
    pairs = F.transform(item, lambda own, i: F.struct(own.alias("item"), F.get(doc, (i + shift).cast("int")).alias("doc")))
    slot = r"^[~^\d]"
    return F.array_distinct(F.filter(pairs, lambda p: p["item"].rlike(slot) & p["doc"].rlike(slot) & (
        F.regexp_replace(F.substring(p["item"], 1, 1), r"\d", "0") == F.regexp_replace(F.substring(p["doc"], 1, 1), r"\d", "0"))))


def find(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW, least: float = LEAST) -> DataFrame:
    """doc_id, item_id, coverage and verbatim for every benchmark passage found in a document.

    All documents are searched over their whole text.  Null and empty texts, and passages of fewer than ``size``
    words, have no windows and are never found.  Repeated documents give a row each, repeated passages one; other
    columns are ignored.  ``key`` is a hash of the document's id and text, for joins back to the documents.
    """
    items = benchmark.select("item_id", tokens(F.col("text")).alias("item")).distinct()
    items = _ordinary(items).select("item_id", "item", "ordinary", windows(template(F.col("item")), size).alias("item_windows"))
    items = items.where(F.size("item_windows") > 0).checkpoint()
    # With a share of windows in common, any larger set than the rest's holds one of them.  The last ones are taken, as
    # the first word is written in another way where the passage does not begin a sentence.
    distinct = F.array_distinct("item_windows")
    needed = (F.size(distinct) - F.ceil(F.size(distinct) * F.lit(least)) + 1).cast("int")
    items = items.withColumn("anchors", F.slice(distinct, -needed, needed))
    anchors = items.withColumn("anchor", F.explode("anchors"))
    listed = bits.build(anchors, "anchor", anchors.count(), 1e-4)

    found = F.filter(windows(F.col("template"), size), listed.might_hold)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                        computed_once(template(tokens(F.col("text")))).alias("template"))
    hits = texts.select("doc_id", "text", computed_once(F.array_distinct(found)).alias("found"))
    pairs = hits.withColumn("anchor", F.explode("found")).join(anchors, "anchor").where(
        F.get(F.array_intersect("anchors", "found"), F.lit(0)) == F.col("anchor"))

    pairs = pairs.select("*", computed_once(tokens(F.col("text"))).alias("doc"))
    pairs = pairs.select("*", computed_once(windows(template(F.col("doc")), size)).alias("doc_windows"))
    plain = lambda c: F.transform(c, lambda w: F.lower(F.ltrim(w, F.lit(NAME_MARK))))
    shift = F.array_position("doc_windows", F.col("anchor")) - F.array_position("item_windows", F.col("anchor"))
    # Ordinary words at the start of a sentence may differ: they are no values of the question.
    slots = F.filter(_slots(F.col("item"), F.col("doc"), shift), lambda p: ~F.array_contains("ordinary", p["item"]))
    scored = pairs.select(
        "doc_id", "item_id", F.xxhash64("doc_id", "text").alias("key"),
        computed_once(_share(F.col("item_windows"), F.col("doc_windows"))).alias("template"),
        computed_once(_share(windows(plain("item"), size), windows(plain("doc"), size))).alias("same"),
        computed_once(slots).alias("slots"))
    consistent = F.size("slots") == F.size(F.array_distinct(F.col("slots.item")))
    return scored.where((F.col("same") >= least) | (F.col("template") >= least) & consistent).select(
        "doc_id", "item_id", "key", F.greatest("template", "same").alias("coverage"), (F.col("same") >= least).alias("verbatim"))


def remove(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW, least: float = LEAST) -> DataFrame:
    """The documents in which no benchmark passage was found."""
    found = find(docs, benchmark, size, least).select("key").distinct()
    key = F.xxhash64(docs["doc_id"].cast("long"), docs["text"])
    return docs.join(found, key == found["key"], "left_anti")
