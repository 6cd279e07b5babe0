"""URL filter: a cascade of Bloom filters that is exact for every key the corpus can ask for.

Level 1 holds the listed keys.  Level 2 holds the corpus's other keys that pass level 1, level 3 the listed keys
that pass level 2, and so on until nothing passes wrongly.  A key's answer is then the parity of the first level
that it does not pass, with no join between pages and rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.llm import bits

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MAX_LEVELS = 60


@dataclass(frozen=True)
class Rule:
    """Verdict for a host and its subdomains where the path starts with the rule's path."""

    host: str
    path: str
    allow: bool


def host_of(url: Column) -> Column:
    """Text between the first :// and the next /, ? or #, with A-Z in lower case; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Text after the host up to ? or #; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _keys(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Every rule that could fit the page, as written: host endings by path beginnings of the rules' lengths.

    Longer keys come first; among equals the one with the longer host.
    """
    labels = F.split(host, r"\.", -1)
    depth = max(rule.host.count(".") + 1 for rule in rules)
    ends = [
        F.when(F.size(labels) >= n, F.array_join(F.slice(labels, F.size(labels) - n + 1, F.lit(n)), "."))
        for n in range(1, depth + 1)
    ]
    starts = [F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in sorted({len(r.path) for r in rules})]
    keys = F.array(*[F.concat(end, start) for end in reversed(ends) for start in reversed(starts)])
    return F.array_sort(F.array_distinct(F.array_compact(keys)), lambda a, b: F.length(b) - F.length(a))


def cascade(listed: DataFrame, universe: DataFrame, n_listed: int, n_universe: int) -> list[bits.Bloom]:
    """Filters that tell the listed keys from all others in the universe; both frames have a column ``key``.

    Only the first level reads the universe.  Its rate is set so that about as many other keys pass as are listed,
    so every level's size follows from the list, not from the corpus.
    """
    hashed = lambda df, level: df.withColumn("hash", F.xxhash64(F.lit(level), "key"))
    inside, outside = listed, universe.join(listed, "key", "left_anti")
    n_inside, rate, levels = n_listed, min(0.5, max(n_listed, 1) / max(n_universe, 1)), []
    while n_inside and len(levels) < MAX_LEVELS:
        level = bits.build(hashed(inside, len(levels)), "hash", n_inside, rate)
        passed = (hashed(outside, len(levels)).where(level.might_hold(F.col("hash"))).select("key")
                  .distinct().checkpoint())
        levels.append(level)
        inside, outside, n_inside, rate = passed, inside, passed.count(), 0.5
    if n_inside:
        raise ValueError(f"{n_inside} keys still pass wrongly after {MAX_LEVELS} levels")
    return levels


def is_listed(key: Column, levels: list[bits.Bloom]) -> Column:
    """Whether a key of the universe is listed: it is if the first level that it fails has an even number."""
    answer = F.lit(len(levels) % 2 == 1)
    for number in reversed(range(len(levels))):
        passes = levels[number].might_hold(F.xxhash64(F.lit(number), key))
        answer = F.when(~passes, F.lit(number % 2 == 1)).otherwise(answer)
    return answer


def judge(spark: SparkSession, pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """page_id, host, path, rule and verdict for every page.

    The longest rule that fits decides.  Without one, ``rule`` is null and the verdict is that of the cascade: a url
    with no listed key is allowed.  A null url, or one without ``://``, has an empty host and path and fits no rule.
    Repeated rows are judged each; other columns are ignored.
    """
    parts = pages.select(F.col("page_id").cast("long").alias("page_id"), host_of(F.col("url")).alias("host"),
                         path_of(F.col("url")).alias("path"))
    if not rules:
        return parts.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})
    keyed = parts.withColumn("keys", _keys(F.col("host"), F.col("path"), rules))
    universe = keyed.select(F.explode("keys").alias("key")).distinct()
    verdicts = {rule.host + rule.path: rule.allow for rule in rules}
    listed = spark.createDataFrame([(key,) for key in verdicts], "key string")
    levels = cascade(listed, universe, len(verdicts), universe.count())
    allowed = F.col("rule").isin([key for key, allow in verdicts.items() if allow])
    return keyed.select(
        "page_id", "host", "path", F.get(F.filter("keys", lambda key: is_listed(key, levels)), F.lit(0)).alias("rule"),
    ).withColumn("verdict", F.when(F.col("rule").isNull() | allowed, "allow").otherwise("block"))
