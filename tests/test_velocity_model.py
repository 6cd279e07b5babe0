"""The distributed velocity scan against the plain sequential rule, on random sequences."""

import random

import pytest

from ledgerlark.operators.velocity import velocity_flags
from tests.conftest import sequential_velocity


def random_sequences(n_keys=150, seed=7):
    rng = random.Random(seed)
    rows = []
    for k in range(n_keys):
        key = f"k{k}"
        t = 1_000_000
        offset = rng.randrange(0, 50)
        n = rng.choice([1, 3, 5, 8, 20, 60])
        for _ in range(n):
            step = rng.choice([0, 0, 1, 500, 15_000, 59_999, 60_000, 61_000])
            t += step
            ts = t - rng.choice([0, 0, 0, 0, 30_000, 100_000, 172_800_000]) if rng.random() < 0.15 else t
            rows.append((key, k % 3, offset, ts))
            if rng.random() < 0.1:
                rows.append((key, k % 3, offset, ts))  # an exact repeat of the same position
            offset += rng.choice([1, 1, 2, 7])
    return rows


@pytest.mark.parametrize("chunk_span", [1_000_000, 17, 3, 1])
def test_matches_sequential_rule(spark, chunk_span):
    rows = random_sequences()
    df = spark.createDataFrame(rows, "key string, partition int, offset bigint, t_ms bigint")
    got = {(r["key"], r["offset"]): (r["history_size"], r["fires"])
           for r in velocity_flags(df, 60_000, 5, chunk_span).collect()}
    expected = {}
    by_key = {}
    for key, part, offset, t in rows:
        by_key.setdefault(key, {})[(part, offset)] = t
    for key, positions in by_key.items():
        ordered = sorted(positions)
        for (part, offset), res in zip(ordered, sequential_velocity([positions[p] for p in ordered])):
            expected[(key, offset)] = res
    assert got == expected


@pytest.mark.parametrize("span", [1, 17, 1_000_000])
def test_decisions_hold_over_many_join_partitions(spark, span):
    """Rows keep their order when nothing is broadcast and no partitions are merged."""
    rng = random.Random(span)
    rows, clock = [], 1_772_400_000_000
    for offset in range(600):
        clock += rng.choice([0, 400, 9_000, 31_000])
        rows.append((f"acct-{rng.randrange(3)}", 0, offset, clock - rng.choice([0, 0, 0, 45_000])))
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        keyed = spark.createDataFrame(rows, "key string, partition int, offset long, t_ms long")
        found = {(r["key"], r["offset"]): (r["history_size"], r["fires"])
                 for r in velocity_flags(keyed, chunk_span=span).collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    for key in {row[0] for row in rows}:
        own = [row for row in rows if row[0] == key]
        expected = sequential_velocity([row[3] for row in own])
        assert [found[key, row[2]] for row in own] == expected


def test_only_records_with_the_wanted_history_sizes(spark):
    rows = random_sequences(40, seed=3)
    keyed = spark.createDataFrame(rows, "key string, partition int, offset bigint, t_ms bigint")
    every = velocity_flags(keyed, chunk_span=5).where("history_size in (2, 5)").collect()
    assert sorted(velocity_flags(keyed, chunk_span=5, sizes=[2, 5]).collect()) == sorted(every) != []
