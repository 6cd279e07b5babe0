"""A migrated topic keeps every record, every key's order and every group's unread records."""

import random
from collections import defaultdict

import pytest

from ledgerlark.operators import migration
from ledgerlark.plans.topics import migrate_topic
from tests.conftest import BASE_MS, envelope_df

COMMITTED = "consumer_group string, topic string, partition int, committed bigint"


def made_up():
    """Gaps in the offsets, records without a key, and keys that occur in several old partitions."""
    dice = random.Random(2)
    return [(p, 100 + 3 * i, dice.choice([None, "far", f"k{p}", f"k{p}{i % 7}"]), f"{p}/{i}".encode(), BASE_MS)
            for p in range(3) for i in range(60)]


@pytest.mark.parametrize("commits", [[], [("fast", 0, 250), ("fast", 1, 280), ("fast", 2, 190), ("slow", 0, 130), ("slow", 2, 999)]])
def test_order_and_progress(spark, tmp_path, commits):
    log = made_up()
    committed = spark.createDataFrame([(g, "old", p, c) for g, p, c in commits], COMMITTED)
    found = migrate_topic(envelope_df(spark, log + log[:9]), committed, str(tmp_path), "new", 5).collect()
    assert sorted((r["partition"], r["offset"], r["key"] and r["key"].decode(), bytes(r["value"])) for r in found) == sorted(
        (r[:4] for r in log), key=lambda r: r[:2])

    ends, keys = defaultdict(list), defaultdict(list)
    for r in sorted(found, key=lambda r: (r["partition"], r["offset"])):
        ends[r["new_partition"]].append(r["new_offset"])
        if r["key"] is not None:
            keys[bytes(r["key"])].append((r["new_partition"], r["new_offset"]))
    assert all(sorted(offsets) == list(range(len(offsets))) for offsets in ends.values()) and set(ends) <= set(range(5))
    assert all(places == sorted(places) and len({p for p, _ in places}) == 1 for places in keys.values())

    reached = {(g, p): c for g, p, c in commits}
    after = {(r["consumer_group"], r["partition"]): r["committed"]
             for r in spark.read.parquet(f"{tmp_path}/committed_offsets").collect()}
    assert after == {(g, new): min([r["new_offset"] for r in found if r["new_partition"] == new
                                    and r["offset"] >= reached.get((g, r["partition"]), 0)], default=len(ends[new]))
                     for g in {g for g, _, _ in commits} for new in range(5)}
    records = spark.read.parquet(f"{tmp_path}/records")
    assert records.columns == ["topic", "partition", "offset", "timestamp", "key", "value", "headers"]


def test_positions_do_not_depend_on_the_piece(spark):
    log = envelope_df(spark, made_up())
    committed = spark.createDataFrame([("g", "old", 1, 200)], COMMITTED)
    one, many = (migration.new_positions(log, committed, 4, piece) for piece in (10_000, 7))
    assert one.exceptAll(many).count() == 0 and one.count() == many.count() == 180


def test_a_group_reads_nothing_twice_if_keys_stay_in_their_partition(spark):
    log = envelope_df(spark, [(p, i, f"k{p}{i % 9}", b"v", BASE_MS) for p in range(3) for i in range(50)])
    committed = spark.createDataFrame([("g", "old", p, 40) for p in range(3)], COMMITTED)
    positions = migration.new_positions(log, committed, 4).cache()
    start = {r["partition"]: r["committed"] for r in migration.new_committed(positions, committed, "new", 4).collect()}
    assert sum(r["new_offset"] >= start[r["new_partition"]] for r in positions.collect()) == 30
