"""The streamed velocity rule against the plain loop, and what stops the detector."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from ledgerlark.sources import records
from ledgerlark.sources.sinks import read_sink, write_batch
from ledgerlark.streaming import jobs
from ledgerlark.streaming.source import run_to_end
from tests.conftest import ACCOUNTS, BASE_MS, envelope_df, sequential_velocity, txn_value


def test_busy_account_over_many_chunks_and_restarts(spark, tmp_path):
    """Late, equal and repeated records of two accounts, released in pieces that overlap and judged in small chunks."""
    dice, clock, sent = random.Random(8), 0, {ACCOUNTS[0]: [], ACCOUNTS[1]: []}
    log = []
    for offset in range(0, 1500, 3):
        clock += dice.choice([0, 500, 9_000, 14_000, 30_000])
        key = ACCOUNTS[0] if dice.random() < 0.8 else ACCOUNTS[1]
        at = clock - dice.choice([0, 0, 0, 59_000, 60_000, 400_000])
        sent[key].append((offset, at))
        log.append((2, offset, key, txn_value(f"t{offset}", key), BASE_MS + at))
    source, out = f"{tmp_path}/source", f"{tmp_path}/out"
    for first, last in ((0, 190), (180, 200), (200, 430), (400, 500)):
        part = log[first:last] + log[first:last:7]  # some records come twice
        envelope_df(spark, sorted(part, key=lambda r: r[1])).coalesce(1).write.mode("append").parquet(source)
        run_to_end(jobs.start_velocity_stream(spark, source, out, f"{tmp_path}/checkpoint", chunk_span=40))
    found = {offset // 2 for (offset,) in
             read_sink(spark, f"{out}/alerts", records.ENVELOPE_SCHEMA).select("offset").collect()}
    expected = {offset for own in sent.values()
                for (offset, _), (_, fires) in zip(own, sequential_velocity([t for _, t in own]), strict=True) if fires}
    assert found == expected and len(found) > 20


def test_failed_dead_letter_write_stops_the_detector(spark, tmp_path):
    source, out = f"{tmp_path}/source", f"{tmp_path}/out"

    def release(offset, value):
        envelope_df(spark, [(0, offset, ACCOUNTS[0], value, BASE_MS)]).write.mode("append").parquet(source)

    def refuse(rows, path, batch_id):
        if path.endswith("dead_letters") and not rows.isEmpty():
            raise OSError("no room for dead letters")
        write_batch(rows, path, batch_id)

    def run(write):
        run_to_end(jobs.start_detector(spark, source, out, f"{tmp_path}/checkpoint", write=write))

    def alerts():
        return {r["offset"] // 2
                for r in read_sink(spark, f"{out}/alerts", records.ENVELOPE_SCHEMA).collect()}

    release(0, txn_value("big", ACCOUNTS[0], "20000.00"))
    run(refuse)
    release(1, b"{broken")
    release(2, txn_value("later", ACCOUNTS[0], "20000.00"))
    with pytest.raises(StreamingQueryException, match="no room for dead letters"):
        run(refuse)
    assert alerts() == {0}
    run(write_batch)  # once there is room, the batch is repeated
    assert alerts() == {0, 2}
    assert read_sink(spark, f"{out}/dead_letters", records.ENVELOPE_SCHEMA).count() == 1


def test_rerun_without_rows_leaves_none(spark, tmp_path):
    rows, path = spark.range(3), f"{tmp_path}/table"
    write_batch(rows, path, 0)
    write_batch(rows, path, 1)
    write_batch(rows.where("false"), path, 1)
    assert read_sink(spark, path, "id bigint, batch_id bigint").where("batch_id = 1").count() == 0
    assert read_sink(spark, path, "id bigint, batch_id bigint").count() == 3
