"""Latency spans from merged summaries against the sorted latencies."""

import datetime as dt
import random
from collections import defaultdict

from ledgerlark.operators import latency
from ledgerlark.plans import reports

SENDS = "stage string, sent_at timestamp, acked_at timestamp, outcome string"


def check(found, sends, target=200.0):
    groups = defaultdict(list)
    for stage, sent, acked, outcome in sends:
        took = (acked - sent).total_seconds() * 1000 if outcome == "OK" and acked else None
        for own in (stage, None):
            groups["hour", own, sent.replace(minute=0, second=0, microsecond=0)].append(took)
            groups["day", own, sent.replace(hour=0, minute=0, second=0, microsecond=0)].append(took)
            groups["all", own, None].append(took)
    rows = {(r["span"], r["stage"], r["period_start"]): r for r in found.collect()}
    assert rows.keys() == groups.keys()
    for key, times in groups.items():
        row, known = rows[key], sorted(t for t in times if t is not None)
        assert (row["sends"], row["acked"]) == (len(times), len(known))
        if not known:
            assert row["p50_ms"] is row["p99_ms"] is row["meets_target"] is None
            continue
        for q, value in ((0.5, row["p50_ms"]), (0.99, row["p99_ms"])):
            slack = 0.005 * len(known) + 1
            below, up_to = sum(t < value - 1e-6 for t in known), sum(t <= value + 1e-6 for t in known)
            assert below < q * len(known) + slack and up_to >= q * len(known) - slack and up_to > below
        assert row["meets_target"] == (row["p99_ms"] < target)


def test_spans_from_summaries_of_two_runs(spark):
    dice, start = random.Random(7), dt.datetime(2026, 5, 4, 21)
    sends = []
    for _ in range(30_000):
        sent = start + dt.timedelta(milliseconds=dice.randrange(5 * 3_600_000))
        outcome = dice.choice(["OK"] * 9 + ["FAILED"])
        acked = sent + dt.timedelta(microseconds=int(dice.lognormvariate(11, 1))) if outcome == "OK" else None
        sends.append((dice.choice(["steady", "load"]), sent, acked, outcome))
    sends += [("broken", start, None, "FAILED"), ("broken", start, None, "OK")]
    parts = [latency.summarise_hours(spark.createDataFrame(p, SENDS)) for p in (sends[:12_000], sends[12_000:])]
    check(latency.latency_spans(parts[0].unionByName(parts[1]), 200.0), sends)


def test_whole_table(spark, sf001):
    sends = spark.read.parquet(f"{sf001}/producer_sends.parquet").select("stage", "sent_at", "acked_at", "outcome")
    check(reports.latency_history(spark, sf001), [tuple(r) for r in sends.collect()])
