"""Reports, log queries, retention and pre-load checks on a few rows worked out by hand."""

import datetime as dt

import pytest

from ledgerlark.operators import logs, reports, topology

NINE = dt.datetime(2026, 6, 2, 9)


def at(seconds):
    return NINE + dt.timedelta(seconds=seconds)


def test_lost_repeated_and_unexpected_transactions(spark):
    sends = spark.createDataFrame([("lost", "OK"), ("twice", "OK"), ("fine", "OK"), ("never", "FAILED")],
                                  "txn_id string, outcome string")
    received = spark.createDataFrame([(t,) for t in ("twice", "twice", "fine", "stray")], "txn_id string")
    found = reports.delivery_reconciliation(sends, received).collect()
    assert {r["txn_id"]: (r["sent"], r["received"], r["status"]) for r in found} == {
        "lost": (1, 0, "lost"), "twice": (1, 2, "duplicated"), "stray": (0, 1, "unexpected")}


def test_load_stages_against_the_latency_target(spark):
    rows = [("ramp", "OK", at(i), at(i + 0.001 * (i + 1))) for i in range(101)] + [("ramp", "FAILED", at(3), None)]
    rows += [("spike", "OK", at(0), at(0.2))]
    found = {r["stage"]: r for r in reports.staged_load_report(spark.createDataFrame(
        rows, "stage string, outcome string, sent_at timestamp, acked_at timestamp")).collect()}
    ramp, spike = found["ramp"], found["spike"]
    assert (ramp["sends"], ramp["acked"], ramp["span_s"], ramp["meets_target"]) == (102, 101, 100.0, True)
    assert ramp["throughput"] == pytest.approx(1.01) and 99 <= ramp["p99_ms"] <= 101
    assert (spike["throughput"], spike["p99_ms"], spike["meets_target"]) == (None, 200.0, False)


def test_drift_after_warm_up_ignores_readings_that_are_no_numbers(spark):
    heap = [("09:00:00", "900"), ("09:30:00", "10"), ("10:00:00", "5d"), ("10:15:00", "NA"), ("10:30:00", "20")]
    rows = [("night", f"2026-06-02T{t}Z", v, "", "NaN") for t, v in heap]
    found = {r["metric"]: r for r in reports.soak_drift_report(spark.createDataFrame(
        rows, "run string, timestamp string, notifier_heap_mb string, broker_log_gb string, notifier_lag string")).collect()}
    heap = found["notifier_heap_mb"]
    assert [heap[c] for c in ("n", "mean", "first", "last")] == [2, 15.0, 10.0, 20.0]
    assert heap["slope_per_hour"] == pytest.approx(10)
    assert [found["notifier_lag"][c] for c in ("n", "mean", "slope_per_hour")] == [0, None, None]


def test_log_fields_come_from_whole_json_lines_only(spark):
    event = '{"timestamp":"2026-06-02T10:00:00.1234567+01:00","level":"ERROR","logger_name":"io.Sink"}'
    lines = spark.createDataFrame([("/notifier-1", "notifier", "stdout", at(5), line) for line in (
        event, event + " trailing", "plain exception")], "container string, service string, stream string, ts timestamp, "
                                                         "line string")
    found = {r["line"]: (r["container"], r["ts"], r["level"], r["logger"]) for r in logs.parse_logs(lines).collect()}
    assert found == {event: ("notifier-1", at(0) + dt.timedelta(microseconds=123456), "ERROR", "io.Sink"),
                     event + " trailing": ("notifier-1", at(5), None, None),
                     "plain exception": ("notifier-1", at(5), None, None)}
    assert [r["line"] for r in logs.service_errors(logs.parse_logs(lines)).collect()] == [event]


def test_error_tail_keeps_the_newest_lines_of_the_hour(spark):
    rows = [("c", "notifier", "stderr", at(s), f"{word} {s}") for s, word in [
        (0, "ERROR"), (60, "fatal"), (120, "info"), (180, "Exception"), (4000, "error")]]
    lines = spark.createDataFrame(rows, "container string, service string, stream string, ts timestamp, line string")
    tail = logs.error_tail(lines, at(3600).replace(tzinfo=dt.timezone.utc), k=2).orderBy("rank").collect()
    assert [(r["rank"], r["line"]) for r in tail] == [(1, "Exception 180"), (2, "fatal 60")]


def test_retention_keeps_the_cut_off_itself(spark):
    rows = []
    for offset, (topic, hours) in enumerate(topology.RETENTION_HOURS_BY_TOPIC.items()):
        cut = NINE - dt.timedelta(hours=hours)
        rows += [(topic, 0, offset, cut), (topic, 1, offset, cut - dt.timedelta(milliseconds=1))]
    rows.append(("no.policy", 0, 0, dt.datetime(1999, 1, 1)))
    log = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp")
    kept = topology.apply_retention(log, NINE.replace(tzinfo=dt.timezone.utc)).collect()
    assert len(kept) == len(topology.RETENTION_HOURS_BY_TOPIC) + 1 and {r["partition"] for r in kept} == {0}
