"""The metric history is the same wherever runs cut the samples, and equals a plain loop."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from ledgerlark.plans.monitoring import extend_metric_history

SAMPLES = "metric string, labels map<string,string>, ts timestamp, value double"
START = dt.datetime(2026, 6, 1, 23, 52, 30)


def made_up():
    dice, rows = random.Random(5), []
    for job in ("a", "b"):
        value = 0.0
        for i in range(120):
            value = dice.choice([value, value + 2.5, value + 1, 0.5])
            labels = {"job": job, "zone": "x"} if i % 2 else {"zone": "x", "job": job}
            time = START + dt.timedelta(seconds=15 * i + (3000 if i > 90 else 0))
            rows.append(("sent", labels, time, float("nan") if i % 17 == 3 else value))
            if i % 10 == 0:
                rows.append(("sent", labels, time, value - 0.25))
    return rows


def expected(rows):
    largest = {}
    for _, labels, time, value in rows:
        if value == value:
            key = (labels["job"], time)
            largest[key] = max(value, largest.get(key, value))
    periods, last = defaultdict(lambda: [[], 0.0]), {}
    for (job, time), value in sorted(largest.items()):
        period = periods[f'sent{{job="{job}",zone="x"}}', time.replace(minute=time.minute // 5 * 5, second=0)]
        period[0].append(value)
        if job in last:
            period[1] += value - last[job] if value >= last[job] else value
        last[job] = value
    return {k: (len(v), min(v), max(v), pytest.approx(sum(v) / len(v)), v[-1], pytest.approx(up))
            for k, (v, up) in periods.items()}


@pytest.mark.parametrize("cuts", [[], [37], [1, 40, 41, 400]])
def test_runs_cut_anywhere(spark, tmp_path, cuts):
    rows = made_up()
    edges = [dt.datetime.min, *[START + dt.timedelta(seconds=15 * c) for c in cuts], dt.datetime.max]
    for run, (start, end) in enumerate(zip(edges, edges[1:])):
        part = [r for r in rows if start <= r[2] < end]
        history = extend_metric_history(spark.createDataFrame(part, SAMPLES), str(tmp_path / "history"), run)
    assert {(r[0], r[1]): tuple(r[2:]) for r in history.collect()} == expected(rows)
