"""Monitoring time series: instant values, rates, aggregation and quantiles.

Samples are rows ``(metric, labels map<string,string>, ts, value)``.  A
series is a metric with its exact label set.  Queries are evaluated at
instants that are multiples of the step since the epoch, between the first and
the last sample time of the table.  Each sample is expanded only to the
instants at which it is visible, so every instant is a plain grouped
aggregate with no range join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlark.functions.series import group_text, label_value, labels_text

STEP_S = 15
LOOKBACK_S = 300
MICROS = 1_000_000


@dataclass(frozen=True)
class Grid:
    """Evaluation instants: multiples of ``step_s`` seconds in [first, last], in epoch microseconds."""

    first_us: int
    last_us: int
    step_s: int = STEP_S

    @property
    def step_us(self) -> int:
        return self.step_s * MICROS


def evaluation_grid(samples: DataFrame, step_s: int = STEP_S) -> Grid | None:
    """Instants from the earliest to the latest sample time of the table (two scalars)."""
    row = samples.agg(F.unix_micros(F.min("ts")).alias("lo"), F.unix_micros(F.max("ts")).alias("hi")).first()
    if row["lo"] is None:
        return None
    step = step_s * MICROS
    first = -((-row["lo"]) // step) * step
    last = (row["hi"] // step) * step
    return Grid(first, last, step_s)


def _instants_between(grid: Grid, start_us: Column, end_us: Column) -> Column:
    """Grid instants τ (as epoch micros) with start <= τ < end; an empty array when there are none."""
    step = F.lit(grid.step_us)
    lo = F.greatest(F.lit(grid.first_us), -F.floor(-start_us / step).cast("long") * step)
    hi = F.least(F.lit(grid.last_us), F.floor((end_us - F.lit(1)) / step).cast("long") * step)
    return F.when(lo <= hi, F.sequence(lo, hi, step)).otherwise(F.array().cast("array<bigint>"))


def match_labels(labels: Column, matchers) -> Column:
    """Label matchers ``(label, op, pattern)``: ``=``, ``!=``, and fully anchored ``=~`` and ``!~``.

    A label the series lacks counts as the empty string.
    """
    cond = F.lit(True)
    for label, op, pattern in matchers or []:
        v = label_value(labels, label)
        if op == "=":
            c = v == F.lit(pattern)
        elif op == "!=":
            c = v != F.lit(pattern)
        elif op == "=~":
            c = v.rlike(f"^(?:{pattern})$")
        elif op == "!~":
            c = ~v.rlike(f"^(?:{pattern})$")
        else:
            raise ValueError(f"unknown matcher operator {op!r}")
        cond = cond & c
    return cond


def select_series(samples: DataFrame, metric: str | list[str] | None, matchers=None) -> DataFrame:
    """Samples of a metric (or metrics) whose labels satisfy every matcher, with their series name."""
    df = samples
    if metric is not None:
        names = [metric] if isinstance(metric, str) else list(metric)
        df = df.filter(F.col("metric").isin(names))
    df = df.filter(match_labels(F.col("labels"), matchers))
    return df.withColumn("series", F.concat(F.col("metric"), labels_text(F.col("labels"))))


def instant_values(selected: DataFrame, grid: Grid, lookback_s: int = LOOKBACK_S) -> DataFrame:
    """Latest sample per series at each instant, within the lookback ``(τ - lookback, τ]``.

    Samples sharing a time keep the largest value.  A sample is visible from
    its own time until the next sample of its series or until it leaves the
    lookback, whichever is first; it is expanded to exactly those instants.
    """
    if grid is None:
        return selected.sparkSession.createDataFrame([], "ts timestamp, series string, metric string, "
                                                         "labels map<string,string>, value double")
    per_ts = (selected.withColumn("t_us", F.unix_micros("ts"))
              .groupBy("series", "t_us")
              .agg(F.max("value").alias("value"), F.any_value("metric").alias("metric"),
                   F.any_value("labels").alias("labels")))
    nxt = F.lead("t_us").over(Window.partitionBy("series").orderBy("t_us"))
    end = F.least(F.coalesce(nxt, F.lit(1 << 62)), F.col("t_us") + F.lit(lookback_s * MICROS))
    return (per_ts.withColumn("end_us", end)
            .select("series", "metric", "labels", "value",
                    F.explode(_instants_between(grid, F.col("t_us"), F.col("end_us"))).alias("tau"))
            .select(F.timestamp_micros("tau").alias("ts"), "series", "metric", "labels", "value"))


# Per-second rate of a counter from the samples of one range window, sorted by time:
# reset-corrected increase, extrapolated toward the window edges.
_RATE_SQL = """
CASE WHEN size(s) < 2 OR s_span <= 0 THEN NULL ELSE
  increase * (s_span + IF(d1 < 1.1 * avg_gap, d1, avg_gap / 2) + IF(d2 < 1.1 * avg_gap, d2, avg_gap / 2))
  / s_span / range_s
END
"""


def counter_rate(selected: DataFrame, grid: Grid, range_s: int = 60) -> DataFrame:
    """Per-second rate of each counter series over ``(τ - range, τ]`` at every instant.

    Needs two samples; a drop is a reset, so the value before it is added to
    the increase.  The rate is extrapolated toward the window edges: a gap
    under 1.1 average sample spacings is used as is, otherwise half a spacing;
    the start gap never reaches back past the counter's zero.
    """
    if grid is None:
        return selected.sparkSession.createDataFrame([], "ts timestamp, series string, metric string, "
                                                         "labels map<string,string>, rate double")
    r_us = range_s * MICROS
    expanded = (selected.withColumn("t_us", F.unix_micros("ts"))
                .select("series", "metric", "labels", "t_us", "value",
                        F.explode(_instants_between(grid, F.col("t_us"), F.col("t_us") + F.lit(r_us))).alias("tau")))
    windows = (expanded.groupBy("series", "tau")
               .agg(F.array_sort(F.collect_set(F.struct("t_us", "value"))).alias("s"),
                    F.any_value("metric").alias("metric"), F.any_value("labels").alias("labels")))
    n = F.size("s")
    first, last = F.element_at("s", 1), F.element_at("s", -1)
    resets = F.aggregate(F.sequence(F.lit(2), F.greatest(n, F.lit(2))), F.lit(0.0),
                         lambda acc, i: acc + F.when((i <= n) & (F.element_at("s", i)["value"]
                                                                 < F.element_at("s", i - 1)["value"]),
                                                     F.element_at("s", i - 1)["value"]).otherwise(F.lit(0.0)))
    t1 = first["t_us"] / F.lit(float(MICROS))
    tn = last["t_us"] / F.lit(float(MICROS))
    tau_s = F.col("tau") / F.lit(float(MICROS))
    return (windows
            .withColumn("increase", last["value"] - first["value"] + resets)
            .withColumn("s_span", tn - t1)
            .withColumn("avg_gap", F.col("s_span") / (n - 1))
            .withColumn("d1_raw", t1 - (tau_s - F.lit(float(range_s))))
            .withColumn("d1", F.when((F.col("increase") > 0) & (first["value"] >= 0),
                                     F.least(F.col("d1_raw"), F.col("s_span") * first["value"] / F.col("increase")))
                        .otherwise(F.col("d1_raw")))
            .withColumn("d2", tau_s - tn)
            .withColumn("range_s", F.lit(float(range_s)))
            .withColumn("rate", F.expr(_RATE_SQL))
            .filter(F.col("rate").isNotNull())
            .select(F.timestamp_micros("tau").alias("ts"), "series", "metric", "labels", "rate"))


def aggregate_series(instants: DataFrame, fn: str = "sum", by: list[str] | None = None, scale: float = 1.0,
                     value_col: str = "value") -> DataFrame:
    """``sum`` or ``max`` across series at each instant, grouped by label values, times ``scale``.

    Adds one column per ``by`` label (null when the series lacks it) and
    ``group``, the present labels rendered ``{k="v",...}``.
    """
    by = by or []
    agg = {"sum": F.sum, "max": F.max, "min": F.min, "avg": F.avg}[fn]
    keyed = instants.select("ts", value_col,
                            *[F.try_element_at("labels", F.lit(b)).alias(b) for b in by])
    out = keyed.groupBy("ts", *by).agg((agg(value_col) * F.lit(scale)).alias("value"))
    return out.withColumn("group", group_text(by, [F.col(b) for b in by]))


def histogram_quantile(bucket_rates: DataFrame, q: float, by: list[str]) -> DataFrame:
    """Quantile from cumulative ``le`` buckets (already summed per ``by`` and ``le``).

    Buckets are ordered by numeric bound with ``+Inf`` last.  The first bucket
    whose cumulative count reaches ``q * total`` holds the quantile,
    interpolated linearly inside it (from 0 for the first bucket).  Reaching
    only the ``+Inf`` bucket gives the largest finite bound.  Groups without a
    ``+Inf`` bucket, with fewer than two buckets, or with a zero total give no
    row.
    """
    le_num = F.when(F.lower(F.col("le")).isin("+inf", "inf"), F.lit(float("inf"))).otherwise(
        F.col("le").try_cast("double"))
    grouped = (bucket_rates.withColumn("b", le_num).filter(F.col("b").isNotNull())
               .groupBy("ts", *by)
               .agg(F.array_sort(F.collect_list(F.struct(F.col("b"), F.col("value").alias("c")))).alias("bk")))
    n = F.size("bk")
    last = F.element_at("bk", -1)
    total = last["c"]
    rank = F.lit(q) * total
    hit = F.array_position(F.transform("bk", lambda x: x["c"] >= rank), F.lit(True))
    cur = F.element_at("bk", hit.cast("int"))
    prev = F.when(hit > 1, F.element_at("bk", (hit - 1).cast("int")))
    lower = F.coalesce(prev["b"], F.lit(0.0))
    c_prev = F.coalesce(prev["c"], F.lit(0.0))
    largest_finite = F.element_at("bk", (n - 1).cast("int"))["b"]
    interpolated = lower + (cur["b"] - lower) * (rank - c_prev) / (cur["c"] - c_prev)
    value = F.when(cur["b"] == F.lit(float("inf")), largest_finite).otherwise(interpolated)
    return (grouped.filter((n >= 2) & (last["b"] == F.lit(float("inf"))) & (total > 0))
            .select("ts", *by, value.alias("value")))


def pair_series(left: DataFrame, right: DataFrame, on: list[str], expr) -> DataFrame:
    """Join two instant vectors on ``ts`` and label keys and combine their values.

    ``on`` lists label names to match; each must be present with one series
    per side at an instant.
    """
    def keyed(df: DataFrame, name: str) -> DataFrame:
        cols = [F.try_element_at("labels", F.lit(k)).alias(k) for k in on]
        one = (df.select("ts", "value", *cols)
               .groupBy("ts", *on).agg(F.count(F.lit(1)).alias("n"), F.first("value").alias(name))
               .filter(F.col("n") == 1).drop("n"))
        return one
    joined = keyed(left, "lv").join(keyed(right, "rv"), ["ts", *on])
    return joined.withColumn("value", expr(F.col("lv"), F.col("rv"))).drop("lv", "rv")
