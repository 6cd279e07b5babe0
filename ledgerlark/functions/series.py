"""Naming of labelled time series: ``metric{k="v",...}`` with labels sorted by key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def labels_text(labels: Column) -> Column:
    """``{k="v",...}`` with entries sorted by key and values as stored; ``{}`` when empty."""
    entries = F.array_sort(F.map_entries(labels))
    parts = F.transform(entries, lambda e: F.concat(e["key"], F.lit('="'), F.coalesce(e["value"], F.lit("")),
                                                    F.lit('"')))
    return F.concat(F.lit("{"), F.array_join(parts, ","), F.lit("}"))


def series_name(metric: Column, labels: Column) -> Column:
    """Series name: the metric followed by its sorted label set."""
    return F.concat(metric, labels_text(labels))


def label_value(labels: Column, name: str) -> Column:
    """A label's value, or the empty string when the series lacks it."""
    return F.coalesce(F.try_element_at(labels, F.lit(name)), F.lit(""))


def group_text(names: list[str], values: list[Column]) -> Column:
    """``{k="v",...}`` of the labels present among ``names`` (sorted), ``{}`` when none are."""
    order = sorted(range(len(names)), key=lambda i: names[i])
    parts = [F.when(values[i].isNotNull(), F.concat(F.lit(names[i] + '="'), values[i], F.lit('"'))) for i in order]
    if not parts:
        return F.lit("{}")
    return F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))
