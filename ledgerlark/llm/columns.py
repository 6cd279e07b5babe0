"""Column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def computed_once(value: Column) -> Column:
    """The value, kept from being moved into later filters and expressions, where it would be computed again."""
    return F.when(F.spark_partition_id() >= 0, value)
