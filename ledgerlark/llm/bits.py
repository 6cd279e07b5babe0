"""Bloom filters made and read with Spark's own functions only."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

class Bloom:
    """Marks of a set of 64-bit hashes, as one binary literal inside the expressions that read them.

    Each mark has a byte of its own, which SQL can pick out of a binary value in constant time.
    """

    def __init__(self, marks: bytes, probes: int):
        self.size, self.probes, self._marks = len(marks), probes, F.lit(marks)

    @staticmethod
    def positions(value: Column, size: int, probes: int) -> list[Column]:
        """The places of one hash: its two halves give a start and a step."""
        start, step = F.shiftrightunsigned(value, 32), value.bitwiseAND(F.lit(0xFFFFFFFF)).bitwiseOR(F.lit(1))
        return [F.pmod(start + step * F.lit(i), F.lit(size)).cast("int") for i in range(probes)]

    def might_hold(self, value: Column) -> Column:
        """True for every hash of the set, and for few others."""
        found = F.lit(True)
        for at in self.positions(value, self.size, self.probes):
            found = found & (F.substring(self._marks, at + 1, F.lit(1)) == F.lit(b"\x01"))
        return found


def build(hashes: DataFrame, column: str, n_items: int, miss_rate: float) -> Bloom:
    """The filter of a column of hashes.

    ``n_items`` bounds how many different hashes there are; the marks that reach the driver follow from it and from
    the share of other values that may pass.
    """
    per_item = max(1.0, -math.log(miss_rate) / math.log(2) ** 2)
    size, probes = math.ceil(max(1, n_items) * per_item), max(1, round(per_item * math.log(2)))
    at = F.explode(F.array(*Bloom.positions(F.col(column), size, probes)))
    marks = bytearray(size)
    for row in hashes.select(at.alias("at")).distinct().collect():
        marks[row["at"]] = 1
    return Bloom(bytes(marks), probes)
