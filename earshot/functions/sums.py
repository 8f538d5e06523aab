"""Sums of 64-bit integers that can't overflow."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_sum(name: str) -> Column:
    """The exact sum of a bigint column as ``decimal(38,0)``.

    The upper and lower 32 bits are summed apart, as two fast bigint sums.
    """
    high, low = F.shiftright(name, 32), F.col(name).bitwiseAND(F.lit(0xFFFFFFFF))
    return (F.sum(high).cast("decimal(20,0)") * F.lit(2**32) + F.sum(low)).cast("decimal(38,0)")


def nearest_long(total: Column) -> Column:
    """A whole decimal as bigint; values out of range become the nearest one in it."""
    least, most = (F.lit(x).cast("decimal(38,0)") for x in (-(2**63), 2**63 - 1))
    return F.greatest(least, F.least(most, total)).cast("bigint")
