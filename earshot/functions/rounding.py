"""Rounding a millisecond total to minutes or hours, half to even on the exact double.

Listening totals are reported as ``round(total_ms / divisor, places)`` where
the quotient is a 64-bit float and the rounding looks at that float's exact
binary value (so 300 ms is 0.01 minutes, 900 ms is also 0.01). Spark's
``round`` and ``bround`` round the decimal text instead and disagree on ties,
so the rounding is done in integer arithmetic:

1. with ``u = divisor / 10**places``, ``k = |ms| div u`` and ``r = |ms| % u``,
   the exact quotient is above, below or exactly at the half-way point
   between ``k`` and ``k + 1`` hundredths according to ``2r`` against ``u``;
2. at the half-way point the double quotient ``q`` is compared exactly with
   the real quotient by splitting ``q`` into a float-sized high part, whose
   products with the divisor are exact; if ``q`` is above the tie it rounds
   up, below it rounds down, equal goes to the even neighbour;
3. the result is ``k`` or ``k + 1`` divided by ``10**places``, signed.

This is exact for totals below 2**52 ms (about 142,000 years of listening).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _rounded_units(total_ms: Column, divisor: int, places: int) -> Column:
    """The rounded quotient of |total_ms| / divisor in units of 10**-places, as a whole decimal."""
    scale = 10**places
    if divisor % scale:
        raise ValueError("divisor must be a multiple of 10**places")
    unit = divisor // scale
    a = F.abs(total_ms.cast("decimal(30,0)"))
    r = a % F.lit(unit)
    k = ((a - r) / F.lit(unit)).cast("decimal(30,0)")
    q = a.cast("double") / F.lit(float(divisor))
    hi = q.cast("float").cast("double")
    err = (hi * F.lit(float(divisor)) - a.cast("double")) + (q - hi) * F.lit(float(divisor))
    at_tie = F.when(err > 0, k + 1).when(err < 0, k).otherwise(
        F.when(k % 2 == 1, k + 1).otherwise(k)
    )
    return (
        F.when(r * 2 > F.lit(unit), k + 1)
        .when(r * 2 < F.lit(unit), k)
        .otherwise(at_tie)
    )


def round_quotient(total_ms: Column, divisor: int, places: int = 2) -> Column:
    """``round(total_ms / divisor, places)`` as a double, rounded half to even on the double."""
    units = _rounded_units(total_ms, divisor, places)
    magnitude = units.cast("double") / F.lit(float(10**places))
    return F.when(total_ms < 0, -magnitude).otherwise(magnitude)


def minutes(total_ms: Column) -> Column:
    """Total milliseconds as minutes, 2 decimals."""
    return round_quotient(total_ms, 60_000, 2)


def hours(total_ms: Column) -> Column:
    """Total milliseconds as hours, 2 decimals."""
    return round_quotient(total_ms, 3_600_000, 2)


def one_decimal_text(total_ms: Column, divisor: int = 60_000) -> Column:
    """``f'{total_ms / divisor:.1f}'``: the quotient printed with one decimal.

    Built from the rounded integer so that no floating-point formatting is
    involved; a negative total keeps its sign even when it rounds to zero.
    """
    units = _rounded_units(total_ms, divisor, 1)
    sign = F.when(total_ms < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(
        sign,
        F.floor(units / 10).cast("bigint").cast("string"),
        F.lit("."),
        (units % 10).cast("string"),
    )
