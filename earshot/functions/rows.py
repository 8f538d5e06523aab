"""Row selection on derived columns without re-evaluating their derivation.

A ``where`` on a column derived through several projections is pushed below
them by the optimizer, and every alias it touches is copied into the pushed
condition. For the decode chains in this package (parse, look up members,
read integers) that copy grows with each level and doubles the work, since
the projections still compute the same values afterwards.

:func:`select_where` evaluates the condition in the projection where its
inputs already exist and drops rows by expanding a zero- or one-element
array, which the optimizer does not push through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_where(df: DataFrame, condition: Column, columns: list[Column | str]) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, projected to ``columns``."""
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    packed = F.when(condition, F.array(F.struct(*cols)))
    return df.select(F.inline(packed))
