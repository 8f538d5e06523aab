"""Approximate artist statistics with bounded memory.

* :func:`approx_artist_count` uses Spark's HyperLogLog sketch aggregate.
* :func:`approx_top_artists` uses Spark's frequent-items sketch
  (``approx_top_k``): each task keeps a fixed-size map of counters that is
  merged across tasks, so memory does not grow with the number of distinct
  artists, and every estimate is within ``epsilon * N`` of the true count,
  ``N`` being the number of events.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_artist_count(events: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """One row: ``artists_estimate``, the approximate number of distinct artists (null counts once).

    The HyperLogLog sketch (``hll_sketch_agg``) is a fixed-size binary
    buffer of ``2**lg_config_k`` registers merged across tasks; at the
    default of 16 its relative standard error is about 0.4%, and it counts
    exactly while the number of artists is small.
    """
    named = F.concat(F.lit("="), F.col("artist_name"))  # the sketch leaves out empty texts
    return events.agg(
        (
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(named, lg_config_k)), F.lit(0))
            + F.coalesce(F.max(F.col("artist_name").isNull().cast("int")), F.lit(0))
        )
        .cast("double")
        .alias("artists_estimate")
    )


def approx_top_artists(events: DataFrame, k: int = 10, epsilon: float = 0.001) -> DataFrame:
    """``rank, artist, plays_estimate`` for the ``k`` artists with the largest estimates.

    Uses Spark's frequent-items sketch (``approx_top_k``), a fixed-size,
    mergeable buffer per task. Tracking ``8 / epsilon`` items keeps every
    estimate within ``epsilon * N`` of the true count even when the sketch
    rounds its map down to a power of two. The sketch skips null artists, so
    their exact count (``count_if``) joins the candidates before ranking.
    """
    tracked = max(k, math.ceil(8 / epsilon))
    if tracked > 1_000_000:
        raise ValueError("The sketch tracks a million artists at most: take a larger epsilon or a smaller k")
    sketch = events.agg(
        F.expr(f"approx_top_k(artist_name, {k}, {tracked})").alias("_top"),
        F.count_if(F.col("artist_name").isNull()).alias("_nulls"),
    )
    null_entry = F.when(
        F.col("_nulls") > 0,
        F.array(F.struct(F.lit(None).cast("string").alias("item"), F.col("_nulls").alias("count"))),
    ).otherwise(F.array().cast("array<struct<item:string,count:bigint>>"))
    candidates = sketch.select(
        F.inline(F.concat(F.coalesce(F.col("_top"), F.array().cast("array<struct<item:string,count:bigint>>")), null_entry))
    ).select("item", F.col("count").cast("bigint"))
    found = {row[0]: row[1] for row in candidates.collect()}  # k + 1 rows at most
    if len(found) < k:
        # Where many artists are played alike, the sketch holds fewer than k of them. Any others are as good then.
        others = events.groupBy("artist_name").agg(F.count(F.lit(1))).limit(k + len(found)).collect()
        found |= {row[0]: row[1] for row in others if row[0] not in found}
    order = sorted(found.items(), key=lambda item: (-item[1], item[0] is not None, item[0] or ""))
    rows = [(rank, artist, plays) for rank, (artist, plays) in enumerate(order[:k], start=1)]
    return events.sparkSession.createDataFrame(rows, "rank bigint, artist string, plays_estimate bigint")
