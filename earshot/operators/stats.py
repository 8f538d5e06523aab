"""Listening statistics over play events.

All rankings are over per-artist aggregates, so the sort after a shuffle only
sees one row per artist; the aggregates themselves are partial (map-side)
hash aggregations, which absorb very popular artists before the shuffle.
Top-k selections are ``orderBy().limit()`` and plan as
``TakeOrderedAndProject``: each task keeps its own top k and only those rows
reach the final merge.

Ties in play count go to the artist met first. For messages that is arrival
order (``arrival_time``, then ``seq``); for history rows it is file order
(``file_name``, then ``line_no``). The first position of each artist is
carried as ``_first`` (an arrival key for messages, a position struct for
history rows) so that ties break the same way everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.hours import hour_label
from earshot.functions.ordering import arrival_key, seq_of_key
from earshot.functions.rounding import hours, minutes
from earshot.functions.sums import exact_sum, nearest_long
from earshot.functions.rows import select_where
from earshot.session import shared_folder


def artist_aggregates(events: DataFrame) -> DataFrame:
    """``artist_name, plays, total_ms, _first`` per artist over events in arrival order.

    ``_first`` is the arrival key (:mod:`earshot.functions.ordering`) of the
    artist's first event. ``total_ms`` is the sum, or the nearest 64-bit value
    if it is out of range. The whole aggregate is a hash aggregate with a
    partial, map-side step that absorbs very popular artists. Null and empty
    artists are groups of their own.
    """
    return events.groupBy("artist_name").agg(
        F.count(F.lit(1)).alias("plays"),
        nearest_long(exact_sum("duration_ms")).alias("total_ms"),
        F.min(arrival_key(F.col("arrival_time"), F.col("seq"))).alias("_first"),
    )


def history_aggregates(events: DataFrame) -> DataFrame:
    """``artist_name, plays, total_ms, _first`` per artist over history rows in file order.

    ``_first`` is the smallest ``(file_name, line_no)`` of the artist. Rows are
    first reduced per artist and file by a hash aggregate; only those pairs
    reach the per-artist minimum over the position struct.
    """
    per_file = events.groupBy("artist_name", "file_name").agg(
        F.count(F.lit(1)).alias("plays"),
        nearest_long(exact_sum("duration_ms")).alias("total_ms"),
        F.min("line_no").alias("line_no"),
    )
    return per_file.groupBy("artist_name").agg(
        F.sum("plays").cast("bigint").alias("plays"),
        nearest_long(exact_sum("total_ms")).alias("total_ms"),
        F.min(F.struct("file_name", "line_no")).alias("_first"),
    )


def artist_totals(events: DataFrame) -> DataFrame:
    """Per artist: ``artist_name, plays, total_ms, first_seq`` (seq of the first arrival)."""
    return artist_aggregates(events).select(
        "artist_name", "plays", "total_ms", seq_of_key(F.col("_first")).alias("first_seq")
    )


def _by_plays() -> list[Column]:
    """The most played first, ties to the one met first."""
    return [F.col("plays").desc(), F.col("_first").asc()]


def _ranked_but_last(aggregates: DataFrame, left_out: int) -> DataFrame:
    """All artists but the last ``left_out``, with their ``rank``.

    Artists are dealt out in ranges of their order. Each range ranks its own,
    after the number of artists in the ranges ahead, so no task sees them all.
    """
    shared_folder(aggregates.sparkSession)
    ranges = aggregates.repartitionByRange(*_by_plays()).withColumn("_range", F.spark_partition_id()).checkpoint()
    # One row for each range.
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    places = sizes.select(
        "_range",
        (F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")).alias("_ahead"),
        F.sum("_size").over(Window.orderBy(F.desc("_range"))).alias("_behind"),
    )
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*_by_plays()))
    return (
        ranges.withColumn("_within", within)
        .join(places, "_range")
        .where(F.col("_behind") - F.col("_within") >= left_out)
        .withColumn("rank", F.col("_ahead") + F.col("_within"))
        .drop("_range", "_within", "_ahead", "_behind")
    )


def _ranked_top(aggregates: DataFrame, limit: int) -> DataFrame:
    """The first ``limit`` artists by plays, ties by ``_first``, with a 1-based ``rank``.

    A negative limit ``-n`` keeps all but the last ``n`` of the full order,
    like a Python slice.
    """
    if limit < 0:
        return _ranked_but_last(aggregates, -limit)
    if limit == 0:
        return aggregates.limit(0).withColumn("rank", F.lit(0).cast("bigint"))
    top = aggregates.orderBy(*_by_plays()).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*_by_plays())).cast("bigint"))


def top_artists(aggregates: DataFrame, limit: int = 10) -> DataFrame:
    """``rank, artist, plays, total_minutes`` of the most played artists."""
    return _ranked_top(aggregates, limit).select(
        "rank",
        F.col("artist_name").alias("artist"),
        "plays",
        minutes(F.col("total_ms")).alias("total_minutes"),
    )


def listening_totals(frame: DataFrame) -> DataFrame:
    """One row: ``total_hours, total_minutes, total_events``; zeros when there are no events.

    ``frame`` is either events (``duration_ms`` per row) or per-artist
    aggregates (``plays`` and ``total_ms``, as kept by the streaming job).
    Events are summed directly, a global partial aggregate with no shuffle
    by artist.
    """
    if "plays" in frame.columns:
        ms, events = exact_sum("total_ms"), F.sum("plays")
    else:
        ms, events = exact_sum("duration_ms"), F.count(F.lit(1))
    summed = frame.agg(
        F.coalesce(ms, F.lit(0)).alias("_ms"),
        F.coalesce(events, F.lit(0)).cast("bigint").alias("total_events"),
    )
    return summed.select(
        hours(F.col("_ms")).alias("total_hours"),
        minutes(F.col("_ms")).alias("total_minutes"),
        "total_events",
    )


def hourly_activity(events: DataFrame, time_col: str = "event_time") -> DataFrame:
    """``hour, plays``: plays per ``'YYYY-MM-DD HH:00'`` label; unparseable times are skipped."""
    labelled = events.select(hour_label(F.col(time_col)).alias("hour"))
    labelled = select_where(labelled, F.col("hour").isNotNull(), ["hour"])
    return labelled.groupBy("hour").agg(F.count(F.lit(1)).alias("plays"))


def platform_totals(events: DataFrame) -> DataFrame:
    """``platform, plays, total_minutes``: plays and listening minutes per platform.

    Platforms are compared as exact text (null is its own group). A partial
    hash aggregate keeps the shuffle to one row per platform and task.
    """
    return events.groupBy("platform").agg(
        F.count(F.lit(1)).alias("plays"),
        minutes(exact_sum("duration_ms")).alias("total_minutes"),
    )


def latest_activity(hourly: DataFrame, buckets: int = 24) -> DataFrame:
    """The ``buckets`` greatest hour labels with plays, as ``hour, plays`` in ascending order."""
    return hourly.orderBy(F.col("hour").desc()).limit(buckets).orderBy("hour")


def recent_events(events: DataFrame, n: int = 50) -> DataFrame:
    """The last ``n`` events in arrival order, ``position`` 1 being the newest."""
    order = [F.col("arrival_time").desc(), F.col("seq").desc()]
    last = events.orderBy(*order).limit(n)
    return last.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("position"),
        "seq",
        "artist_name",
        "track_name",
        "duration_ms",
        "event_time",
        "platform",
    )


def leaderboard_snapshot(aggregates: DataFrame, k: int = 5) -> DataFrame:
    """One row: ``top5`` (array of ``artist, plays`` in rank order) and ``total`` events.

    The top rows and the one-row total are unioned and folded in a single
    global aggregate, so no join is needed and the row exists on empty input.
    Both read ``aggregates``; pass a checkpointed frame to compute it once.
    """
    top = _ranked_top(aggregates, k).select(
        F.struct(
            F.col("rank"),
            F.col("artist_name").alias("artist"),
            F.col("plays").cast("bigint").alias("plays"),
        ).alias("_entry"),
        F.lit(None).cast("bigint").alias("_plays"),
    )
    total = aggregates.select(
        F.lit(None).cast("struct<rank:bigint,artist:string,plays:bigint>").alias("_entry"),
        F.col("plays").cast("bigint").alias("_plays"),
    )
    folded = top.unionByName(total).agg(
        F.sort_array(F.collect_list("_entry")).alias("_entries"),
        F.coalesce(F.sum("_plays"), F.lit(0)).cast("bigint").alias("total"),
    )
    return folded.select(
        F.transform(
            F.col("_entries"),
            lambda e: F.struct(e["artist"].alias("artist"), e["plays"].alias("plays")),
        ).alias("top5"),
        "total",
    )
