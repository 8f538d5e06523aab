"""Per-artist listening time in tumbling windows, and the window report line.

The same :func:`artist_window_totals` serves batch DataFrames and streams:
``groupBy(window(time, size), artist)`` is a partial aggregation whose state
(in streaming) is kept per window and artist.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.rounding import one_decimal_text
from earshot.functions.sums import exact_sum, nearest_long

WINDOW_SIZE = "60 seconds"
REPORT_PREFIX = "🎵 Artist: "


def artist_window_totals(
    pairs: DataFrame, time_col: str = "arrival_time", size: str = WINDOW_SIZE
) -> DataFrame:
    """``window_start, window_end, artist_name, total_ms`` per epoch-aligned tumbling window.

    Windows are half-open ``[start, start + size)``; every row counts in the
    window of its own time, however late it arrives; empty windows give no rows.
    A sum beyond 64 bits becomes the nearest value within them.
    """
    return (
        pairs.groupBy(F.window(F.col(time_col), size).alias("_w"), F.col("artist_name"))
        .agg(nearest_long(exact_sum("duration_ms")).alias("total_ms"))
        .select(
            F.col("_w.start").alias("window_start"),
            F.col("_w.end").alias("window_end"),
            "artist_name",
            "total_ms",
        )
    )


def _pad_right(text: Column, width: int) -> Column:
    return F.rpad(text, F.greatest(F.lit(width), F.length(text)), F.lit(" "))


def _pad_left(text: Column, width: int) -> Column:
    return F.lpad(text, F.greatest(F.lit(width), F.length(text)), F.lit(" "))


def report_line(artist: Column, total_ms: Column) -> Column:
    """``'🎵 Artist: <name> | Total ms: <ms> | Minutes: <minutes>'``.

    The name (``null`` for a missing artist) is padded to 40 characters, the
    milliseconds get thousands separators and are right-aligned in 10, the
    minutes have one decimal right-aligned in 6; nothing is ever cut.
    """
    name = F.coalesce(artist, F.lit("null"))
    return F.concat(
        F.lit(REPORT_PREFIX),
        _pad_right(name, 40),
        F.lit(" | Total ms: "),
        _pad_left(F.format_number(total_ms, 0), 10),
        F.lit(" | Minutes: "),
        _pad_left(one_decimal_text(total_ms), 6),
    )


def format_window_report(totals: DataFrame) -> DataFrame:
    """Window totals with their report ``line`` appended."""
    return totals.withColumn("line", report_line(F.col("artist_name"), F.col("total_ms")))
