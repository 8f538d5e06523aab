"""Canonical play events from history rows, with bad rows set aside.

Field rules (``a -> b`` means "``b`` when ``a`` is null or empty"):

* ``timestamp``: ``ts -> timestamp -> now``;
* ``track_name``, ``artist_name``, ``album_name``: the export column when it
  is non-empty, else the short-dialect column when the file has it (even when
  empty), else ``'Unknown'``;
* ``duration_ms``: ``ms_played -> duration_ms -> '0'``, read as integer text;
  a row whose chosen text is not an integer is rejected;
* ``platform``: the cell when the file has the column, else ``'unknown'``;
* ``event_time``: the ingestion clock ``now``.

Nothing is trimmed or case-folded, and repeated rows stay. ``now`` is one
ISO text per run, so a replayed load produces the same events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.integers import int_from_text
from earshot.functions.rows import select_where

DEFAULT_NOW = "2025-03-15T00:00:00"

EVENT_FIELDS = [
    "timestamp",
    "track_name",
    "artist_name",
    "album_name",
    "duration_ms",
    "platform",
    "event_time",
]


def _staged(rows: DataFrame, now: str) -> DataFrame:
    present = set(rows.columns)

    def cell(name: str) -> Column:
        """A cell column; a column the input lacks reads as null, like a file without it."""
        return F.col(name) if name in present else F.lit(None).cast("string")

    def non_empty(name: str) -> Column:
        return F.nullif(cell(name), F.lit(""))

    def preferred(export: str, short: str) -> Column:
        return F.coalesce(non_empty(export), cell(short), F.lit("Unknown"))

    duration_text = F.coalesce(non_empty("ms_played"), non_empty("duration_ms"), F.lit("0"))
    base = rows.select(
        *[c for c in ("file_name", "line_no", "record_no") if c in rows.columns],
        F.coalesce(non_empty("ts"), non_empty("timestamp"), F.lit(now)).alias("timestamp"),
        preferred("master_metadata_track_name", "track_name").alias("track_name"),
        preferred("master_metadata_album_artist_name", "artist_name").alias("artist_name"),
        preferred("master_metadata_album_album_name", "album_name").alias("album_name"),
        F.coalesce(cell("platform"), F.lit("unknown")).alias("platform"),
        F.lit(now).alias("event_time"),
        duration_text.alias("_duration_text"),
    )
    return base.withColumn("duration_ms", int_from_text("_duration_text"))


def _position(rows: DataFrame) -> list[str]:
    return [c for c in ("file_name", "line_no", "record_no") if c in rows.columns]


def canonicalize_history(rows: DataFrame, now: str = DEFAULT_NOW) -> DataFrame:
    """Accepted rows as play events: position columns plus the seven event fields."""
    return select_where(
        _staged(rows, now), F.col("duration_ms").isNotNull(), [*_position(rows), *EVENT_FIELDS]
    )


def history_rejects(rows: DataFrame, now: str = DEFAULT_NOW) -> DataFrame:
    """Rejected rows: position columns and ``bad_value``, the duration text that failed."""
    return select_where(
        _staged(rows, now),
        F.col("duration_ms").isNull(),
        [*_position(rows), F.col("_duration_text").alias("bad_value")],
    )


def with_accept_flag(rows: DataFrame, now: str = DEFAULT_NOW) -> DataFrame:
    """Every row with its event fields, ``bad_value`` and ``accepted``, for single-pass routing."""
    staged = _staged(rows, now)
    return staged.select(
        "*",
        F.col("duration_ms").isNotNull().alias("accepted"),
        F.when(F.col("duration_ms").isNull(), F.col("_duration_text")).alias("bad_value"),
    ).drop("_duration_text")


def ingest_summary(rows: DataFrame, now: str = DEFAULT_NOW) -> DataFrame:
    """One row: ``sent`` (accepted rows) and ``errors`` (rejected rows)."""
    flagged = _staged(rows, now)
    return flagged.agg(
        F.count_if(F.col("duration_ms").isNotNull()).alias("sent"),
        F.count_if(F.col("duration_ms").isNull()).alias("errors"),
    )


def encode_play_events(events: DataFrame) -> DataFrame:
    """Keyed messages for canonical events: position columns, ``key`` and ``value``.

    ``value`` is the UTF-8 JSON object of the seven event fields with
    ``duration_ms`` as a number; ``key`` is the UTF-8 artist name, or null
    when the artist is empty.
    """
    value = F.to_json(
        F.struct(*[F.col(c) for c in EVENT_FIELDS]), {"ignoreNullFields": "false"}
    )
    key = F.when(F.col("artist_name") != "", F.encode(F.col("artist_name"), "UTF-8"))
    position = [c for c in ("file_name", "line_no", "record_no") if c in events.columns]
    return events.select(
        *position, key.alias("key"), F.encode(value, "UTF-8").alias("value")
    )
