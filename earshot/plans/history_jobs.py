"""Batch jobs over listening history: loading, ingest to the topic, and history statistics.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the tables
``history_rows.parquet`` (parsed CSV records) and ``history_csv.parquet``
(whole CSV files), and returns a DataFrame. Jobs that must leave a table
behind (quarantines, message folders) write it under the session's shared
checkpoint folder and return it read back.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earshot.operators import history as H
from earshot.operators import listeners as L
from earshot.operators import messages as M
from earshot.operators import related as R
from earshot.operators import stats as S
from earshot.session import job_folder, shared_folder, spread
from earshot.sources.history import parse_history_csv, read_history_files, read_history_rows
from earshot.sources.topic import read_keyed_messages, read_messages, write_keyed_messages


_log = logging.getLogger(__name__)


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_history_rows(spark, f"{data_dir}/history_rows.parquet"))


def _parsed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_history_csv(spread(read_history_files(spark, f"{data_dir}/history_csv.parquet")))


# ---------------------------------------------------------------- loading


def read_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV files parsed into one row of cell texts per record, in file order."""
    return _parsed_files(spark, data_dir)


def canonicalize_history(spark: SparkSession, data_dir: str, now: str = H.DEFAULT_NOW) -> DataFrame:
    """History rows of either dialect as seven-field play events."""
    return H.canonicalize_history(_rows(spark, data_dir), now)


def split_history_rejects(spark: SparkSession, data_dir: str, now: str = H.DEFAULT_NOW) -> DataFrame:
    """History rows whose duration is not an integer, written to a quarantine table."""
    path = job_folder(spark, "history-quarantine")
    H.history_rejects(_rows(spark, data_dir), now).write.parquet(path)
    return spark.read.parquet(path)


def ingest_summary(spark: SparkSession, data_dir: str, now: str = H.DEFAULT_NOW) -> DataFrame:
    """Rows sent as play events and rows rejected."""
    return H.ingest_summary(_rows(spark, data_dir), now)


def encode_play_events(spark: SparkSession, data_dir: str, now: str = H.DEFAULT_NOW) -> DataFrame:
    """Canonical events as keyed JSON messages."""
    return H.encode_play_events(H.canonicalize_history(_rows(spark, data_dir), now))


# ---------------------------------------------------------------- ingest to the topic


@dataclass
class IngestResult:
    """Where an ingest run left its messages and quarantine, and what it counted."""

    messages_path: str
    quarantine_path: str
    sent: int
    errors: int


def ingest_to_topic(
    spark: SparkSession,
    rows: DataFrame,
    position: list[str],
    now: str = H.DEFAULT_NOW,
    partitions: int | None = None,
) -> IngestResult:
    """Canonicalize, quarantine rejects and publish keyed messages.

    Messages are written in ``partitions`` keyed partitions (default: one per
    core of the cluster), in file order within each partition,
    with their position columns kept beside ``key`` and ``value``. The input is
    read once and checkpointed. Counts come from the written tables and are kept in
    a one-row ``summary`` table (``sent, errors``) beside the messages.
    """
    root = job_folder(spark, "ingest")
    messages_path, quarantine_path = f"{root}/messages", f"{root}/quarantine"

    shared_folder(spark)
    rows = rows.checkpoint()
    messages = H.encode_play_events(H.canonicalize_history(rows, now))
    write_keyed_messages(messages, messages_path, n=partitions, order_cols=position)
    H.history_rejects(rows, now).write.parquet(quarantine_path)

    sent, errors = (spark.read.parquet(path).count() for path in (messages_path, quarantine_path))
    result = IngestResult(messages_path, quarantine_path, sent, errors)
    spark.createDataFrame([(result.sent, result.errors)], "sent bigint, errors bigint").write.parquet(
        f"{root}/summary"
    )
    _log.info("ingest into %s: sent %d, errors %d", root, result.sent, result.errors)
    return result


def history_to_topic(spark: SparkSession, data_dir: str, now: str = H.DEFAULT_NOW) -> DataFrame:
    """The ingest job from history rows; returns the published messages read back."""
    result = ingest_to_topic(spark, _rows(spark, data_dir), ["file_name", "line_no"], now)
    return read_keyed_messages(spark, result.messages_path).select(
        "file_name", "line_no", "key", "value"
    )


def csv_files_to_topic(spark: SparkSession, data_dir: str, now: str = H.DEFAULT_NOW) -> DataFrame:
    """The ingest job from raw CSV files; returns the published messages read back."""
    result = ingest_to_topic(spark, _parsed_files(spark, data_dir), ["file_name", "record_no"], now)
    return read_keyed_messages(spark, result.messages_path).select(
        "file_name", "record_no", "key", "value"
    )


def csv_ingest_summary(spark: SparkSession, data_dir: str, now: str = H.DEFAULT_NOW) -> DataFrame:
    """Records sent and rejected when loading the raw CSV files."""
    return H.ingest_summary(_parsed_files(spark, data_dir), now)


def csv_rejects(spark: SparkSession, data_dir: str, now: str = H.DEFAULT_NOW) -> DataFrame:
    """CSV records whose duration is not an integer, written to a quarantine table."""
    path = job_folder(spark, "csv-quarantine")
    H.history_rejects(_parsed_files(spark, data_dir), now).write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- history statistics


def _history_aggregates(spark: SparkSession, data_dir: str, now: str) -> DataFrame:
    events = H.canonicalize_history(_rows(spark, data_dir), now)
    return S.history_aggregates(events)


def history_artist_totals(spark: SparkSession, data_dir: str, now: str = H.DEFAULT_NOW) -> DataFrame:
    """Plays and total milliseconds per artist over the canonical history."""
    return _history_aggregates(spark, data_dir, now).select("artist_name", "plays", "total_ms")


def history_top_artists(
    spark: SparkSession, data_dir: str, limit: int = 10, now: str = H.DEFAULT_NOW
) -> DataFrame:
    """Most played artists of the history, ties to the artist met first in file order."""
    return S.top_artists(_history_aggregates(spark, data_dir, now), limit)


def history_hourly_activity(spark: SparkSession, data_dir: str, now: str = H.DEFAULT_NOW) -> DataFrame:
    """Plays per hour of listening time (the events' ``timestamp``)."""
    events = H.canonicalize_history(_rows(spark, data_dir), now)
    return S.hourly_activity(events, time_col="timestamp")


def history_latest_activity(
    spark: SparkSession, data_dir: str, buckets: int = 24, now: str = H.DEFAULT_NOW
) -> DataFrame:
    """The latest listening hours with plays, at most ``buckets`` of them."""
    return S.latest_activity(history_hourly_activity(spark, data_dir, now), buckets)


def history_listening_totals(spark: SparkSession, data_dir: str, now: str = H.DEFAULT_NOW) -> DataFrame:
    """Total listening hours, minutes and plays of the history."""
    return S.listening_totals(H.canonicalize_history(_rows(spark, data_dir), now))


def history_recent_events(spark: SparkSession, data_dir: str, n: int = 50, now: str = H.DEFAULT_NOW) -> DataFrame:
    """The last ``n`` plays in file order, ``position`` 1 being the very last."""
    order = [F.col("file_name").desc(), F.col("line_no").desc()]
    last = H.canonicalize_history(_rows(spark, data_dir), now).orderBy(*order).limit(n)
    return last.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("position"), "*")


def clean_history_job(spark: SparkSession, data_dir: str, now: str = H.DEFAULT_NOW) -> DataFrame:
    """Write the clean history, each play once, and a quarantine of rejected rows; returns the history."""
    root = job_folder(spark, "clean-history")
    rows = _rows(spark, data_dir)
    H.history_rejects(rows, now).write.parquet(f"{root}/quarantine")
    L.clean_history(H.canonicalize_history(rows, now), now).write.parquet(f"{root}/plays")
    return spark.read.parquet(f"{root}/plays")


def listener_year_review(spark: SparkSession, data_dir: str, now: str = H.DEFAULT_NOW) -> DataFrame:
    """Each listener's year: plays, minutes, number of artists, favourite artist and track."""
    return L.year_reviews(clean_history_job(spark, data_dir, now), now)


def weekly_track_chart(spark: SparkSession, data_dir: str, k: int = 40, now: str = H.DEFAULT_NOW) -> DataFrame:
    """The most played tracks of each week over all listeners."""
    return L.weekly_chart(clean_history_job(spark, data_dir, now), now, k)


def listening_sessions(
    spark: SparkSession, data_dir: str, gap_minutes: int = 30, now: str = H.DEFAULT_NOW
) -> DataFrame:
    """Each listener's plays in sessions without longer pauses."""
    return L.listening_sessions(clean_history_job(spark, data_dir, now), now, gap_minutes)


def related_artists(
    spark: SparkSession, data_dir: str, k: int = 10, min_shared: int = 2, now: str = H.DEFAULT_NOW
) -> DataFrame:
    """For each artist those most often played by the same listeners, for suggestions."""
    return R.related_artists(clean_history_job(spark, data_dir, now), k, min_shared)


def artist_daily_listening(spark: SparkSession, data_dir: str, now: str = H.DEFAULT_NOW) -> DataFrame:
    """Plays and minutes per artist and day of listening, for the history and for the topic, which may replay it."""
    history = L.daily_listening(H.canonicalize_history(_rows(spark, data_dir), now), "timestamp")
    messages = spread(read_messages(spark, f"{data_dir}/play_messages.parquet"))
    events = M.normalize_events(messages, ["artist_name", "duration_ms", M.LISTENING_TIME])
    topic = L.daily_listening(events, M.LISTENING_TIME)
    labelled = (frame.select(F.lit(name).alias("source"), "*") for name, frame in (("history", history), ("topic", topic)))
    return next(labelled).unionByName(next(labelled))
