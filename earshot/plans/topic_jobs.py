"""Batch jobs over the play topic: decoding, quality checks, statistics and window reports.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds
``play_messages.parquet`` (and ``message_reads.parquet``, the log of what
consumer groups read), and returns a DataFrame. The statistics match what
the streaming jobs keep current; here they are computed over the whole topic
at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.rows import select_where
from earshot.operators import catalogue as C
from earshot.operators import messages as M
from earshot.operators import quality as Q
from earshot.operators import readers as R
from earshot.operators import sketches as K
from earshot.operators import stats as S
from earshot.operators import windows as W
from earshot.session import job_folder, shared_folder, spread
from earshot.sources.report import read_report_lines, write_report_lines
from earshot.sources.topic import read_keyed_messages, read_messages
from earshot.sources.topic import write_keyed_messages as write_keyed_folder


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(spark, f"{data_dir}/play_messages.parquet")


def _decodable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages for jobs that parse every value, spread as the session asks."""
    return spread(_messages(spark, data_dir))


def _events(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Normalized events with the ``fields`` that a statistic needs, all of them by default."""
    return M.normalize_events(_decodable(spark, data_dir), [*fields] or M.NORMALIZED_FIELDS)


def _aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.artist_aggregates(_events(spark, data_dir, "artist_name", "duration_ms"))


# ---------------------------------------------------------------- decoding and quality


def decode_play_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's decoded JSON text, or the reason it is not one JSON object."""
    return M.decode_messages(_decodable(spark, data_dir))


def normalize_play_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages of either field naming as five-field normalized events."""
    return _events(spark, data_dir)


def extract_artist_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist and duration of each message for the window job, failures dropped."""
    return M.extract_durations(_decodable(spark, data_dir))


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the statistics path cannot use, written to a quarantine table with the reason."""
    path = job_folder(spark, "message-quarantine")
    M.message_rejects(_decodable(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def message_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message count per outcome: ``ok`` or the reject reason."""
    return M.message_outcomes(_decodable(spark, data_dir))


def exact_duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose key and value bytes repeat, as left by producer retries."""
    return Q.exact_duplicate_messages(_messages(spark, data_dir))


def late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that arrived out of order within their partition, with the lag."""
    return Q.late_messages(_messages(spark, data_dir).drop("key", "value"))


def delivery_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throughput, rejects and delivery latency per minute of arrival."""
    return Q.delivery_latency(M.classify_messages(_decodable(spark, data_dir), [M.SENDING_TIME]))


def message_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields that messages carry, by JSON type, to notice producers whose format has drifted."""
    return M.message_fields(_decodable(spark, data_dir))


def _reads(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/message_reads.parquet")


def consumer_lag_report(spark: SparkSession, data_dir: str, interval_seconds: int = 15) -> DataFrame:
    """How far each consumer group is behind the topic at every tick, to alert on readers that stall."""
    return R.consumer_lag(_messages(spark, data_dir), _reads(spark, data_dir), interval_seconds)


def missed_message_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges of messages that a consumer group skipped, to replay them from the archive."""
    return R.missed_ranges(_messages(spark, data_dir), _reads(spark, data_dir))


def key_artist_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted messages not keyed by the UTF-8 bytes of their own artist."""
    classified = M.classify_messages(_decodable(spark, data_dir), ["artist_name"])
    accepted = select_where(
        classified, F.col("outcome") == M.OK, ["seq", "key", "artist_name"]
    )
    return Q.key_artist_mismatches(accepted)


def write_keyed_messages(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """The topic rewritten into ``n`` keyed partitions, read back with ``out_partition``."""
    path = job_folder(spark, "keyed-messages")
    write_keyed_folder(_messages(spark, data_dir).select("seq", "key", "value"), path, n=n)
    return read_keyed_messages(spark, path).select("seq", "key", "value", "out_partition")


# ---------------------------------------------------------------- statistics


def artist_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, summed duration and first arrival per artist."""
    return S.artist_totals(_events(spark, data_dir, "artist_name", "duration_ms"))


def listening_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total listening hours and minutes, and the event count."""
    return S.listening_totals(_events(spark, data_dir, "duration_ms"))


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per hour label of the normalized event time."""
    return S.hourly_activity(_events(spark, data_dir, "event_time"))


def top_artists(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Most played artists, ties to the artist seen first, with minutes."""
    return S.top_artists(_aggregates(spark, data_dir), limit)


def artist_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """One entry per artist over all spellings of the name, with totals."""
    return C.artist_catalogue(_aggregates(spark, data_dir))


def platform_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listening minutes per platform."""
    return S.platform_totals(_events(spark, data_dir, "platform", "duration_ms"))


def latest_activity(spark: SparkSession, data_dir: str, buckets: int = 24) -> DataFrame:
    """The latest hours with plays, for the activity chart."""
    return S.latest_activity(hourly_activity(spark, data_dir), buckets)


def recent_events(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The most recently arrived normalized events, newest first."""
    return S.recent_events(_events(spark, data_dir), n)


def leaderboard_snapshot(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The top artists and the total event count as one leaderboard record.

    The per-artist aggregates feed both the ranking and the total, so they are
    checkpointed (one row per artist, far fewer than the events) and the topic
    is decoded once.
    """
    shared_folder(spark)
    return S.leaderboard_snapshot(_aggregates(spark, data_dir).checkpoint(), k)


def approx_top_artists(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Approximate most played artists from bounded-memory summaries."""
    return K.approx_top_artists(_events(spark, data_dir, "artist_name"), k)


def approx_artist_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct artists."""
    return K.approx_artist_count(_events(spark, data_dir, "artist_name"))


# ---------------------------------------------------------------- window reports


def artist_minute_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listening milliseconds per artist per 60-second window of arrival time."""
    return W.artist_window_totals(M.extract_durations(_decodable(spark, data_dir)))


def format_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window totals with their fixed-width report line."""
    return W.format_window_report(artist_minute_totals(spark, data_dir))


def write_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines written as text files to a report folder, read back."""
    path = job_folder(spark, "window-report")
    write_report_lines(format_window_report(spark, data_dir), path)
    return read_report_lines(spark, path)
