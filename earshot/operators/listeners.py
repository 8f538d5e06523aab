"""What listeners played: the clean history, yearly reviews and weekly charts.

The clean history has each play once. Later steps only see grouped rows: plays
are added up per track before anything is ranked, so popular artists, busy
weeks and keen listeners cost one row per task and track.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.hours import has_clock, hour_label, instant_micros
from earshot.functions.rounding import minutes
from earshot.functions.rows import select_where
from earshot.functions.sums import exact_sum

PLAY = ["listener", "timestamp", "track_name", "artist_name", "album_name", "duration_ms", "platform"]


def clean_history(events: DataFrame, now: str) -> DataFrame:
    """Each play of the canonical ``events`` once, with its number of ``copies`` and the place of the first.

    A listener is the folder that a file lies in. Plays that agree in all
    fields are copies. Those stamped with the run's clock ``now`` lack a
    listening time, so they are copies only at the same place in a file.
    """
    untimed = F.col("timestamp") == now
    placed = events.withColumn("listener", F.regexp_extract("file_name", r"(?s)^(.*)/", 1)).withColumns(
        {"own_file": F.when(untimed, F.col("file_name")), "own_line": F.when(untimed, F.col("line_no"))}
    )
    in_file = placed.groupBy(*PLAY, "own_file", "own_line", "file_name").agg(
        F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("line_no")
    )
    return (
        in_file.groupBy(*PLAY, "own_file", "own_line")
        .agg(F.min(F.struct("file_name", "line_no")).alias("first"), F.sum("copies").alias("copies"))
        .select("first.*", *PLAY, "copies")
    )


def _timed(plays: DataFrame, now: str) -> DataFrame:
    """Plays with a known listening time, and its calendar ``day``."""
    labelled = plays.where(F.col("timestamp") != now).withColumn("label", hour_label(F.col("timestamp")))
    return labelled.where("label is not null").withColumn("day", F.to_date(F.substring("label", 1, 10)))


def _by_plays(first: Column | str = "first") -> Column:
    """Orders the most played first, ties by the first place in the files."""
    return F.struct(-F.col("plays"), first)


def year_reviews(plays: DataFrame, now: str) -> DataFrame:
    """One row per listener and year: plays, minutes, number of artists, favourite artist and track."""
    year = ["listener", "year"]
    tracks = (
        _timed(plays, now)
        .withColumn("year", F.year("day"))
        .groupBy(*year, "artist_name", "track_name")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            exact_sum("duration_ms").alias("ms"),
            F.min(F.struct("file_name", "line_no")).alias("first"),
        )
    )
    artists = tracks.groupBy(*year, "artist_name").agg(
        F.sum("plays").alias("plays"),
        F.sum("ms").alias("ms"),
        F.min("first").alias("first"),
        F.min(F.struct(_by_plays().alias("order"), "track_name")).alias("track"),
    )
    best_track = F.min(F.struct("track.order", "track.track_name", "artist_name"))
    return artists.groupBy(*year).agg(
        F.sum("plays").alias("plays"),
        minutes(F.sum("ms")).alias("total_minutes"),
        F.count(F.lit(1)).alias("artists"),
        F.min(F.struct(_by_plays(), "artist_name"))["artist_name"].alias("top_artist"),
        best_track["track_name"].alias("top_track"),
        best_track["artist_name"].alias("top_track_artist"),
    )


def weekly_chart(plays: DataFrame, now: str, k: int = 40) -> DataFrame:
    """The ``k`` most played tracks of each week (from Monday), with their rank the week before and weeks on the chart."""
    track = ["artist_name", "track_name"]
    counted = (
        _timed(plays, now)
        .withColumn("week", F.date_trunc("week", "day").cast("date"))
        .groupBy("week", *track)
        .agg(F.count(F.lit(1)).alias("plays"), F.min(F.struct("file_name", "line_no")).alias("first"))
    )
    place = F.row_number().over(Window.partitionBy("week").orderBy(F.desc("plays"), "first"))
    chart = counted.withColumn("rank", place.cast("long")).where(F.col("rank") <= k)
    by_track = Window.partitionBy(*track).orderBy("week")
    follows = F.lag("week").over(by_track) == F.date_sub("week", 7)
    return chart.select(
        "week",
        "rank",
        *track,
        "plays",
        F.when(follows, F.lag("rank").over(by_track)).alias("previous_rank"),
        F.row_number().over(by_track).cast("long").alias("weeks_on_chart"),
    )


def listening_sessions(plays: DataFrame, now: str, gap_minutes: int = 30) -> DataFrame:
    """Plays of each listener in sessions, split where more than ``gap_minutes`` pass between two of them.

    Plays are put in order within an hour of one listener only. The first and
    last play of each hour then tell which sessions go on from hour to hour, so
    a listener with very many plays is shared out.
    """
    gap, hour = gap_minutes * 60_000_000, 3_600_000_000
    timed = (
        _timed(plays, now)
        .where(has_clock(F.col("timestamp")))
        .select("listener", instant_micros(F.col("timestamp")).alias("at"), "artist_name", "duration_ms")
        .withColumn("block", F.floor(F.col("at") / hour))
    )
    # Plays of one artist at one time stay together: they are always in one session.
    moments = timed.groupBy("listener", "block", "at", "artist_name").agg(
        F.count(F.lit(1)).alias("plays"), exact_sum("duration_ms").alias("ms")
    )
    in_block = Window.partitionBy("listener", "block").orderBy("at")
    opens = (F.col("at") - F.lag("at").over(in_block) > gap).cast("int")
    numbered = moments.withColumn("opens", F.coalesce(opens, F.lit(0))).withColumn(
        "in_block", F.sum("opens").over(in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    blocks = numbered.groupBy("listener", "block").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.sum("opens").alias("opened")
    )
    by_time = Window.partitionBy("listener").orderBy("block")
    begins = F.coalesce((F.col("first") - F.lag("last").over(by_time) > gap).cast("int"), F.lit(1))
    before = F.sum(F.col("begins") + F.col("opened")).over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    blocks = blocks.withColumn("begins", begins).select("listener", "block", (before - F.col("opened")).alias("before"))
    session = ["listener", "session"]
    return (
        numbered.join(blocks, ["listener", "block"])
        .withColumn("session", F.col("before") + F.col("in_block"))
        .groupBy(*session, "artist_name")
        .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.sum("plays").alias("plays"), F.sum("ms").alias("ms"))
        .groupBy(*session)
        .agg(
            F.timestamp_micros(F.min("first")).alias("session_start"),
            F.timestamp_micros(F.max("last")).alias("session_end"),
            F.sum("plays").alias("plays"),
            F.count(F.lit(1)).alias("artists"),
            minutes(F.sum("ms")).alias("total_minutes"),
        )
        .drop("session")
    )


def daily_listening(events: DataFrame, time_column: str) -> DataFrame:
    """Plays and minutes of each artist on each calendar day, as written in ``time_column``; other plays are skipped."""
    labelled = events.select("artist_name", "duration_ms", F.substring(hour_label(F.col(time_column)), 1, 10).alias("day"))
    dated = select_where(labelled, F.col("day").isNotNull(), labelled.columns)
    return dated.groupBy("artist_name", "day").agg(
        F.count(F.lit(1)).alias("plays"), minutes(exact_sum("duration_ms")).alias("total_minutes")
    )
