"""Topic quality checks: producer retries, keys that disagree with the artist, late messages and delivery latency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.hours import instant_micros
from earshot.functions.rows import select_where
from earshot.operators.messages import OK
from earshot.session import shared_folder

BLOCK_MESSAGES = 1_000_000


def exact_duplicate_messages(messages: DataFrame) -> DataFrame:
    """Groups of messages whose key and value bytes repeat exactly.

    One row per group of two or more: ``first_seq, key, value, copies,
    last_seq``. Null keys (and null values) group together; nothing is
    decoded. The grouping is a partial hash aggregate on the raw bytes, so a
    message repeated very many times is counted map-side before the shuffle.
    """
    grouped = messages.groupBy("key", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    return grouped.where(F.col("copies") >= 2).select(
        "first_seq", "key", "value", "copies", "last_seq"
    )


def key_artist_mismatches(events_with_key: DataFrame) -> DataFrame:
    """Accepted messages whose stored key is not the UTF-8 bytes of their artist.

    The expected key is null for a null or empty artist. Input needs
    ``seq, key, artist_name``; output is ``seq, key, artist_name``.
    """
    artist = F.col("artist_name")
    expected = F.when(artist.isNotNull() & (artist != ""), F.encode(artist, "UTF-8"))
    return events_with_key.where(~F.col("key").eqNullSafe(expected)).select(
        "seq", "key", "artist_name"
    )


def late_messages(messages: DataFrame) -> DataFrame:
    """Messages that arrived before an earlier one of their topic partition, with the lag.

    Partitions are cut into blocks of offsets. The latest arrival of each
    block is summed up first, so only messages of one block are ordered in a
    task, whatever the length of a partition.
    """
    block = ["topic_partition", "block"]
    placed = messages.withColumn("block", F.floor(F.col("msg_offset") / BLOCK_MESSAGES))
    earlier = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy(*block).agg(F.max("arrival_time").alias("latest"))
    blocks = blocks.select(*block, F.max("latest").over(earlier("topic_partition").orderBy("block")).alias("before_block"))
    within = F.max("arrival_time").over(earlier(*block).orderBy("seq"))
    return (
        placed.select(*block, "seq", "arrival_time", within.alias("before"))
        .join(blocks, block)
        .withColumn("latest_before", F.greatest("before", "before_block"))
        .where("arrival_time < latest_before")
        .withColumn("lag_ms", F.expr("(unix_micros(latest_before) - unix_micros(arrival_time)) div 1000"))
        .select("seq", "topic_partition", "arrival_time", "latest_before", "lag_ms")
    )


# Reference SQL for exact_duplicate_messages over a table named play_messages.
EXACT_DUPLICATES_SQL = """
SELECT min(seq) AS first_seq, key, value, count(*) AS copies, max(seq) AS last_seq
FROM play_messages
GROUP BY key, value
HAVING count(*) >= 2
"""


def _share_reached(percent: int) -> Column:
    """Whether a value and all below it make up ``percent`` of a minute's messages."""
    return F.col("upto") * 100 >= F.col("timed") * percent


def delivery_latency(classified: DataFrame, goal_ms: int = 2000) -> DataFrame:
    """Messages, rejects and delivery latency for each minute of arrival.

    ``classified`` has every message with its ``outcome`` and the producer's
    clock ``sending_time``. Percentiles are exact: equal latencies are counted
    first. Their running counts are taken over spans of a second, and over single
    values only within the span that holds the percentile, so no task sorts a
    whole minute.
    """
    minute, span = "minute_start", ["minute_start", "span"]
    # Taken apart from the decoding, whose expressions would be repeated for each part of a time text.
    decoded = select_where(classified, F.lit(True), ["arrival_time", "outcome", "sending_time"])
    messages = decoded.select(
        F.date_trunc("minute", "arrival_time").alias(minute),
        (F.col("outcome") != OK).cast("int").alias("is_rejected"),
        (F.unix_micros("arrival_time") - instant_micros(F.col("sending_time"))).alias("latency"),
    )
    # Kept, as each of the three readings below would decode all messages again.
    shared_folder(classified.sparkSession)
    values = (
        messages.groupBy(minute, "latency")
        .agg(F.count(F.lit(1)).alias("messages"), F.sum("is_rejected").alias("rejected"))
        .checkpoint()
    )
    timed = F.col("latency").isNotNull()
    totals = values.groupBy(minute).agg(
        F.sum("messages").alias("messages"),
        F.sum("rejected").alias("rejected"),
        F.coalesce(F.sum(F.when(timed, F.col("messages"))), F.lit(0)).alias("timed"),
        F.coalesce(F.sum(F.when(F.col("latency") <= goal_ms * 1000, F.col("messages"))), F.lit(0)).alias("within_goal"),
        F.max("latency").alias("greatest"),
    )
    placed = values.where(timed).withColumn("span", F.floor(F.col("latency") / 1_000_000))
    upto_here = lambda keys, order: Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    spans = (
        placed.groupBy(*span)
        .agg(F.sum("messages").alias("in_span"))
        .withColumn("upto", F.sum("in_span").over(upto_here([minute], "span")))
        .withColumn("timed", F.sum("in_span").over(Window.partitionBy(minute)))
        .withColumn("before", F.col("upto") - F.col("in_span"))
    )
    holds = lambda percent: _share_reached(percent) & (F.col("before") * 100 < F.col("timed") * percent)
    reached = (
        placed.join(spans.where(holds(50) | holds(95)).drop("upto"), span)
        .withColumn("upto", F.col("before") + F.sum("messages").over(upto_here(span, "latency")))
        .groupBy(minute)
        .agg(*(F.min(F.when(_share_reached(p), F.col("latency"))).alias(f"p{p}") for p in (50, 95)))
    )
    in_ms = lambda name: F.col(name) / 1000.0
    return totals.join(reached, minute, "left").select(
        minute,
        "messages",
        "rejected",
        "timed",
        "within_goal",
        in_ms("p50").alias("p50_ms"),
        in_ms("p95").alias("p95_ms"),
        in_ms("greatest").alias("max_ms"),
    )


def mark_redelivered(messages: DataFrame, within_seconds: int = 10) -> DataFrame:
    """Adds ``redelivered``: whether an equal message lies before this one, and arrived within some seconds of it.

    Equal messages have the same topic partition, key and value. They are looked
    up in blocks of ten minutes, to which those just outside are lent, so that a
    message that repeats all the time is shared out.
    """
    within, block = within_seconds * 1_000_000, max(600, within_seconds) * 1_000_000
    at = F.unix_micros("arrival_time")
    own = F.floor(at / block)
    lent = messages.withColumns({"_at": at, "_own": own}).withColumn(
        "_block", F.explode(F.array_distinct(F.array(*(F.floor((at + x) / block) for x in (-within, 0, within)))))
    )
    near = Window.partitionBy("topic_partition", "key", "value", "_block").orderBy("_at").rangeBetween(-within, within)
    return (
        lent.withColumn("redelivered", F.min("seq").over(near) < F.col("seq"))
        .where("_block = _own")
        .drop("_at", "_own", "_block")
    )
