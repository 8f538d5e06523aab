"""How consumer groups get on with the play topic: how far they lag behind, and what they never read.

Positions in a topic partition are counted, so numbers of messages are
differences of positions. Partitions are worked on in blocks of messages,
and only one row per block or tick is ordered for a whole partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_MESSAGES = 1_000_000


def _before(keys: list[str], order: str):
    """All rows ahead of this one."""
    return Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)


def _upto(keys: list[str], order: str):
    """This row and all ahead of it."""
    return Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)


def message_positions(messages: DataFrame) -> DataFrame:
    """Each message's ``position`` in its topic partition, from 0 in order of ``seq``.

    ``on_log`` is the time by which it and all messages ahead of it had arrived,
    ``next_arrival`` the arrival of the message behind it, null for the last one.
    """
    block = ["topic_partition", "block"]
    placed = messages.select(
        "topic_partition", F.floor(F.col("seq") / BLOCK_MESSAGES).alias("block"), "seq", "arrival_time"
    )
    partition = Window.partitionBy("topic_partition").orderBy("block")
    ahead = _before(["topic_partition"], "block")
    blocks = (
        placed.groupBy(*block)
        .agg(
            F.count(F.lit(1)).alias("size"),
            F.max("arrival_time").alias("latest"),
            F.min_by("arrival_time", "seq").alias("first_arrival"),
        )
        .select(
            *block,
            F.coalesce(F.sum("size").over(ahead), F.lit(0)).alias("offset"),
            F.max("latest").over(ahead).alias("latest_ahead"),
            F.lead("first_arrival").over(partition).alias("arrival_behind"),
        )
    )
    within = Window.partitionBy(*block).orderBy("seq")
    numbered = placed.select(
        "*",
        F.row_number().over(within).alias("number"),
        F.max("arrival_time").over(_upto(block, "seq")).alias("latest"),
        F.lead("arrival_time").over(within).alias("next_in_block"),
    )
    return numbered.join(blocks, block).select(
        "topic_partition",
        "seq",
        "arrival_time",
        (F.col("offset") + F.col("number") - 1).alias("position"),
        F.greatest("latest", "latest_ahead").alias("on_log"),
        F.coalesce("next_in_block", "arrival_behind").alias("next_arrival"),
    )


def consumer_lag(messages: DataFrame, reads: DataFrame, interval_seconds: int = 15) -> DataFrame:
    """Messages that wait for each consumer group at every tick, and for how long the first one has.

    A tick is a whole multiple of the interval. A group stands at the furthest
    message that it read before the tick; it waits for those behind that which
    had arrived by then, with all ahead of them. Ticks without waiting messages
    have no row, nor have those before a group's first read in a partition.
    Messages and reads are counted per tick before anything is ordered.
    """
    step = interval_seconds * 1_000_000
    tick_after = lambda time: (F.floor(F.unix_micros(time) / step) + 1) * step
    reader = ["consumer_group", "topic_partition"]

    positions = message_positions(messages)
    arrived = positions.groupBy("topic_partition", tick_after(F.col("on_log")).alias("tick")).agg(
        (F.max("position") + 1).alias("on_log")
    )
    reached = (
        reads.join(positions.select("seq", "topic_partition", "position", "next_arrival"), "seq")
        .groupBy(*reader, tick_after(F.col("read_time")).alias("tick"))
        .agg(F.max(F.struct("position", "next_arrival")).alias("stand"))
    )
    end = messages.select(tick_after(F.max("arrival_time")).alias("end"))

    changes = reached.select(*reader, "tick", F.lit(None).cast("bigint").alias("on_log"), "stand").unionByName(
        arrived.join(reached.select(*reader).distinct(), "topic_partition"), allowMissingColumns=True
    )
    changes = changes.groupBy(*reader, "tick").agg(F.max("on_log").alias("on_log"), F.max("stand").alias("stand"))
    so_far = _upto(reader, "tick")
    lasting = changes.select(
        *reader,
        "tick",
        F.max("on_log").over(so_far).alias("on_log"),
        F.max("stand").over(so_far).alias("stand"),
        (F.lead("tick").over(Window.partitionBy(*reader).orderBy("tick")) - step).alias("until"),
    ).withColumn("lag", F.col("on_log") - F.col("stand.position") - 1)
    last = F.least(F.coalesce("until", end.scalar()), end.scalar())
    return (
        lasting.withColumn("last", last)
        .where("lag > 0 and tick <= last")
        .select("*", F.explode(F.sequence("tick", "last", F.lit(step))).alias("at"))
        .select(
            *reader,
            F.timestamp_micros("at").alias("tick_time"),
            "lag",
            F.floor((F.col("at") - F.unix_micros("stand.next_arrival")) / 1000).alias("waiting_ms"),
        )
    )


def _ranges(pieces: DataFrame, keys: list[str | Column]) -> DataFrame:
    """Ranges of positions put together from ``pieces`` of them."""
    return pieces.groupBy(*keys).agg(
        F.min("first_position").alias("first_position"),
        F.max("last_position").alias("last_position"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
    )


def missed_ranges(messages: DataFrame, reads: DataFrame) -> DataFrame:
    """Runs of messages that a consumer group passed over, between messages that it did read.

    Runs are found within blocks of positions. Those that touch the edge of a
    block, two per block at most, are then joined with their neighbours.
    """
    reader = ["consumer_group", "topic_partition"]
    readers = reads.groupBy("seq").agg(F.collect_set("consumer_group").alias("readers"))
    log = (
        message_positions(messages)
        .select("topic_partition", "seq", "arrival_time", "position")
        .join(readers, "seq", "left")
        .withColumn("block", F.floor(F.col("position") / BLOCK_MESSAGES))
    )
    spans = (
        log.select("topic_partition", "position", F.explode("readers").alias("consumer_group"))
        .groupBy(*reader)
        .agg(F.min("position").alias("first_read"), F.max("position").alias("last_read"))
    )
    block_of = lambda name: F.floor(F.col(name) / BLOCK_MESSAGES)
    in_block = spans.withColumn("block", F.explode(F.sequence(block_of("first_read"), block_of("last_read"))))
    missed = log.join(in_block, ["topic_partition", "block"]).where(
        "position between first_read and last_read and not coalesce(array_contains(readers, consumer_group), false)"
    )
    number = F.row_number().over(Window.partitionBy(*reader, "block").orderBy("position"))
    found = missed.withColumn("run", F.col("position") - number).select(
        *reader,
        "block",
        "run",
        *(F.col("position").alias(name) for name in ("first_position", "last_position")),
        *(F.col("seq").alias(name) for name in ("first_seq", "last_seq")),
        *(F.col("arrival_time").alias(name) for name in ("first_arrival", "last_arrival")),
    )
    runs = _ranges(found, [*reader, "block", "run"]).withColumn(
        "at_edge",
        (F.col("first_position") % BLOCK_MESSAGES == 0) | ((F.col("last_position") + 1) % BLOCK_MESSAGES == 0),
    )
    ordered = Window.partitionBy(*reader).orderBy("first_position")
    follows = F.col("first_position") == F.lag("last_position").over(ordered) + 1
    edges = (
        runs.where("at_edge")
        .withColumn("starts", F.when(follows, 0).otherwise(1))
        .withColumn("run", F.sum("starts").over(_upto(reader, "first_position")))
    )
    columns = [*reader, "first_position", "last_position", "first_seq", "last_seq", "first_arrival", "last_arrival"]
    whole = runs.where("not at_edge").select(columns).unionByName(_ranges(edges, [*reader, "run"]).select(columns))
    return whole.select(
        *reader,
        "first_seq",
        "last_seq",
        (F.col("last_position") - F.col("first_position") + 1).alias("messages"),
        "first_arrival",
        "last_arrival",
    )
