"""The statistics job: running per-artist totals, hourly activity and a recent-events buffer.

:func:`start_running_stats` runs one streaming query over the topic. Each
micro-batch is decoded once and then, inside ``foreachBatch``:

* rejected messages go to the **quarantine** with their reason;
* what the batch adds to each artist (plays, summed duration, first arrival)
  goes to the log of the **artist totals**;
* what it adds to each hour label goes to the log of the **hourly activity**.

A batch thus writes the artists that it changed only. The logs are merged from
time to time (see :mod:`earshot.streaming.snapshots`). Every table is written
under the batch id, so a replayed batch replaces its own output and never adds
twice; the query's checkpoint holds the offsets that say which batches are done.
Totals never expire. Listening totals, top artists and latest activity are
answered from the snapshots with the batch operators in
:mod:`earshot.operators.stats`.

A job can also join a running topic at its latest message. Where it begins in
each topic partition is then chosen at the first start and stored, and restarts
go on from the checkpoint (:func:`messages_from`).

:func:`start_recent_buffer` keeps the last ``capacity`` events in arrival
order, in a table that never has more rows after a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from earshot.functions.ordering import KEY_TYPE, seq_of_key
from earshot.functions.rows import select_where
from earshot.functions.sums import exact_sum, nearest_long
from earshot.operators import messages as M
from earshot.operators import stats as S
from earshot.session import job_folder, state_partitions
from earshot.sources.topic import read_messages
from earshot.streaming.snapshots import completed_batches, read_totals, write_changes, write_snapshot
from earshot.streaming.topic_stream import TOPIC_FILE, topic_stream

TOTALS_SCHEMA = f"artist_name string, plays bigint, total_ms bigint, _first {KEY_TYPE}"
HOURLY_SCHEMA = "hour string, plays bigint"
STATISTICS_FIELDS = ["artist_name", "duration_ms", "event_time"]
BUFFER_COLUMNS = ["arrival_time", "seq", *M.NORMALIZED_FIELDS]
BUFFER_SCHEMA = (
    "arrival_time timestamp, seq bigint, artist_name string, track_name string, "
    "duration_ms bigint, event_time string, platform string"
)


def _trigger(trigger: dict | None) -> dict:
    return trigger or {"availableNow": True}


def _merged_totals(rows: DataFrame) -> DataFrame:
    """One row per artist from rows of :data:`TOTALS_SCHEMA`."""
    return rows.groupBy("artist_name").agg(
        F.sum("plays").cast("bigint").alias("plays"),
        nearest_long(exact_sum("total_ms")).alias("total_ms"),
        F.min("_first").alias("_first"),
    )


def _merged_hours(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hour").agg(F.sum("plays").cast("bigint").alias("plays"))


def _stats_writer(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        classified = batch.persist()
        try:
            rejects = select_where(
                classified,
                F.col("outcome") != M.OK,
                ["seq", "arrival_time", "key", "value", F.col("outcome").alias("reason")],
            )
            write_snapshot(rejects, f"{root}/quarantine", batch_id)
            events = select_where(
                classified, F.col("outcome") == M.OK, ["seq", "arrival_time", *STATISTICS_FIELDS]
            )
            write_changes(S.artist_aggregates(events), f"{root}/artist_totals", batch_id, _merged_totals, TOTALS_SCHEMA)
            write_changes(S.hourly_activity(events), f"{root}/hourly_activity", batch_id, _merged_hours, HOURLY_SCHEMA)
        finally:
            classified.unpersist()

    return write


def start_running_stats(
    messages: DataFrame, root: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Start the statistics query under ``root``: quarantine, artist totals and hourly activity."""
    classified = M.classify_messages(messages, STATISTICS_FIELDS)
    with state_partitions(messages.sparkSession):
        query = (
            classified.writeStream.foreachBatch(_stats_writer(root))
            .option("checkpointLocation", f"{root}/checkpoints/stats")
            .trigger(**_trigger(trigger))
            .start()
        )
    return [query]


def artist_aggregates_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The artist totals after all batches, with the ``_first`` position used for tie-breaking."""
    return read_totals(spark, f"{root}/artist_totals", _merged_totals, TOTALS_SCHEMA)


def artist_totals_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The artist totals after all batches: ``artist_name, plays, total_ms, first_seq``."""
    totals = artist_aggregates_snapshot(spark, root)
    return totals.select("artist_name", "plays", "total_ms", seq_of_key(F.col("_first")).alias("first_seq"))


def hourly_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The hourly activity after all batches: ``hour, plays``."""
    return read_totals(spark, f"{root}/hourly_activity", _merged_hours, HOURLY_SCHEMA)


def quarantine_table(spark: SparkSession, root: str) -> DataFrame:
    """Every quarantined message: ``seq, arrival_time, key, value, reason``."""
    return spark.read.parquet(f"{root}/quarantine").drop("batch")


def running_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the statistics job over the whole topic; returns the final artist totals snapshot."""
    root = job_folder(spark, "running-stats")
    for query in start_running_stats(topic_stream(spark, data_dir), root):
        query.awaitTermination()
    return artist_totals_snapshot(spark, root)


def messages_from(stream: DataFrame, topic: DataFrame, root: str, start: str) -> DataFrame:
    """The messages that a job gets which joins the running topic at the moment ``start``.

    In each topic partition it begins at the first message that arrived at or
    after ``start``, and takes all behind it. The places are looked up in
    ``topic`` when the job in ``root`` starts for the first time, and kept for
    restarts. A partition without such a message adds nothing.
    """
    spark, places = stream.sparkSession, f"{root}/start"
    if not completed_batches(spark, places):
        arrived = topic.where(F.col("arrival_time") >= F.lit(start).cast("timestamp"))
        write_snapshot(arrived.groupBy("topic_partition").agg(F.min("seq").alias("start_seq")), places, 0)
    begin = spark.read.parquet(f"{places}/batch=0")
    # A row for each topic partition.
    return stream.join(F.broadcast(begin), "topic_partition").where("seq >= start_seq").select(stream.columns)


def stats_from_latest_job(spark: SparkSession, data_dir: str, start: str = "2025-03-08T00:00:00Z") -> DataFrame:
    """Run the statistics job as if it had joined the topic at ``start``; returns the final artist totals."""
    root = job_folder(spark, "stats-from-latest")
    topic = read_messages(spark, f"{data_dir}/{TOPIC_FILE}")
    for query in start_running_stats(messages_from(topic_stream(spark, data_dir), topic, root, start), root):
        query.awaitTermination()
    return artist_totals_snapshot(spark, root)


def _newest(events: DataFrame, capacity: int) -> DataFrame:
    return events.dropDuplicates(["seq"]).orderBy(F.desc("arrival_time"), F.desc("seq")).limit(capacity)


def _buffer_writer(table: str, capacity: int):
    """Writes the buffer to one of two folders in turn, then empties the other one.

    If a batch is stopped in between, both hold events. They are told apart by
    ``seq``, so the next batch or reader takes the newest of both.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        merged = _buffered(spark, table).unionByName(batch.select(*BUFFER_COLUMNS))
        newest = spark.createDataFrame(_newest(merged, capacity).collect(), BUFFER_SCHEMA)
        write_snapshot(newest, table, batch_id % 2)
        write_snapshot(newest.limit(0), table, 1 - batch_id % 2)

    return write


def _buffered(spark: SparkSession, table: str) -> DataFrame:
    folders = [f"{table}/batch={b}" for b in completed_batches(spark, table)]
    return spark.read.schema(BUFFER_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], BUFFER_SCHEMA)


def start_recent_buffer(
    messages: DataFrame, root: str, capacity: int = 200, trigger: dict | None = None
) -> StreamingQuery:
    """Start the bounded buffer of the last ``capacity`` normalized events under ``root``."""
    events = M.normalize_events(messages)
    with state_partitions(messages.sparkSession):
        return (
            events.writeStream.foreachBatch(_buffer_writer(f"{root}/recent", capacity))
            .option("checkpointLocation", f"{root}/checkpoints/recent")
            .trigger(**_trigger(trigger))
            .start()
        )


def recent_buffer(spark: SparkSession, root: str, capacity: int = 200) -> DataFrame:
    """The buffer with ``position`` 1 for the newest event."""
    snap = _newest(_buffered(spark, f"{root}/recent"), capacity)
    order = [F.col("arrival_time").desc(), F.col("seq").desc()]
    return snap.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("position"),
        "seq",
        *M.NORMALIZED_FIELDS,
    )


def recent_buffer_job(spark: SparkSession, data_dir: str, capacity: int = 200) -> DataFrame:
    """Run the recent-events buffer over the whole topic and return it."""
    root = job_folder(spark, "recent-buffer")
    start_recent_buffer(topic_stream(spark, data_dir), root, capacity).awaitTermination()
    return recent_buffer(spark, root, capacity)
