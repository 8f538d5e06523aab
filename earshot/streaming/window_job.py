"""The window job: per-artist listening milliseconds in 60-second windows, as a stream.

Messages are parsed as in :func:`earshot.operators.messages.extract_durations`
(failures are dropped silently) and summed per artist and tumbling window of
the clock column. Three modes are offered:

* :func:`start_window_report` (default) keeps every window in state with no
  watermark, so a message arriving behind others still counts in its own
  window. Each micro-batch reports the windows it changed (``update`` mode);
  a report row for a window replaces the earlier one.
* :func:`start_closed_windows` reports each window once, when it closes, for
  consumers that cannot take updates. Spark keeps the open windows in its state
  and closes them by a watermark. At the end of a topic,
  :func:`earshot.streaming.topic_stream.end_topic` closes those left.
* :func:`live_window_report` windows by the time each message is read
  (``current_timestamp()``), the processing-time clock.

Report rows go to a report table, one folder per micro-batch, so that a
replayed batch overwrites itself; :func:`final_report` keeps the last report
of each window and artist. The lines of each batch go to a report folder
beside the table, and can also be printed to the console.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from earshot.operators.messages import extract_durations
from earshot.operators.windows import WINDOW_SIZE, artist_window_totals, format_window_report
from earshot.session import job_folder, state_partitions
from earshot.sources.report import print_report_lines, write_report_lines
from earshot.streaming.snapshots import completed_batches, write_snapshot
from earshot.streaming.topic_stream import LATENESS, end_topic, topic_stream, with_end

REPORT_COLUMNS = ["window_start", "window_end", "artist_name", "total_ms", "line"]


def _report_writer(table: str, echo: bool):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(batch.select(*REPORT_COLUMNS), table, batch_id)
        reported = batch.sparkSession.read.parquet(f"{table}/batch={batch_id}")
        write_report_lines(reported, f"{table}-lines/batch={batch_id}", mode="overwrite")
        if echo:
            print_report_lines(reported)

    return write


def start_window_report(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    time_col: str = "arrival_time",
    size: str = WINDOW_SIZE,
    processing_time: bool = False,
    echo: bool = False,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the window job on a message stream; report rows go to ``table``.

    With ``processing_time`` the clock is the time each message is read,
    put in column ``time_col``. ``trigger`` is passed to
    ``DataStreamWriter.trigger`` (default: process what is available, then stop).
    """
    pairs = extract_durations(messages)
    if processing_time:
        pairs = pairs.withColumn(time_col, F.current_timestamp())
    report = format_window_report(artist_window_totals(pairs, time_col, size))
    with state_partitions(messages.sparkSession):
        return (
            report.writeStream.outputMode("update")
            .foreachBatch(_report_writer(table, echo))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )


def start_closed_windows(
    messages: DataFrame, root: str, lateness: str = LATENESS, trigger: dict | None = None
) -> StreamingQuery:
    """Start the variant that reports each 60-second window once, when it closes; rows go to ``<root>/report``.

    A window closes when a message has arrived that is ``lateness`` past its end.
    Messages that come for closed windows are left out.
    """
    pairs = extract_durations(with_end(messages, root)).withWatermark("arrival_time", lateness)
    report = format_window_report(artist_window_totals(pairs))
    with state_partitions(messages.sparkSession):
        return (
            report.writeStream.outputMode("append")
            .foreachBatch(_report_writer(f"{root}/report", False))
            .option("checkpointLocation", f"{root}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )


def final_report(spark: SparkSession, table: str) -> DataFrame:
    """The last report row of every window and artist in a report table."""
    if not completed_batches(spark, table):
        return spark.createDataFrame(
            [],
            "window_start timestamp, window_end timestamp, artist_name string, total_ms bigint, line string",
        )
    rows = spark.read.parquet(table)
    latest = F.max_by(F.struct(*[F.col(c) for c in ("window_end", "total_ms", "line")]), F.col("batch"))
    return (
        rows.groupBy("window_start", "artist_name")
        .agg(latest.alias("_r"))
        .select("window_start", "_r.window_end", "artist_name", "_r.total_ms", "_r.line")
    )


def run_window_report(spark: SparkSession, data_dir: str, name: str, **options) -> DataFrame:
    root = job_folder(spark, name)
    query = start_window_report(
        topic_stream(spark, data_dir), f"{root}/report", f"{root}/checkpoint", **options
    )
    query.awaitTermination()
    return final_report(spark, f"{root}/report")


def window_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the window job over the whole topic and return its final report."""
    return run_window_report(spark, data_dir, "window-report-job")


def window_report_emit_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the variant that reports each window once over the whole topic."""
    root = job_folder(spark, "window-report-emit-once")
    start_closed_windows(topic_stream(spark, data_dir), root).awaitTermination()
    end_topic(spark, root)
    start_closed_windows(topic_stream(spark, data_dir), root).awaitTermination()
    return final_report(spark, f"{root}/report")


def live_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the window job on the processing clock; windows follow the time each message is read."""
    return run_window_report(
        spark, data_dir, "live-window-report", time_col="read_time", processing_time=True
    )
