"""Plan shape checks, the encode/decode law, and multi-batch streams against batch results."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from earshot.operators import history as H
from earshot.operators import messages as M
from earshot.operators import stats as S
from earshot.plans import history_jobs, topic_jobs
from earshot.sources.history import read_history_rows
from earshot.sources.topic import read_message_stream, read_messages


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_decoding_has_no_python_and_top_k_is_not_a_global_sort(spark, data_root):
    folder = f"{data_root}/sf0.001"
    plan = _plan(topic_jobs.top_artists(spark, folder))
    assert "TakeOrderedAndProject" in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SortAggregate" not in plan
    normalized = _plan(topic_jobs.normalize_play_messages(spark, folder))
    assert "Python" not in normalized
    scan = [line for line in normalized.split("\n") if "FileScan" in line][0]
    read_schema = scan.split("ReadSchema: ")[1]
    assert "topic_partition" not in read_schema and "msg_offset" not in read_schema


def test_encode_decode_law_for_history_totals(spark, data_root):
    rows = read_history_rows(spark, f"{data_root}/odd/history_rows.parquet")
    encoded = H.encode_play_events(H.canonicalize_history(rows))
    base = datetime(2025, 3, 1)
    messages = encoded.select(
        F.row_number().over(Window.orderBy("file_name", "line_no")).cast("bigint").alias("seq"),
        F.lit(0).alias("topic_partition"),
        F.lit(0).cast("bigint").alias("msg_offset"),
        F.lit(base).alias("arrival_time"),
        "key",
        "value",
    )
    via_topic = S.artist_aggregates(M.normalize_events(messages)).select("artist_name", "plays", "total_ms")
    direct = history_jobs.history_artist_totals(spark, f"{data_root}/odd")
    assert sorted(map(tuple, via_topic.collect()), key=str) == sorted(map(tuple, direct.collect()), key=str)


def _land_in_parts(spark, folder, landing, parts=3):
    messages = read_messages(spark, f"{folder}/play_messages.parquet")
    ordered = messages.withColumn("_u", F.unix_micros("arrival_time"))
    bounds = ordered.approxQuantile("_u", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        part = ordered
        if edges[i] is not None:
            part = part.where(F.col("_u") > F.lit(int(edges[i])))
        if edges[i + 1] is not None:
            part = part.where(F.col("_u") <= F.lit(int(edges[i + 1])))
        part.drop("_u").write.parquet(f"{landing}/part-{i}")
    return read_message_stream(spark, f"{landing}/*", max_files_per_trigger=1)
