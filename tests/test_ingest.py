"""Ingest jobs and sinks: keyed message folders, quarantines and report folders."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from earshot.operators import history as H
from earshot.plans import history_jobs, topic_jobs
from earshot.sources.history import parse_history_csv, read_history_files, read_history_rows
from earshot.sources.topic import read_messages, write_keyed_messages


def _bag(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_keyed_folder_keeps_keys_together_in_order(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    out = topic_jobs.write_keyed_messages(spark, folder, n=5)
    messages = read_messages(spark, f"{folder}/play_messages.parquet")
    assert _bag(out, ["seq", "key", "value"]) == _bag(messages, ["seq", "key", "value"])
    rows = out.collect()
    partitions_of_key = {}
    for r in rows:
        assert 0 <= r.out_partition < 5
        if r.key is not None:
            partitions_of_key.setdefault(r.key, set()).add(r.out_partition)
    assert all(len(p) == 1 for p in partitions_of_key.values())

    # The files of one partition, by name, hold ascending seq.
    path = str(tmp_path / "keyed")
    write_keyed_messages(messages.select("seq", "key", "value"), path, n=5)
    per_file = spark.read.parquet(path).select("out_partition", F.input_file_name().alias("f"), "seq")
    for part in per_file.select("out_partition").distinct().collect():
        files = per_file.where(F.col("out_partition") == part.out_partition).select("f").distinct()
        names = sorted(row.f for row in files.collect())
        seqs = [r.seq for name in names for r in spark.read.parquet(name).collect()]
        assert seqs == sorted(seqs)


def test_history_to_topic_publishes_each_accepted_row(spark, data_root):
    folder = f"{data_root}/odd"
    rows = read_history_rows(spark, f"{folder}/history_rows.parquet")
    published = history_jobs.history_to_topic(spark, folder)
    encoded = H.encode_play_events(H.canonicalize_history(rows))
    cols = ["file_name", "line_no", "key", "value"]
    assert _bag(published, cols) == _bag(encoded, cols)

    rejects = history_jobs.split_history_rejects(spark, folder)
    assert published.count() + rejects.count() == rows.count()
    summary = history_jobs.ingest_summary(spark, folder).collect()[0]
    assert (summary.sent, summary.errors) == (published.count(), rejects.count())


@pytest.mark.parametrize("partitions", [None, 3])
def test_ingest_keeps_each_artist_in_one_partition_in_file_order(spark, data_root, partitions):
    rows = read_history_rows(spark, f"{data_root}/sf0.001/history_rows.parquet")
    result = history_jobs.ingest_to_topic(spark, rows, ["file_name", "line_no"], partitions=partitions)
    written = spark.read.parquet(result.messages_path).withColumn("file", F.input_file_name())
    found, order = defaultdict(set), defaultdict(list)
    for row in written.collect():
        found[row.key].add(row.out_partition)
        order[row.out_partition, row.file].append((row.file_name, row.line_no))
    assert {p for places in found.values() for p in places} == set(range(partitions or spark.sparkContext.defaultParallelism))
    assert all(len(places) == 1 for key, places in found.items() if key is not None)
    last = {}
    for (partition, _), places in sorted(order.items()):  # a partition's files follow one another by name
        assert places == sorted(places) and last.get(partition, places[0]) <= places[0]
        last[partition] = places[-1]


def test_ingest_observes_counts(spark, data_root):
    rows = read_history_rows(spark, f"{data_root}/sf0.001/history_rows.parquet")
    result = history_jobs.ingest_to_topic(spark, rows, ["file_name", "line_no"])
    assert result.sent == spark.read.parquet(result.messages_path).count()
    assert result.errors == spark.read.parquet(result.quarantine_path).count()
    assert result.sent + result.errors == rows.count()
    summary = spark.read.parquet(result.messages_path.rsplit("/", 1)[0] + "/summary").collect()[0]
    assert (summary.sent, summary.errors) == (result.sent, result.errors)


def test_csv_files_to_topic(spark, data_root):
    folder = f"{data_root}/sf0.1"
    parsed = parse_history_csv(read_history_files(spark, f"{folder}/history_csv.parquet"))
    published = history_jobs.csv_files_to_topic(spark, folder)
    encoded = H.encode_play_events(H.canonicalize_history(parsed))
    cols = ["file_name", "record_no", "key", "value"]
    assert _bag(published, cols) == _bag(encoded, cols)
    rejects = history_jobs.csv_rejects(spark, folder)
    assert published.count() + rejects.count() == parsed.count()
    summary = history_jobs.csv_ingest_summary(spark, folder).collect()[0]
    assert (summary.sent, summary.errors) == (published.count(), rejects.count())


def test_message_quarantine_and_outcomes(spark, data_root):
    folder = f"{data_root}/odd"
    rejects = topic_jobs.message_rejects(spark, folder)
    accepted = topic_jobs.normalize_play_messages(spark, folder)
    total = read_messages(spark, f"{folder}/play_messages.parquet").count()
    assert rejects.count() + accepted.count() == total
    assert rejects.join(accepted, "seq").count() == 0
    outcomes = {r.outcome: r.messages for r in topic_jobs.message_error_summary(spark, folder).collect()}
    assert outcomes.pop("ok") == accepted.count()
    assert outcomes == {r.reason: r.n for r in rejects.groupBy("reason").agg(F.count("*").alias("n")).collect()}


def test_window_report_folder_round_trip(spark, data_root):
    folder = f"{data_root}/sf0.001"
    written = topic_jobs.write_window_report(spark, folder)
    lines = topic_jobs.format_window_report(spark, folder)
    assert _bag(written, ["line"]) == _bag(lines, ["line"])
