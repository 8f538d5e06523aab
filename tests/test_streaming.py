"""Streaming jobs against their batch counterparts, and the feed against a brute-force sweep."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from earshot.operators import messages as M
from earshot.operators import stats as S
from earshot.plans import topic_jobs
from earshot.streaming import  stats_job, window_job
from earshot.sources.topic import read_message_stream, read_messages


def _rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def brute_force_feed(events, k=5, step_us=1_000_000):
    """Sweep events in arrival order and read the leaderboard at every tick."""
    events = sorted(events, key=lambda e: (e[0], e[1]))
    plays, first = defaultdict(int), {}
    out, i, total = [], 0, 0
    ticks = sorted({(us // step_us + 1) * step_us for us, _, _ in events})
    for t in ticks:
        while i < len(events) and events[i][0] < t:
            us, seq, artist = events[i]
            plays[artist] += 1
            first.setdefault(artist, (us, seq))
            total += 1
            i += 1
        best = sorted(plays, key=lambda a: (-plays[a], first[a]))[:k]
        out.append((t, [(a, plays[a]) for a in best], total))
    return out


def test_window_job_equals_batch(spark, data_root):
    d = f"{data_root}/sf0.001"
    order = ["window_start", "artist_name"]
    assert _rows(window_job.window_report_job(spark, d), order) == _rows(
        topic_jobs.format_window_report(spark, d), order
    )


def test_recent_buffer_equals_batch(spark, data_root):
    d = f"{data_root}/sf0.001"
    buffer = stats_job.recent_buffer_job(spark, d)
    assert buffer.count() == 200
    top = _rows(buffer.where("position <= 50"), ["position"])
    assert top == _rows(topic_jobs.recent_events(spark, d), ["position"])


def test_live_windows_have_minute_bounds(spark, data_root):
    from datetime import timedelta

    d = f"{data_root}/sf0.001"
    batch = topic_jobs.format_window_report(spark, d).collect()
    live = window_job.live_window_report(spark, d).collect()
    assert live and all(r.window_end - r.window_start == timedelta(seconds=60) for r in live)
    assert sum(r.total_ms for r in live) == sum(r.total_ms for r in batch)


def test_joining_a_topic_at_its_latest_message(spark, data_root, tmp_path):
    d, start = f"{data_root}/sf0.001", "2025-03-08T00:00:00Z"
    table = read_messages(spark, f"{d}/play_messages.parquet")
    begin = {}
    rows = table.select("seq", "topic_partition", (F.col("arrival_time") >= F.lit(start).cast("timestamp")).alias("later")).collect()
    for row in rows:
        if row.later:
            begin[row.topic_partition] = min(row.seq, begin.get(row.topic_partition, row.seq))
    read = [row.seq for row in rows if row.seq >= begin.get(row.topic_partition, 1 << 62)]
    assert 0 < len(read) < len(rows)
    events = M.normalize_events(table.where(F.col("seq").isin(read)))
    want = _rows(S.artist_totals(events), ["artist_name"])
    assert _rows(stats_job.stats_from_latest_job(spark, d, start), ["artist_name"]) == want
    everything = stats_job.stats_from_latest_job(spark, d, "1999-01-01T00:00:00Z")
    assert _rows(everything, ["artist_name"]) == _rows(topic_jobs.artist_totals(spark, d), ["artist_name"])

    # A restart goes on behind the last message, though the topic has a newer one by then.
    root = str(tmp_path / "stats")
    for half in (0, 1):
        table.where(F.col("seq") % 2 == half).write.parquet(f"{tmp_path}/landing/{half}")
        stream = read_message_stream(spark, f"{tmp_path}/landing/*")
        known = table if half == 0 else table.where("false")
        for query in stats_job.start_running_stats(stats_job.messages_from(stream, known, root, start), root):
            query.awaitTermination()
    assert _rows(stats_job.artist_totals_snapshot(spark, root), ["artist_name"]) == want
