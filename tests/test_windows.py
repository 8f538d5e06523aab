"""Per-minute artist totals and report lines, checked against plain-Python windows."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

import model

from earshot.operators import windows as W
from earshot.plans import topic_jobs
from earshot.sources.topic import read_messages


def test_minute_totals_match_python(spark, data_root):
    folder = f"{data_root}/odd"
    want = defaultdict(int)
    for r in read_messages(spark, f"{folder}/play_messages.parquet").collect():
        obj, err = model.decode(r.value)
        pair = model.extract(obj) if obj is not None else None
        if pair is None:
            continue
        start = r.arrival_time.replace(second=0, microsecond=0)
        want[(start, pair[0])] += pair[1]
    got = {
        (r.window_start, r.artist_name): (r.window_end, r.total_ms, r.line)
        for r in topic_jobs.format_window_report(spark, folder).collect()
    }
    assert set(got) == set(want)
    for (start, artist), total in want.items():
        end, total_ms, line = got[(start, artist)]
        assert end - start == timedelta(seconds=60)
        assert total_ms == total
        assert line == model.report_line(artist, total)


def test_window_edges(spark):
    base = datetime(2025, 3, 1, 0, 0, 0)
    rows = [
        (1, base + timedelta(seconds=59, microseconds=999000), "A", 10),
        (2, base + timedelta(seconds=60), "A", 20),
        (3, base + timedelta(seconds=30), None, 5),
        (4, base - timedelta(minutes=5), "A", 7),
    ]
    pairs = spark.createDataFrame(rows, "seq bigint, arrival_time timestamp, artist_name string, duration_ms bigint")
    got = sorted(
        ((r.window_start, r.artist_name or "", r.total_ms) for r in W.artist_window_totals(pairs).collect())
    )
    assert got == [
        (base - timedelta(minutes=5), "A", 7),
        (base, "", 5),
        (base, "A", 10),
        (base + timedelta(minutes=1), "A", 20),
    ]
