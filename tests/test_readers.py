"""Consumer groups' lag and missed messages, and the fields of messages, against plain-Python versions."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta, timezone

import model
import pytest

from earshot.operators import messages as M
from earshot.operators import readers
from earshot.plans import topic_jobs

START = datetime(2025, 3, 1, tzinfo=timezone.utc)
LOG = "seq bigint, topic_partition int, arrival_time timestamp"
READS = "consumer_group string, seq bigint, read_time timestamp"


def at(seconds):
    return START + timedelta(seconds=seconds)


def seconds(time):
    return (time.astimezone(timezone.utc) - START).total_seconds()


@pytest.fixture
def topic(spark, monkeypatch):
    """Two partitions with a gap in their numbers and late messages, cut into small blocks."""
    monkeypatch.setattr(readers, "BLOCK_MESSAGES", 4)
    log = [(p * 1000 + n + (20 if n > 11 else 0), p, 3.7 * n - (9 if n % 5 == 3 else 0)) for p in (0, 1) for n in range(30)]
    skipped = {0: {*range(5, 17), 20, 23}, 1: {8, *range(12, 16)}}
    reads = [("all", s, a + 10) for s, _, a in log]
    reads += [("some", s, 40 + a / 2) for i, (s, p, a) in enumerate(log) if 2 < i % 30 < 27 and i % 30 not in skipped[p]]
    reads += [("some", 1003, 119.0), ("lost", 999_999, 5.0), ("once", 7, 60.0)]
    frames = (
        spark.createDataFrame([(s, p, at(a)) for s, p, a in log], LOG),
        spark.createDataFrame([(g, s, at(t)) for g, s, t in reads], READS),
    )
    return log, reads, *frames


def test_missed_ranges(topic):
    log, reads, messages, read_log = topic
    expected = set()
    for group in {g for g, _, _ in reads}:
        for p in (0, 1):
            own = [(s, a) for s, q, a in sorted(log) if q == p]
            read = {s for g, s, _ in reads if g == group} & {s for s, _ in own}
            run = []
            for s, a in own:
                if s not in read:
                    run.append((s, a))
                    continue
                if run and min(read) < run[0][0]:
                    times = [x for _, x in run]
                    expected.add((group, p, run[0][0], run[-1][0], len(run), min(times), max(times)))
                run = []
    rows = readers.missed_ranges(messages, read_log).collect()
    found = {(*row[:5], round(seconds(row[5]), 3), round(seconds(row[6]), 3)) for row in rows}
    assert found == {(*x[:5], round(x[5], 3), round(x[6], 3)) for x in expected}
    assert len(rows) == len(expected) and max(row.messages for row in rows) == 12


def test_lag(topic):
    log, reads, messages, read_log = topic
    expected = {}
    for group in {g for g, _, _ in reads}:
        for p in (0, 1):
            own = [(s, a) for s, q, a in sorted(log) if q == p]
            for tick in range(0, int(max(a for _, _, a in log)) // 15 * 15 + 16, 15):
                read = [s for g, s, t in reads if g == group and t < tick and s in dict(own)]
                there = [i for i in range(len(own)) if all(a < tick for _, a in own[: i + 1])]
                waiting = [own[i] for i in there if read and own[i][0] > max(read)]
                if waiting:
                    expected[group, p, tick] = (len(waiting), int(round((tick - waiting[0][1]) * 1000, 3)))
    rows = readers.consumer_lag(messages, read_log).collect()
    found = {(row.consumer_group, row.topic_partition, seconds(row.tick_time)): (row.lag, row.waiting_ms) for row in rows}
    assert found == expected and len(rows) == len(expected)


def test_empty_logs(spark):
    messages, reads = spark.createDataFrame([], LOG), spark.createDataFrame([], READS)
    assert readers.missed_ranges(messages, reads).collect() == readers.consumer_lag(messages, reads).collect() == []


def json_type(value):
    names = {type(None): "null", bool: "boolean", str: "string", list: "array", dict: "object", int: "integer", float: "float"}
    return names[type(value)]


ODD_NUMBERS = [
    '{"a": 1, "b": 1.0, "c": 1e3, "a": -0, "": NaN, "A": "NaN", "long": %s}' % ("9" * 60),
    '{"a": 12345678901234567890.0, "long": 12345678901234567890, "x y": -Infinity, "\\u0061b": [1], "o": {"n": 1}}',
    '{"long": 1, "long": 1.0, "b": 123456789012345678901234567890123456789012345.5, "t": true, "n": null, "": ""}',
    "{}",
    "[1]",
    '{"a": 1',
]


@pytest.mark.parametrize("source", ["numbers", "odd"])
def test_message_fields(spark, data_root, source):
    if source == "odd":
        rows = spark.read.parquet(f"{data_root}/odd/play_messages.parquet").select("arrival_time", "value").collect()
        report = topic_jobs.message_field_report(spark, f"{data_root}/odd")
    else:
        rows = [(at(i), bytearray(text.encode())) for i, text in enumerate(ODD_NUMBERS)]
        report = M.message_fields(spark.createDataFrame(rows, "arrival_time timestamp, value binary"))
    times = defaultdict(list)
    for time, value in rows:
        for name, member in (model.decode(value)[0] or {}).items():
            times[name, json_type(member)].append(time.replace(tzinfo=None) if source == "odd" else seconds(time))
    plain = (lambda t: t) if source == "odd" else seconds
    found = {(r.field, r.type): (r.messages, plain(r.first_arrival), plain(r.last_arrival)) for r in report.collect()}
    assert found == {key: (len(t), min(t), max(t)) for key, t in times.items()}
