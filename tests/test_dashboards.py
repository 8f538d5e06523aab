"""Sessions, daily listening, the artist catalogue, delivery latency and the archive against plain-Python versions."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import UTC, datetime, timedelta

import model
import pytest
from pyspark.sql import functions as F
from earshot.operators import catalogue, quality
from earshot.operators import listeners as L
from earshot.plans import history_jobs, topic_jobs
from earshot.sources.topic import read_messages

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def instant(text):
    """Microseconds of a time text with a label, by Python's own parser."""
    at = datetime.fromisoformat(text)
    return (at.replace(tzinfo=at.tzinfo or UTC) - EPOCH) // timedelta(microseconds=1)


def sessions_one_by_one(plays, gap=timedelta(minutes=30)):
    """Plays as (listener, timestamp, artist, ms), walked through in order of time."""
    timed = defaultdict(list)
    for listener, text, artist, ms in plays:
        if text != model.NOW and model.hour_label(text) and len(text) not in (8, 10):
            timed[listener].append((instant(text), artist, ms))
    out = []
    for listener, own in timed.items():
        last = None
        for at, artist, ms in sorted(own):
            if last is None or at - last > gap // timedelta(microseconds=1):
                out.append([listener, at, at, 0, set(), 0])
            out[-1][2], last = at, at
            out[-1][3] += 1
            out[-1][4].add(artist)
            out[-1][5] += ms
    return {(a, b, c, d, len(e), model.minutes(f)) for a, b, c, d, e, f in out}


def session_rows(table):
    micros = table.select("listener", F.unix_micros("session_start"), F.unix_micros("session_end"), "plays", "artists", "total_minutes")
    rows = [tuple(row) for row in micros.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("table_set", ["odd", "sf0.01"])
def test_listening_sessions(spark, data_root, table_set):
    folder = f"{data_root}/{table_set}"
    plays = history_jobs.clean_history_job(spark, folder).select("listener", "timestamp", "artist_name", "duration_ms").collect()
    assert session_rows(history_jobs.listening_sessions(spark, folder)) == sessions_one_by_one(plays)


def test_sessions_split_after_more_than_the_gap(spark):
    minutes = [0, 30, 60, 90.001, 125, 125, 155, 24 * 60 - 1, 24 * 60 + 20, 24 * 60 + 100]
    start = datetime(2024, 5, 1, 0, 10)
    plays = [("l", (start + timedelta(minutes=m)).isoformat(), f"a{i % 3}", 60_000 + i) for i, m in enumerate(minutes)]
    plays += [("m", plays[0][1], "a", 1), ("m", "2024-05-01", "a", 1), ("m", "never", "a", 1), ("m", model.NOW, "a", 1)]
    table = spark.createDataFrame(plays, "listener string, timestamp string, artist_name string, duration_ms bigint")
    found = session_rows(L.listening_sessions(table, model.NOW))
    assert found == sessions_one_by_one(plays)
    assert sorted(row[3] for row in found if row[0] == "l") == [1, 1, 2, 3, 3]


def test_artist_daily_listening(spark, data_root):
    folder, expected = f"{data_root}/odd", defaultdict(list)
    for row in spark.read.parquet(f"{folder}/history_rows.parquet").collect():
        event, _ = model.canonicalize(row.asDict())
        if event and (label := model.hour_label(event["timestamp"])):
            expected["history", event["artist_name"], label[:10]].append(event["duration_ms"])
    for row in read_messages(spark, f"{folder}/play_messages.parquet").collect():
        obj, _ = model.decode(row.value)
        event = obj is not None and model.normalize(obj)
        if event:
            times = [obj[x] for x in ("ts", "timestamp", "event_time") if x in obj and not model.counts_as_missing(obj[x])]
            if times and (label := model.hour_label(model.json_text(times[0]))):
                expected["topic", event["artist_name"], label[:10]].append(event["duration_ms"])
    found = {tuple(row[:3]): tuple(row[3:]) for row in history_jobs.artist_daily_listening(spark, folder).collect()}
    assert found == {key: (len(ms), model.minutes(sum(ms))) for key, ms in expected.items()}


def test_artist_catalogue(spark, data_root):
    folder = f"{data_root}/sf0.01"
    names = topic_jobs.artist_totals(spark, folder).collect()
    rows = topic_jobs.artist_catalogue(spark, folder).collect()
    assert sum(row.plays for row in rows) == topic_jobs.listening_totals(spark, folder).first().total_events
    assert sorted(map(str, (x for row in rows for x in row.spellings))) == sorted(str(row.artist_name) for row in names)
    plays = {row.artist_name: row for row in names}
    for row in rows:
        assert row.artist == row.spellings[0] and len({catalogue.folded_name(x) for x in row.spellings}) == 1
        counts = [plays[x].plays for x in row.spellings]
        assert counts == sorted(counts, reverse=True) and row.plays == sum(counts)
        assert row.total_minutes == model.minutes(sum(plays[x].total_ms for x in row.spellings))
    assert len({catalogue.folded_name(row.artist) for row in rows}) == len(rows)


def test_folded_names():
    alike = ["Selgor", " SÉLGOR", "selgor ", "sél​gor", "Ｓｅｌｇｏｒ"]
    assert {catalogue.folded_name(x) for x in alike} == {"selgor"}
    assert catalogue.folded_name("Straße  \t X") == "strasse x" and catalogue.folded_name(" ​") == "" and catalogue.folded_name(None) is None


@pytest.mark.parametrize("table_set", ["odd", "sf0.01"])
def test_delivery_latency(spark, data_root, table_set):
    folder, minutes = f"{data_root}/{table_set}", defaultdict(lambda: [0, 0, []])
    for row in read_messages(spark, f"{folder}/play_messages.parquet").withColumn("us", F.unix_micros("arrival_time")).collect():
        minute = minutes[row.us // 60_000_000]
        minute[0] += 1
        obj, _ = model.decode(row.value)
        if obj is None or model.normalize(obj) is None:
            minute[1] += 1
        elif isinstance(obj.get("event_time"), str) and model.hour_label(obj["event_time"]):
            minute[2].append(row.us - instant(obj["event_time"]))
    expected = {}
    for minute, (messages, rejected, latencies) in minutes.items():
        latencies.sort()
        reached = lambda share, own=latencies: own[math.ceil(len(own) * share / 100) - 1] / 1000 if own else None
        within = sum(x <= 2_000_000 for x in latencies)
        expected[minute] = (messages, rejected, len(latencies), within, reached(50), reached(95), reached(100))
    found = topic_jobs.delivery_latency_report(spark, folder).withColumn("minute_start", F.unix_micros("minute_start") / 60_000_000)
    assert {int(row[0]): tuple(row[1:]) for row in found.collect()} == expected


def test_delivery_latency_decodes_each_message_once(spark):
    decoded = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def decode(text):
        decoded.add(1)
        return text

    arrivals = [(datetime(2025, 3, 2, 1, i % 3, i % 50, tzinfo=UTC), "2025-03-02T01:00:00" if i % 7 else None) for i in range(500)]
    messages = spark.createDataFrame(arrivals, "arrival_time timestamp, text string")
    classified = messages.select("arrival_time", decode("text").alias("sending_time"), F.lit("ok").alias("outcome"))
    found = quality.delivery_latency(classified).collect()
    assert sum(row.messages for row in found) == 500 and sum(row.timed for row in found) == sum(text is not None for _, text in arrivals)
    assert decoded.value == 500
