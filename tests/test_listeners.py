"""Clean history, reviews, charts and late messages against plain-Python versions."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta

import model

from earshot.operators import quality
from earshot.plans import history_jobs, topic_jobs

PLAY = ["timestamp", "track_name", "artist_name", "album_name", "duration_ms", "platform"]


def clean_plays(spark, folder):
    """Each play with its copies and first place."""
    found = {}
    for row in spark.read.parquet(f"{folder}/history_rows.parquet").collect():
        event, _ = model.canonicalize(row.asDict())
        if event:
            place = (row.file_name, row.line_no)
            key = (row.file_name.rpartition("/")[0], *(event[x] for x in PLAY), place if event["timestamp"] == model.NOW else None)
            copies, first = found.get(key, (0, place))
            found[key] = (copies + 1, min(first, place))
    return found


def test_clean_history(spark, data_root):
    folder = f"{data_root}/odd"
    expected = {(*first, *key[:-1], copies) for key, (copies, first) in clean_plays(spark, folder).items()}
    columns = ["file_name", "line_no", "listener", *PLAY, "copies"]
    rows = history_jobs.clean_history_job(spark, folder).select(columns).collect()
    assert len(rows) == len(expected) and {tuple(row) for row in rows} == expected


def timed_plays(spark, folder):
    for key, (_, first) in clean_plays(spark, folder).items():
        label = model.hour_label(key[1])
        if label and key[1] != model.NOW:
            yield first, date.fromisoformat(label[:10]), key


def test_year_reviews(spark, data_root):
    folder, groups = f"{data_root}/odd", defaultdict(list)
    for first, day, key in timed_plays(spark, folder):
        groups[key[0], day.year].append((first, key[3], key[2], key[5]))
    rows = history_jobs.listener_year_review(spark, folder).collect()
    assert {(row.listener, row.year) for row in rows} == groups.keys()
    for row in rows:
        plays = sorted(groups[row.listener, row.year])
        artists, tracks = Counter(x[1] for x in plays), Counter(x[1:3] for x in plays)  # met first comes first
        assert (row.plays, row.artists) == (len(plays), len(artists))
        assert row.total_minutes == model.minutes(sum(x[3] for x in plays))
        assert row.top_artist == artists.most_common(1)[0][0]
        assert (row.top_track_artist, row.top_track) == tracks.most_common(1)[0][0]


def test_weekly_chart(spark, data_root):
    folder, weeks = f"{data_root}/odd", defaultdict(list)
    for first, day, key in timed_plays(spark, folder):
        weeks[day - timedelta(days=day.weekday())].append((first, key[3], key[2]))
    charts = {week: [x for x, _ in Counter(x[1:] for x in sorted(plays)).most_common(40)] for week, plays in weeks.items()}
    rows = history_jobs.weekly_track_chart(spark, folder).collect()
    assert len(rows) == sum(map(len, charts.values()))
    for row in rows:
        track, before = (row.artist_name, row.track_name), charts.get(row.week - timedelta(days=7), [])
        assert charts[row.week][row.rank - 1] == track
        assert row.previous_rank == (before.index(track) + 1 if track in before else None)
        assert row.weeks_on_chart == sum(track in chart for week, chart in charts.items() if week <= row.week)


def test_recent_history(spark, data_root):
    folder = f"{data_root}/odd"
    rows = spark.read.parquet(f"{folder}/history_rows.parquet").collect()
    places = sorted(((row.file_name, row.line_no) for row in rows if model.canonicalize(row.asDict())[0]), reverse=True)
    recent = history_jobs.history_recent_events(spark, folder).orderBy("position").collect()
    assert [(row.file_name, row.line_no) for row in recent] == places[:50]


def test_late_messages(spark, data_root, monkeypatch):
    monkeypatch.setattr(quality, "BLOCK_MESSAGES", 100)
    folder, latest, expected = f"{data_root}/odd", {}, {}
    for row in spark.read.parquet(f"{folder}/play_messages.parquet").orderBy("seq").collect():
        before = latest.get(row.topic_partition)
        if before and row.arrival_time < before:
            expected[row.seq] = (before, (before - row.arrival_time) // timedelta(milliseconds=1))
        latest[row.topic_partition] = max(before or row.arrival_time, row.arrival_time)
    found = {row.seq: (row.latest_before, row.lag_ms) for row in topic_jobs.late_message_report(spark, folder).collect()}
    assert found == expected and found
