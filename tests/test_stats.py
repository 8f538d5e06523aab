"""Statistics over play events, checked against plain-Python computations of the same rules."""

from __future__ import annotations

from collections import Counter, defaultdict

import duckdb
import model
import pytest

from earshot.operators import quality as Q
from earshot.operators import sketches as K
from earshot.operators import stats as S
from earshot.operators import messages as M
from earshot.plans import history_jobs, topic_jobs
from earshot.sources.topic import read_messages


def _message_events(spark, folder):
    """Normalized events computed in plain Python: (arrival, seq, event dict)."""
    messages = read_messages(spark, f"{folder}/play_messages.parquet").collect()
    out = []
    for r in messages:
        obj, err = model.decode(r.value)
        event = model.normalize(obj) if obj is not None else None
        if event is not None:
            out.append((r.arrival_time, r.seq, event))
    return out


def _ranking(events):
    """Artists by plays descending, ties by first position; with plays and total ms."""
    plays, total, first = Counter(), defaultdict(int), {}
    for pos, artist, ms in events:
        plays[artist] += 1
        total[artist] += ms
        first.setdefault(artist, pos)
        first[artist] = min(first[artist], pos)
    order = sorted(plays, key=lambda a: (-plays[a], first[a]))
    return [(a, plays[a], total[a]) for a in order]


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def topic(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, _message_events(spark, folder)


def test_top_artists_and_totals(spark, topic):
    folder, events = topic
    ranking = _ranking([((a, s), e["artist_name"], e["duration_ms"]) for a, s, e in events])
    got = [tuple(r) for r in topic_jobs.top_artists(spark, folder).orderBy("rank").collect()]
    want = [(i + 1, a, p, model.minutes(t)) for i, (a, p, t) in enumerate(ranking[:10])]
    assert got == want

    aggregates = S.artist_aggregates(M.normalize_events(read_messages(spark, f"{folder}/play_messages.parquet")))
    assert S.top_artists(aggregates, 0).count() == 0
    assert S.top_artists(aggregates, -3).count() == len(ranking) - 3
    assert S.top_artists(aggregates, 10**6).count() == len(ranking)

    totals = topic_jobs.listening_totals(spark, folder).collect()[0]
    ms = sum(e["duration_ms"] for _, _, e in events)
    assert tuple(totals) == (model.hours(ms), model.minutes(ms), len(events))

    snap = topic_jobs.leaderboard_snapshot(spark, folder).collect()[0]
    assert [(e.artist, e.plays) for e in snap.top5] == [(a, p) for a, p, _ in ranking[:5]]
    assert snap.total == len(events)


def test_activity_and_recent(spark, topic):
    folder, events = topic
    hours = Counter(model.hour_label(e["event_time"]) for _, _, e in events)
    hours.pop(None, None)
    got = {r.hour: r.plays for r in topic_jobs.hourly_activity(spark, folder).collect()}
    assert got == dict(hours)
    latest = {r.hour: r.plays for r in topic_jobs.latest_activity(spark, folder).collect()}
    assert latest == {h: hours[h] for h in sorted(hours)[-24:]}

    newest = sorted(events, key=lambda x: (x[0], x[1]), reverse=True)[:50]
    got = [tuple(r) for r in topic_jobs.recent_events(spark, folder).orderBy("position").collect()]
    want = [(i + 1, s, *[e[f] for f in M.NORMALIZED_FIELDS]) for i, (_, s, e) in enumerate(newest)]
    assert got == want


def test_platform_totals(spark, topic):
    folder, events = topic
    plays, ms = Counter(), defaultdict(int)
    for _, _, e in events:
        plays[e["platform"]] += 1
        ms[e["platform"]] += e["duration_ms"]
    got = {r.platform: (r.plays, r.total_minutes) for r in topic_jobs.platform_totals(spark, folder).collect()}
    assert got == {p: (plays[p], model.minutes(ms[p])) for p in plays}


def test_approximations_within_bounds(spark, topic):
    folder, events = topic
    n = len(events)
    artists = Counter(e["artist_name"] for _, _, e in events)
    count = topic_jobs.approx_artist_count(spark, folder).collect()[0].artists_estimate
    assert abs(count - len(artists)) <= 0.02 * len(artists)

    ranking = _ranking([((a, s), e["artist_name"], e["duration_ms"]) for a, s, e in events])
    kth = ranking[min(10, len(ranking)) - 1][1]
    rows = topic_jobs.approx_top_artists(spark, folder).orderBy("rank").collect()
    assert len(rows) == min(10, len(artists))
    assert len({r.artist for r in rows}) == len(rows)
    for r in rows:
        assert abs(r.plays_estimate - artists[r.artist]) <= 0.001 * n
        assert artists[r.artist] >= kth - 0.002 * n


def test_top_artist_sketch_on_skewed_input(spark):
    # Skewed made-up artists: one holds a third of the plays.
    names = ["hot"] * 3000 + [f"a{i % 500}" for i in range(6000)] + [None] * 50
    events = spark.createDataFrame([(n,) for n in names], "artist_name string").repartition(4)
    rows = K.approx_top_artists(events, k=3, epsilon=0.01).orderBy("rank").collect()
    truth = Counter(names)
    assert rows[0].artist == "hot"
    for r in rows:
        assert truth[r.artist] - 0.01 * len(names) <= r.plays_estimate <= truth[r.artist]


def test_duplicates_match_their_sql(spark, data_root):
    path = f"{data_root}/odd/play_messages.parquet"
    got = sorted(tuple(r) for r in topic_jobs.exact_duplicate_messages(spark, f"{data_root}/odd").collect())
    con = duckdb.connect()
    con.execute(f"CREATE VIEW play_messages AS SELECT * FROM read_parquet('{path}')")
    want = sorted(tuple(r) for r in con.execute(Q.EXACT_DUPLICATES_SQL).fetchall())
    assert [(a, b, c, d, e) for a, b, c, d, e in got] == [
        (a, bytes(b) if b is not None else None, bytes(c) if c is not None else None, d, e)
        for a, b, c, d, e in want
    ]


def test_key_mismatches(spark, data_root):
    folder = f"{data_root}/odd"
    want = set()
    for r in read_messages(spark, f"{folder}/play_messages.parquet").collect():
        obj, err = model.decode(r.value)
        event = model.normalize(obj) if obj is not None else None
        if event is None:
            continue
        artist = event["artist_name"]
        expected = artist.encode("utf-8") if artist else None
        if r.key != expected:
            want.add((r.seq, r.key, artist))
    got = {tuple(r) for r in topic_jobs.key_artist_mismatches(spark, folder).collect()}
    assert got == want


def test_history_rankings(spark, data_root):
    folder = f"{data_root}/odd"
    rows = [r.asDict() for r in spark.read.parquet(f"{folder}/history_rows.parquet").collect()]
    events = []
    for r in rows:
        event, _ = model.canonicalize(r)
        if event is not None:
            events.append(((r["file_name"], r["line_no"]), event))
    ranking = _ranking([(pos, e["artist_name"], e["duration_ms"]) for pos, e in events])
    got = [tuple(r) for r in history_jobs.history_top_artists(spark, folder).orderBy("rank").collect()]
    assert got == [(i + 1, a, p, model.minutes(t)) for i, (a, p, t) in enumerate(ranking[:10])]
    totals = {r.artist_name: (r.plays, r.total_ms) for r in history_jobs.history_artist_totals(spark, folder).collect()}
    assert totals == {a: (p, t) for a, p, t in ranking}
    hours = Counter(model.hour_label(e["timestamp"]) for _, e in events)
    hours.pop(None, None)
    assert {r.hour: r.plays for r in history_jobs.history_hourly_activity(spark, folder).collect()} == dict(hours)
    ms = sum(e["duration_ms"] for _, e in events)
    assert tuple(history_jobs.history_listening_totals(spark, folder).collect()[0]) == (
        model.hours(ms), model.minutes(ms), len(events),
    )


def test_ranks_over_several_ranges(spark):
    rows = [(f"a{i}", i % 7, i, (i * 37) % 1000) for i in range(1000)]
    table = spark.createDataFrame(rows, "artist_name string, plays bigint, total_ms bigint, _first bigint")
    ranking = [row[0] for row in sorted(rows, key=lambda row: (-row[1], row[3]))]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for left_out in (1, 400, 1000, 2000):
            found = {row.rank: row.artist for row in S.top_artists(table, -left_out).collect()}
            assert found == dict(enumerate(ranking[:-left_out], 1))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_sample_history_ties_and_rounding(spark):
    """Twelve plays where first-seen order settles two groups of ties."""
    # Artist names are made up for the test.
    plays = [
        ("Noor Vale", 200040), ("Ivo Brandt", 233713), ("Lena Quist", 203064),
        ("Oskar Fenn", 167303), ("Mara Lind", 141000), ("Teo Varga", 200673),
        ("Ada Rusk", 200690), ("Juno Hale", 156943), ("Noor Vale", 200040),
        ("Oskar Fenn", 167303), ("Lena Quist", 203064), ("Ada Rusk", 200690),
    ]
    rows = spark.createDataFrame(
        [("sample.csv", i + 1, a, str(ms)) for i, (a, ms) in enumerate(plays)],
        "file_name string, line_no bigint, master_metadata_album_artist_name string, ms_played string",
    )
    from earshot.operators import history as H

    aggregates = S.history_aggregates(H.canonicalize_history(rows))
    top = [tuple(r) for r in S.top_artists(aggregates, 100).orderBy("rank").collect()]
    assert [r[1] for r in top] == [
        "Noor Vale", "Lena Quist", "Oskar Fenn", "Ada Rusk",
        "Ivo Brandt", "Mara Lind", "Teo Varga", "Juno Hale",
    ]
    assert top[0][3] == 6.67 and top[4][3] == 3.9
    totals = S.listening_totals(aggregates).collect()[0]
    assert tuple(totals) == (0.63, 37.91, 12)
