"""Related artists against a comparison of all pairs."""

from __future__ import annotations

from collections import defaultdict

import pytest

from earshot.operators import related
from earshot.plans import history_jobs


def all_pairs(plays, k, min_shared):
    fans = defaultdict(set)
    for listener, artist in plays:
        if artist not in (None, "", "Unknown"):
            fans[artist].add(listener)
    expected = {}
    for artist, own in fans.items():
        shared = [(len(own & others), len(own | others), name) for name, others in fans.items() if name != artist]
        found = sorted((-both / either, -both, name) for both, either, name in shared if both >= min_shared)
        expected |= {(artist, i): (name, -both, -alike) for i, (alike, both, name) in enumerate(found[:k], 1)}
    return expected


def ranks(frame):
    rows = frame.collect()
    found = {(row.artist_name, row.rank): (row.related_artist, row.shared, row.similarity) for row in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize(("k", "min_shared"), [(3, 2), (10, 1)])
def test_small_circles(spark, monkeypatch, k, min_shared):
    monkeypatch.setattr(related, "CIRCLES_PER_PART", 5)
    plays = [(f"l{i}", f"a{j}") for i in range(9) for j in range(40) if (i * j + j // 7) % (2 + j % 4) == 0 or i == 0]
    plays += [("l1", None), ("l2", ""), ("l1", ""), ("l1", "Unknown"), ("l2", "Unknown"), *plays[:20]]
    frame = spark.createDataFrame(plays, "listener string, artist_name string")
    assert ranks(related.related_artists(frame, k, min_shared)) == all_pairs(plays, k, min_shared)


def test_history(spark, data_root):
    folder = f"{data_root}/odd"
    plays = history_jobs.clean_history_job(spark, folder).select("listener", "artist_name").collect()
    found = ranks(history_jobs.related_artists(spark, folder))
    assert found == all_pairs(plays, 10, 2) and found


def shuffled_records(frame):
    """Rows that the exchanges of a query write while it runs."""
    frame.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        frame.collect()
        nodes, records = [frame._jdf.queryExecution().executedPlan()], 0
        while nodes:
            node = nodes.pop()
            metric = node.metrics().get("shuffleRecordsWritten")
            records += metric.get().value() if metric.isDefined() else 0
            nodes += [node.children().apply(i) for i in range(node.children().size())]
        return records
    finally:
        frame.sparkSession.conf.unset("spark.sql.adaptive.enabled")


def test_pairs_are_not_shuffled(spark):
    """Ten keen listeners know half of 1,000 artists each, no two artists having the same listeners: 499,500 pairs of artists."""
    plays = [(f"l{i}", f"a{j}") for j in range(1, 1001) for i in range(10) if j >> i & 1]
    frame = spark.createDataFrame(plays, "listener string, artist_name string")
    assert shuffled_records(related.related_artists(frame, 1, 1)) < 150_000
