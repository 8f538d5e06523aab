"""Decoding, normalizing and extracting play messages, checked against the plain-Python rules."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import model
import pytest

from earshot.operators import messages as M
from earshot.sources.topic import read_messages

# Message values made up for the test, covering the edge cases of the rules.
EDGE_VALUES = [
    b"{}",
    b'{"artist_name":null}',
    b'{"artist_name":""}',
    b'{"master_metadata_album_artist_name":"A","ms_played":7}',
    b'{"ms_played":0,"duration_ms":9}',
    b'{"ms_played":"0","duration_ms":9}',
    b'{"duration_ms":null}',
    b'{"duration_ms":""}',
    b'{"duration_ms":"7"}',
    b'{"duration_ms":12.9}',
    b'{"duration_ms":"12.9"}',
    b'{"duration_ms":-12.9}',
    b'{"duration_ms":true}',
    b'{"duration_ms":false}',
    b'{"duration_ms":NaN}',
    b'{"duration_ms": -Infinity, "artist_name": "x:NaN,"}',
    b'{"artist_name": NaN}',
    b'{"duration_ms":100000000000000000000}',
    b'{"duration_ms":9223372036854775807}',
    b'{"duration_ms":1e3}',
    b'{"duration_ms":[1]}',
    b'{"duration_ms":{"a":1}}',
    b'{"duration_ms":" 12 "}',
    b'{"artist_name":"A","artist_name":"B","duration_ms":1}',
    b'{"artist_name":42,"platform":null}',
    b'{"artist_name":true,"track_name":[],"platform":false}',
    b'{"ts":"","event_time":0,"timestamp":""}',
    b'{"ts":"2024-01-01T10:00:00Z","event_time":"x"}',
    b'{"event_time":null}',
    b'{"timestamp":"2024-06-15T14:30:00"}',
    b'  {"artist_name":"pad"}  ',
    b"[1]",
    b"5",
    b"null",
    b'"text"',
    b"NaN",
    b"{bad",
    b"{} x",
    b"{}{}",
    b"{},{}",
    b"",
    b" ",
    b'{"a":"\xff"}',
    b'{"art\xff\xfeist_name": "x"}',
    None,
    "{\"artist_name\":\"S\u00e9lgor\",\"duration_ms\":5}".encode(),
    b'{"artist_name":"\\u00e9","duration_ms":"\xef\xbc\x91\xef\xbc\x92"}',
]


def _frame(spark, values):
    rows = [
        (i, 0, i, datetime(2025, 3, 1, 0, 0, i % 60), b"k", v) for i, v in enumerate(values)
    ]
    schema = "seq bigint, topic_partition int, msg_offset bigint, arrival_time timestamp, key binary, value binary"
    return spark.createDataFrame(rows, schema)


def _expected(values):
    decoded = {}
    for i, v in enumerate(values):
        decoded[i] = model.decode(v)
    return decoded


def _check_all(spark, messages, values):
    expected = _expected(values)
    got_decode = {r.seq: r for r in M.decode_messages(messages).collect()}
    for seq, (obj, err) in expected.items():
        assert got_decode[seq].error == err, (seq, values[seq])
        if err is None:
            assert got_decode[seq].payload == values[seq].decode("utf-8")

    got_norm = {r.seq: r.asDict() for r in M.normalize_events(messages).collect()}
    got_rej = {r.seq: r.reason for r in M.message_rejects(messages).collect()}
    for seq, (obj, err) in expected.items():
        event = model.normalize(obj) if obj is not None else None
        if event is None:
            assert seq not in got_norm, (seq, values[seq])
            assert got_rej[seq] == (err or "bad_duration"), (seq, values[seq])
        else:
            assert seq not in got_rej
            row = got_norm[seq]
            assert {k: row[k] for k in event} == event, (seq, values[seq])

    got_ext = {r.seq: (r.artist_name, r.duration_ms) for r in M.extract_durations(messages).collect()}
    for seq, (obj, err) in expected.items():
        want = model.extract(obj) if obj is not None else None
        assert got_ext.get(seq) == want, (seq, values[seq])


def test_edge_messages(spark):
    _check_all(spark, _frame(spark, EDGE_VALUES), EDGE_VALUES)


@pytest.mark.parametrize("table_set", ["odd", "sf0.001"])
def test_topic_tables(spark, data_root, table_set):
    messages = read_messages(spark, f"{data_root}/{table_set}/play_messages.parquet")
    values = {r.seq: r.value for r in messages.select("seq", "value").collect()}
    ordered = sorted(values)
    # Re-key by position so the shared checker can index the values.
    index = {seq: i for i, seq in enumerate(ordered)}
    vals = [values[s] for s in ordered]
    mapping = spark.createDataFrame(list(index.items()), "seq bigint, pos bigint")
    renumbered = messages.join(mapping, "seq").drop("seq").withColumnRenamed("pos", "seq")
    _check_all(spark, renumbered, vals)


def test_outcome_counts_add_up(spark, data_root):
    messages = read_messages(spark, f"{data_root}/odd/play_messages.parquet")
    counts = {r.outcome: r.messages for r in M.message_outcomes(messages).collect()}
    want = Counter()
    for r in messages.select("value").collect():
        obj, err = model.decode(r.value)
        want[err or ("ok" if model.normalize(obj) is not None else "bad_duration")] += 1
    assert counts == dict(want)
    assert sum(counts.values()) == messages.count()
