"""CSV parsing, canonical events, rejects and keyed encoding, checked against the plain-Python rules."""

from __future__ import annotations

import json
from collections import Counter

import model
import pytest

from earshot.operators import history as H
from earshot.sources.history import (
    parse_history_csv,
    read_csv_files,
    read_history_files,
    read_history_folder,
    read_history_rows,
)

# CSV files made up for the test: both dialects, a BOM, CRLF, quoted commas,
# doubled quotes, line breaks in cells, short and long records, blank lines,
# a repeated header name and an empty first cell.
CSV_FILES = [
    (
        "a.csv",
        "﻿ts,master_metadata_track_name,master_metadata_album_artist_name,ms_played,platform\r\n"
        '2024-01-01T10:00:00Z,"Song, with comma","Art ""Q"" ist",1000,ios\r\n'
        "\r\n"
        ',Second,"Multi\nline",2000,web\r\n'
        "2024-01-02,Third,Short\r\n"
        "2024-01-03,Fourth,Long,3000,tv,extra,cells\r\n",
    ),
    (
        "b.csv",
        "timestamp,track_name,artist_name,album_name,duration_ms,artist_name\n"
        "2024-02-01 10:00,T1,first,Al,12.5,second\n"
        '2024-02-01 11:00,"T2",,"",+300,\n'
        '"2024-02-01 12:00","ab""c",x"y,al,1e3,z\n',
    ),
    ("c.csv", "ts,ms_played\n"),
    ("d.csv", ""),
    ("e.csv", 'ts,ms_played\n"2024",""\n"2025",1_000\n'),
]


def _parsed(rows):
    return sorted(rows, key=lambda r: (r["file_name"], r["record_no"]))


def test_parse_made_up_files(spark):
    files = spark.createDataFrame(CSV_FILES, "file_name string, content string")
    got = _parsed([r.asDict() for r in parse_history_csv(files).collect()])
    want = _parsed([row for name, text in CSV_FILES for row in model.parse_csv_file(name, text)])
    assert got == want
    assert any(r["artist_name"] == "second" for r in got)


@pytest.mark.parametrize("table_set", ["odd", "sf0.01", "sf0.1"])
def test_parse_history_files(spark, data_root, table_set):
    files = read_history_files(spark, f"{data_root}/{table_set}/history_csv.parquet")
    got = _parsed([r.asDict() for r in parse_history_csv(files).collect()])
    want = _parsed(
        [row for r in files.collect() for row in model.parse_csv_file(r.file_name, r.content)]
    )
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("table_set", ["odd", "sf0.001"])
def test_canonical_events_and_rejects(spark, data_root, table_set):
    rows = read_history_rows(spark, f"{data_root}/{table_set}/history_rows.parquet")
    raw = [r.asDict() for r in rows.collect()]
    want_events, want_rejects = Counter(), Counter()
    for r in raw:
        event, bad = model.canonicalize(r)
        if event is None:
            want_rejects[(r["file_name"], r["line_no"], bad)] += 1
        else:
            want_events[(r["file_name"], r["line_no"], *event.values())] += 1

    events = H.canonicalize_history(rows)
    assert events.columns == ["file_name", "line_no", *H.EVENT_FIELDS]
    got_events = Counter(tuple(r) for r in events.collect())
    got_rejects = Counter(tuple(r) for r in H.history_rejects(rows).collect())
    assert got_events == want_events
    assert got_rejects == want_rejects

    summary = H.ingest_summary(rows).collect()[0]
    assert (summary.sent, summary.errors) == (sum(want_events.values()), sum(want_rejects.values()))
    assert summary.sent + summary.errors == len(raw)


def test_encoded_messages_decode_to_the_events(spark, data_root):
    rows = read_history_rows(spark, f"{data_root}/odd/history_rows.parquet")
    events = {(r.file_name, r.line_no): r.asDict() for r in H.canonicalize_history(rows).collect()}
    for m in H.encode_play_events(H.canonicalize_history(rows)).collect():
        event = dict(events[(m.file_name, m.line_no)])
        decoded = json.loads(m.value.decode("utf-8"))
        assert decoded == {k: event[k] for k in H.EVENT_FIELDS}
        want_key = event["artist_name"].encode("utf-8") if event["artist_name"] != "" else None
        assert m.key == want_key


def test_empty_history(spark):
    rows = spark.createDataFrame(
        [], "file_name string, line_no bigint, " + ", ".join(f"`{c}` string" for c in model.HISTORY_COLUMNS)
    )
    assert H.ingest_summary(rows).collect()[0].asDict() == {"sent": 0, "errors": 0}
    assert H.canonicalize_history(rows).count() == 0


def test_csv_files_on_disk(spark, tmp_path):
    for name, text in CSV_FILES:
        (tmp_path / name).write_bytes(text.encode("utf-8"))
    files = read_csv_files(spark, str(tmp_path))
    got = _parsed([r.asDict() for r in parse_history_csv(files).collect()])
    for row in got:
        row["file_name"] = row["file_name"].rsplit("/", 1)[-1]
    want = _parsed([row for name, text in CSV_FILES for row in model.parse_csv_file(name, text)])
    assert got == want


@pytest.mark.parametrize("block_bytes", [23, 1 << 27])
def test_large_files_are_shared_by_tasks(spark, data_root, tmp_path, block_bytes):
    # Made up for the test: cells of many lines, lines that look quoted inside them, and a quote that never closes.
    hard = [
        ("f.csv", 'ts,"track\nname",track_name\n1,"a\n\n"",""\n"",b\r\nc",d"\n"x"y,",",\n2,"""",\n\r\n3,"\n"\n4'),
        ("g.csv", '\n\r\nts,platform\n1,web\n2,"ios\n3,tv\n\n4,""'),
        ("h.csv", 'ts,platform\n' + '1,"a"\n2,b\n,"c\nd"\n' * 6),
    ]
    files = [*CSV_FILES, *hard]
    if block_bytes > 1000:
        stored = read_history_files(spark, f"{data_root}/odd/history_csv.parquet").collect()
        files += [(f"s{i}.csv", r.content) for i, r in enumerate(stored)]
    for name, text in files:
        (tmp_path / name).write_bytes(text.encode("utf-8"))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    try:
        got = _parsed(r.asDict() for r in read_history_folder(spark, str(tmp_path)).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    for row in got:
        row["file_name"] = row["file_name"].rsplit("/", 1)[-1]
    table = spark.createDataFrame(files, "file_name string, content string")
    assert _parsed(got) == _parsed(r.asDict() for r in parse_history_csv(table).collect())
