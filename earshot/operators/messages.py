"""Decoding play messages and turning them into events.

Three readers share one decode step:

* :func:`decode_messages` checks that a value is one UTF-8 JSON object and
  names the first problem otherwise;
* :func:`normalize_events` is the statistics path: it accepts raw-export or
  canonical field names, with Python truthiness deciding between aliases,
  and yields the five-field normalized event;
* :func:`extract_durations` is the window path: only ``artist_name`` and
  ``duration_ms`` are read, without aliases.

A bad message never stops a job: :func:`classify_messages` attaches an
outcome (``ok`` or the reason) to every message so that rejects can be
routed to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions import json_members as J
from earshot.functions.sqltext import ident, lit
from earshot.functions.rows import select_where

NULL_VALUE = "null_value"
BAD_UTF8 = "bad_utf8"
BAD_JSON = "bad_json"
NOT_OBJECT = "not_object"
BAD_DURATION = "bad_duration"
OK = "ok"

NORMALIZED_FIELDS = ["artist_name", "track_name", "duration_ms", "event_time", "platform"]
LISTENING_TIME = "listening_time"
SENDING_TIME = "sending_time"


def _parsed(messages: DataFrame) -> DataFrame:
    """Add ``_text``, ``_error`` and ``_obj`` (the VARIANT object) to each message.

    Each step is its own projection so that the value is decoded and parsed
    once per message.
    """
    J.allow_duplicate_keys(messages.sparkSession)
    utf8 = messages.selectExpr("*", "is_valid_utf8(CAST(value AS STRING)) AS _utf8")
    texts = utf8.selectExpr("*", "CASE WHEN _utf8 THEN CAST(value AS STRING) END AS _text")
    parsed = J.with_single_json(texts, "_text", "_wrapper")
    flagged = parsed.selectExpr(
        "*",
        f"CASE WHEN value IS NULL THEN '{NULL_VALUE}' WHEN NOT _utf8 THEN '{BAD_UTF8}' "
        f"WHEN NOT {J.is_single_value_sql('_wrapper', '_text')} THEN '{BAD_JSON}' "
        f"WHEN NOT ({J.starts_object_sql('_text')}) THEN '{NOT_OBJECT}' END AS _error",
    )
    return flagged.selectExpr(
        "*", f"CASE WHEN _error IS NULL THEN {J.single_value_sql('_wrapper')} END AS _obj"
    ).drop("_utf8", "_wrapper")


def decode_messages(messages: DataFrame) -> DataFrame:
    """One row per message: ``seq, arrival_time, key, payload, error``.

    ``payload`` is the decoded text of a valid value; ``error`` is the first
    of ``null_value``, ``bad_utf8``, ``bad_json`` and ``not_object`` that
    applies, or null.
    """
    return _parsed(messages).select(
        "seq",
        "arrival_time",
        "key",
        F.when(F.col("_error").isNull(), F.col("_text")).alias("payload"),
        F.col("_error").alias("error"),
    )


#: Members that decide whether a message is accepted.
_DURATION_MEMBERS = ["ms_played", "duration_ms"]


def _alias_or_default(preferred: str, fallback: str, default: str) -> str:
    """SQL for the export name's value if it has one, else the short name's, and a default without either member."""
    export, short = J.Member(preferred), J.Member(fallback)
    return (
        f"CASE WHEN {export.truthy} THEN {export.text} "
        f"WHEN {short.present} THEN {short.text} ELSE {lit(default)} END"
    )


def _with_duration(staged: DataFrame) -> DataFrame:
    """Add ``_duration`` (the chosen duration as bigint) and ``_duration_ok``.

    The chosen member is the first truthy of ``ms_played`` and ``duration_ms``;
    when neither is truthy the duration is 0. Each member's integer reading is
    computed once, in its own projection.
    """
    ms_played, duration = J.Member("ms_played"), J.Member("duration_ms")
    read = staged.selectExpr(
        "*",
        f"{ms_played.truthy} AS _ms_truthy",
        f"{duration.truthy} AS _dur_truthy",
        f"{ms_played.integer} AS _ms_int",
        f"{duration.integer} AS _dur_int",
    )
    return read.selectExpr(
        "*",
        "CASE WHEN _ms_truthy THEN _ms_int WHEN _dur_truthy THEN _dur_int ELSE 0L END AS _duration",
        "CASE WHEN _ms_truthy THEN _ms_int IS NOT NULL WHEN _dur_truthy THEN _dur_int IS NOT NULL "
        "ELSE true END AS _duration_ok",
    ).drop("_ms_truthy", "_dur_truthy", "_ms_int", "_dur_int")


def _first_of(names: list[str], otherwise: str) -> str:
    """SQL for the first member that has a value."""
    members = [J.Member(name) for name in names]
    return "CASE " + " ".join(f"WHEN {m.truthy} THEN {m.text}" for m in members) + f" {otherwise} END"


def _field_sql() -> dict[str, tuple[list[str], str]]:
    """For each field that can be taken from a message, the members it needs and its SQL."""
    stamp, platform, clock = J.Member("timestamp"), J.Member("platform"), J.Member("event_time")
    names = {
        field: [f"master_metadata_{export}", field]
        for field, export in (("artist_name", "album_artist_name"), ("track_name", "track_name"))
    }
    times = ["ts", "event_time", "timestamp"]
    return {
        **{field: (members, _alias_or_default(*members, "Unknown")) for field, members in names.items()},
        "duration_ms": ([], "_duration"),
        "event_time": (times, _first_of(times[:2], f"WHEN {stamp.present} THEN {stamp.text}")),
        "platform": (["platform"], f"CASE WHEN {platform.present} THEN {platform.text} ELSE 'web' END"),
        LISTENING_TIME: (times, _first_of(["ts", "timestamp", "event_time"], "")),
        SENDING_TIME: (["event_time"], clock.string),
    }


def classify_messages(messages: DataFrame, fields: list[str] = NORMALIZED_FIELDS) -> DataFrame:
    """Every message with its normalized ``fields`` and ``outcome``.

    ``outcome`` is ``ok``, a decode error, or ``bad_duration`` when the chosen
    duration is not an integer. Normalized fields are null unless ``ok``. Only
    the members that the fields need are looked up. Besides the five fields of
    an event there are :data:`LISTENING_TIME`, which prefers the time of
    listening to the producer's clock, and :data:`SENDING_TIME`, that clock's text.
    Columns: the message columns, the fields, ``outcome``.
    """
    wanted = {name: _field_sql()[name] for name in fields}
    members = dict.fromkeys([*_DURATION_MEMBERS, *(m for needed, _ in wanted.values() for m in needed)])
    staged = _with_duration(J.with_members(_parsed(messages), "_obj", [*members]))
    judged = staged.selectExpr(
        "*",
        f"CASE WHEN _error IS NOT NULL THEN _error WHEN NOT _duration_ok THEN '{BAD_DURATION}' "
        f"ELSE '{OK}' END AS outcome",
    )
    return judged.selectExpr(
        *[ident(c) for c in messages.columns],
        *[f"CASE WHEN outcome = '{OK}' THEN {sql} END AS {name}" for name, (_, sql) in wanted.items()],
        "outcome",
    )


def normalize_events(messages: DataFrame, fields: list[str] = NORMALIZED_FIELDS) -> DataFrame:
    """Accepted messages as ``seq, arrival_time`` and the normalized ``fields``."""
    return select_where(
        classify_messages(messages, fields), F.col("outcome") == OK, ["seq", "arrival_time", *fields]
    )


def message_rejects(messages: DataFrame) -> DataFrame:
    """Messages the statistics path cannot use, with stored bytes and the reason."""
    return select_where(
        classify_messages(messages, []),
        F.col("outcome") != OK,
        ["seq", "arrival_time", "key", "value", F.col("outcome").alias("reason")],
    )


def message_outcomes(messages: DataFrame) -> DataFrame:
    """Message count per outcome (``ok`` or a reject reason), for watching topic quality."""
    return (
        classify_messages(messages, [])
        .groupBy("outcome")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def message_fields(messages: DataFrame) -> DataFrame:
    """The fields of valid messages with their JSON types, how many messages have them, and since and until when."""
    return (
        J.member_types(_parsed(messages.select("arrival_time", "value")), "_obj", ["arrival_time"])
        .groupBy("field", "type")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("arrival_time").alias("first_arrival"),
            F.max("arrival_time").alias("last_arrival"),
        )
    )


def extract_durations(messages: DataFrame) -> DataFrame:
    """``seq, arrival_time, artist_name, duration_ms`` for the window job.

    Only ``artist_name`` (default ``Unknown``) and ``duration_ms`` (default 0)
    are read; a message that is not a JSON object or whose duration is not an
    integer is dropped.
    """
    staged = J.with_members(_parsed(messages), "_obj", ["artist_name", "duration_ms"])
    artist, duration = J.Member("artist_name"), J.Member("duration_ms")
    read = staged.selectExpr(
        "seq",
        "arrival_time",
        "_error",
        f"CASE WHEN {artist.present} THEN {artist.text} ELSE 'Unknown' END AS artist_name",
        f"CASE WHEN {duration.present} THEN {duration.integer} ELSE 0L END AS duration_ms",
    )
    accepted = F.col("_error").isNull() & F.col("duration_ms").isNotNull()
    return select_where(read, accepted, ["seq", "arrival_time", "artist_name", "duration_ms"])
