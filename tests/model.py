"""Plain-Python statement of the listening-history rules, used as the test oracle.

Everything here works row by row on small inputs with the Python standard
library (``csv``, ``json``, ``int``, ``round``), which is what the rules are
defined against. The Spark jobs must produce the same values.
"""

from __future__ import annotations

import csv
import io
import json
import math
import re
from datetime import date

NOW = "2025-03-15T00:00:00"
HISTORY_COLUMNS = [
    "ts",
    "timestamp",
    "master_metadata_track_name",
    "track_name",
    "master_metadata_album_artist_name",
    "artist_name",
    "master_metadata_album_album_name",
    "album_name",
    "ms_played",
    "duration_ms",
    "platform",
    "conn_country",
    "reason_end",
]
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def py_int(value):
    """``int(value)`` limited to 64 bits; None when Python refuses it or it does not fit."""
    try:
        n = int(value)
    except (ValueError, TypeError, OverflowError):
        return None
    return n if LONG_MIN <= n <= LONG_MAX else None


# ---------------------------------------------------------------- CSV files


def parse_csv_file(file_name: str, content: str) -> list[dict]:
    if content.startswith("﻿"):
        content = content[1:]
    records = [r for r in csv.reader(io.StringIO(content, newline="")) if r]
    if not records:
        return []
    header, out = records[0], []
    for no, cells in enumerate(records[1:], start=1):
        row = {"file_name": file_name, "record_no": no}
        for name in HISTORY_COLUMNS:
            if name not in header:
                row[name] = None
                continue
            idx = len(header) - 1 - header[::-1].index(name)
            row[name] = cells[idx] if idx < len(cells) else ""
        out.append(row)
    return out


# ---------------------------------------------------------------- history rows


EVENT_FIELDS = ["timestamp", "track_name", "artist_name", "album_name", "duration_ms", "platform", "event_time"]
#: Cells that name the same thing: the export file's, the short file's.
NAMED_CELLS = {
    "track_name": ("master_metadata_track_name", "track_name"),
    "artist_name": ("master_metadata_album_artist_name", "artist_name"),
    "album_name": ("master_metadata_album_album_name", "album_name"),
}


def first_filled(row: dict, names: tuple[str, ...], otherwise: str) -> str:
    """The first cell that has any text."""
    filled = [row[name] for name in names if row[name] not in (None, "")]
    return filled[0] if filled else otherwise


def canonicalize(row: dict, now: str = NOW):
    """(event dict, None) for an accepted row, (None, bad_value) for a rejected one."""
    played = first_filled(row, ("ms_played", "duration_ms"), "0")
    if py_int(played) is None:
        return None, played
    event = dict.fromkeys(EVENT_FIELDS)
    event |= {"duration_ms": py_int(played), "event_time": now}
    event["timestamp"] = first_filled(row, ("ts", "timestamp"), now)
    event["platform"] = "unknown" if row["platform"] is None else row["platform"]
    for field, (export, short) in NAMED_CELLS.items():
        # An empty short cell is a name as well; only a file without that column has none.
        unnamed = "Unknown" if row[short] is None else row[short]
        event[field] = first_filled(row, (export,), unnamed)
    return event, None


# ---------------------------------------------------------------- messages


def decode(value):
    """(object, None) for a valid JSON object value, else (None, reason)."""
    if value is None:
        return None, "null_value"
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return None, "bad_utf8"
    try:
        obj = json.loads(text)
    except ValueError:
        return None, "bad_json"
    if not isinstance(obj, dict):
        return None, "not_object"
    return obj, None


def json_text(member):
    """Text and null as they are, anything else as compact JSON."""
    if isinstance(member, str) or member is None:
        return member
    return json.dumps(member, ensure_ascii=False, separators=(",", ":"))


def whole_number(member):
    """The integer that a JSON value stands for, or None."""
    match member:
        case list() | dict() | None:
            return None
        case float() if not math.isfinite(member):
            return None
        case _:
            return py_int(member)


ABSENT = object()


def counts_as_missing(member) -> bool:
    return member is ABSENT or member is None or member in (False, 0, "") or member == [] or member == {}


def normalize(obj: dict):
    """Normalized event dict, or None when the duration cannot be read."""
    member = {name: obj.get(name, ABSENT) for name in (*HISTORY_COLUMNS, "event_time")}
    useful = lambda *names: [member[name] for name in names if not counts_as_missing(member[name])]
    event = {"duration_ms": 0}
    for played in useful("ms_played", "duration_ms")[:1]:
        event["duration_ms"] = whole_number(played)
    if event["duration_ms"] is None:
        return None
    for field in ("artist_name", "track_name"):
        export, short = NAMED_CELLS[field]
        usual = "Unknown" if member[short] is ABSENT else member[short]
        event[field] = json_text([*useful(export), usual][0])
    last = None if member["timestamp"] is ABSENT else member["timestamp"]
    event["event_time"] = json_text([*useful("ts", "event_time"), last][0])
    event["platform"] = "web" if member["platform"] is ABSENT else json_text(member["platform"])
    return event


def extract(obj: dict):
    """(artist, duration) for the window path, or None when dropped."""
    duration = whole_number(obj["duration_ms"]) if "duration_ms" in obj else 0
    artist = json_text(obj["artist_name"]) if "artist_name" in obj else "Unknown"
    return None if duration is None else (artist, duration)


# ---------------------------------------------------------------- time labels

_EXT = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2})(?::(\d{2})(?::(\d{2})(?:[.,]\d{1,6})?)?)?"
    r"(Z|[+-](\d{2})(?::(\d{2})(?::\d{2}(?:[.,]\d{1,6})?)?)?)?)?"
)
_BASIC = re.compile(
    r"(\d{4})(\d{2})(\d{2})(?:[T ](\d{2})(?:(\d{2})(?:(\d{2})(?:[.,]\d{1,6})?)?)?"
    r"(Z|[+-](\d{2})(?:(\d{2})(?:\d{2}(?:[.,]\d{1,6})?)?)?)?)?"
)


def hour_label(text):
    if text is None:
        return None
    m = _EXT.fullmatch(text) or _BASIC.fullmatch(text)
    if not m or not text.isascii():
        return None
    y, mo, d, h, mi, s, off, oh, om = m.groups()
    try:
        date(int(y), int(mo), int(d))
    except ValueError:
        return None
    if (h and int(h) > 23) or (mi and int(mi) > 59) or (s and int(s) > 59):
        return None
    if off and off != "Z" and (int(oh) > 23 or (om and int(om) > 59)):
        return None
    return f"{y}-{mo}-{d} {h or '00'}:00"


def minutes(ms):
    return round(ms / 60000, 2)


def hours(ms):
    return round(ms / 3_600_000, 2)


def report_line(artist, total_ms):
    """Three labelled cells, the name to the left and both numbers to the right of theirs."""
    cells = {
        "🎵 Artist: ": ("null" if artist is None else artist).ljust(40),
        "Total ms: ": format(total_ms, ",").rjust(10),
        "Minutes: ": format(total_ms / 60_000, ".1f").rjust(6),
    }
    return " | ".join(label + cell for label, cell in cells.items())
