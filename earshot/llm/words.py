"""Words of many texts at once, found and hashed on the UTF-8 bytes of an Arrow column.

All separators used here are ASCII, and no byte of a longer UTF-8 sequence is
ASCII, so words can be cut without decoding. A word is named by a 64-bit hash
of its bytes, with the letters A-Z folded to a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_MODULUS = 1 << 64


class WordRule(NamedTuple):
    """Which bytes belong to words, and the 64-bit code of each byte."""

    inside: np.ndarray
    codes: np.ndarray


class Words(NamedTuple):
    """Words of several texts: text ``i`` holds the words ``bounds[i]`` up to ``bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values, one to one."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_rule(separators: bytes) -> WordRule:
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    folded = np.arange(256, dtype=np.uint64)
    folded[ord("A") : ord("Z") + 1] += np.uint64(32)
    return WordRule(inside, scramble((folded + np.uint64(1)) * np.uint64(_BASE)))


#: Words are runs of anything but ASCII white space.
BLANK_SEPARATED = word_rule(b" \t\n\v\f\r")
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = word_rule(bytes(b for b in range(128) if not chr(b).isalnum()))


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWERS = _powers(_BASE, BLOCK_BYTES)
_INVERSES = _powers(pow(_BASE, -1, _MODULUS), BLOCK_BYTES)


def slices(column: pa.Array, most_bytes: int = 1 << 22) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column that hold about ``most_bytes`` each, one row at least."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    blocks = np.cumsum(sizes, dtype=np.int64) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(column)]
    yield from ((a, b) for a, b in zip(cuts, cuts[1:], strict=False) if b > a)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins and the last ends. Null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_spans(data: np.ndarray, bounds: np.ndarray, rule: WordRule) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word, and the byte after its last. Words end where their text ends."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    inside = rule.inside[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    full = bounds[:-1] < bounds[1:]
    firsts, lasts = bounds[:-1][full], bounds[1:][full] - 1
    begins[firsts] = inside[firsts]
    ends[lasts] = inside[lasts]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rule: WordRule) -> np.ndarray:
    """A polynomial hash of each span, from running sums over blocks of whole spans."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = int(starts[at])
        upto = max(at + 1, int(np.searchsorted(ends, low + BLOCK_BYTES - 1, "right")))
        high = int(ends[upto - 1])
        powers, inverses = _POWERS, _INVERSES
        if high - low >= BLOCK_BYTES:  # a single word longer than a block
            powers = _powers(_BASE, high - low + 1)
            inverses = powers[:1]
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(rule.codes[data[low:high]] * powers[: high - low], out=sums[1:])
        begin = starts[at:upto] - low
        out[at:upto] = (sums[ends[at:upto] - low] - sums[begin]) * inverses[begin]
        at = upto
    return scramble(out)


def hashed_words(column: pa.Array, rule: WordRule) -> Words:
    data, bounds = text_bytes(column)
    starts, ends = word_spans(data, bounds, rule)
    return Words(span_hashes(data, starts, ends, rule), np.searchsorted(starts, bounds))
