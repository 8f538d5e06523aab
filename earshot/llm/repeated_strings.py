"""Removes byte strings that occur more than once in a corpus, wherever they lie.

Every place of every text begins a suffix, and two suffixes that agree in their
first ``length`` bytes hold a repeated string. The suffixes are sorted that
deep only, by radix passes from the most significant digit on. After each pass
a suffix that is alone in its group is done, so that few reach the last one:

1. The first digit is a string of ``length // 2`` bytes: of all such strings in
   the first ``length`` bytes of a suffix, the one with the least hash. Equal
   beginnings have the same one at the same place. Neighbouring suffixes mostly
   share it, so one entry stands for some fifty of them. A group in which all
   entries have the same surroundings is done, too: all its suffixes repeat.
2. The suffixes of the other groups are told apart by the hash of all their
   ``length`` bytes. Groups of equal suffixes are the repeated strings.

Texts are dealt out to parts of some megabytes. A part sends each digit on once
or twice however often it has it, packed into one row for each range of hashes,
and gets an answer for each range. A passage that a third of all texts quote
costs a few bytes for each part, not for each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.words import scramble

LENGTH = 200
#: Text in a part. With tens of terabytes, larger parts keep the number of packed rows down.
PART_BYTES = 1 << 23
PARTS_PER_RANGE = 4
BLOCK_BITS = 17
_BASE = 0x9E3779B97F4A7C15
_CODES = scramble((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(_BASE))
ALL_REPEAT, SOME_REPEAT = 1, 2


def _powers(base: int) -> np.ndarray:
    steps = np.full((1 << BLOCK_BITS) + 1, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWERS, _INVERSES = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


class Runs(NamedTuple):
    """Neighbouring suffixes that share their first digit.

    ``digits`` and ``around`` hash the digit and all bytes that the run's
    suffixes have in their first ``length``. ``starts`` and ``sizes`` count in bytes.
    """

    digits: np.ndarray
    around: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


class Hashes:
    """Hashes of the strings in one block of bytes, from running sums."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * _POWERS[: len(data)], out=self.sums[1:])

    def at(self, starts: np.ndarray, length: int) -> np.ndarray:
        return scramble((self.sums[starts + length] - self.sums[starts]) * _INVERSES[starts])

    def everywhere(self, length: int) -> np.ndarray:
        count = len(self.sums) - length
        return scramble((self.sums[length:] - self.sums[:count]) * _INVERSES[:count])


def least_in_reach(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each value and the ``width - 1`` after it."""
    least, reach = values, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    count = len(values) - width + 1
    return np.minimum(least[:count], least[width - reach : width - reach + count])


def _blocks(data: np.ndarray, length: int) -> Iterator[tuple[int, Hashes]]:
    """Blocks that overlap, so that each string of ``length`` bytes lies in one of them."""
    step = (1 << BLOCK_BITS) - length
    for begin in range(0, max(len(data) - length + 1, 0), step):
        yield begin, Hashes(data[begin : begin + step + length - 1])


def find_runs(data: np.ndarray, bounds: np.ndarray, length: int) -> Runs:
    """The runs of suffixes of the texts between ``bounds`` that have ``length`` bytes or more."""
    digit, places = length // 2, np.uint64((1 << BLOCK_BITS) - 1)
    found = []
    for begin, hashes in _blocks(data, length):
        digits = hashes.everywhere(digit)
        # The leftmost of the least: the place takes the lowest bits.
        ranked = (digits & ~places) | np.arange(len(digits), dtype=np.uint64)
        anchors = (least_in_reach(ranked, length - digit + 1) & places).astype(np.int64)
        whole = np.ones(len(anchors), bool)  # doesn't reach into the next text
        first = np.searchsorted(bounds, begin, "right")
        for end in (bounds[first : np.searchsorted(bounds, begin + len(anchors) + length)] - begin).tolist():
            whole[max(end - length + 1, 0) : max(end, 0)] = False
        edges = np.flatnonzero((anchors[1:] != anchors[:-1]) | (whole[1:] != whole[:-1])) + 1
        starts = np.concatenate([[0], edges])
        lasts = np.append(edges, len(anchors)) - 1
        starts, lasts = starts[whole[starts]], lasts[whole[starts]]
        places_within = (anchors[starts] - starts).astype(np.uint64) * np.uint64(length) + (lasts - starts).astype(np.uint64)
        around = scramble(hashes.at(starts, length) + scramble(hashes.at(lasts, length) + places_within))
        # The least hashes are small numbers; spread evenly again, they fill all ranges alike.
        found.append(Runs(scramble(digits[anchors[starts]]), around, starts + begin, lasts - starts + 1))
    if not found:
        return Runs(*(np.empty(0, kind) for kind in (np.uint64, np.uint64, np.int64, np.int64)))
    return Runs(*map(np.concatenate, zip(*found, strict=True)))


def each_start(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All suffixes of some runs."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def hash_strings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the strings of ``length`` bytes that begin at ``starts``, which ascend."""
    out = np.empty(len(starts), np.uint64)
    step, at = (1 << BLOCK_BITS) - length, 0
    while at < len(starts):
        begin = int(starts[at])
        upto = int(np.searchsorted(starts, begin + step))
        out[at:upto] = Hashes(data[begin : begin + step + length]).at(starts[at:upto] - begin, length)
        at = upto
    return out


def _text_bytes(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    texts = pa.concat_arrays(column.cast(pa.large_binary()).chunks) if column.num_chunks else pa.array([], pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def _range_edges(keys: np.ndarray, ranges: int) -> list[int]:
    """Where sorted keys pass from one of ``ranges`` equal ranges to the next."""
    marks = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)
    return [0, *np.searchsorted(keys, marks).tolist(), len(keys)]


_REQUEST = "hash_range int, part int, digits binary"
_ANSWER = "part int, hash_range int, kind int, found binary"


def _requests(part: int, edges: list[int], values: np.ndarray) -> pa.Table:
    rows = [(i, values[a:b].tobytes()) for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False)) if b > a]
    return pa.table(
        {
            "hash_range": pa.array([i for i, _ in rows], pa.int32()),
            "part": pa.array([part] * len(rows), pa.int32()),
            "digits": pa.array([x for _, x in rows], pa.binary()),
        }
    )


def _answers(rows: list[tuple[int, int, int, bytes]]) -> pa.Table:
    names, kinds = ("part", "hash_range", "kind", "found"), (pa.int32(), pa.int32(), pa.int32(), pa.binary())
    return pa.table({n: pa.array([row[i] for row in rows], t) for i, (n, t) in enumerate(zip(names, kinds, strict=True))})


def _first_digits(texts: pa.Table, length: int, ranges: int) -> pa.Table:
    """Each first digit of a part with its surroundings; two entries if it has several, the least and the greatest."""
    part = texts.column("part")[0].as_py()
    runs = find_runs(*_text_bytes(texts.column("text")), length)
    order = np.lexsort((runs.around, runs.digits))
    digits, around = runs.digits[order], runs.around[order]
    new = np.concatenate([[True], digits[1:] != digits[:-1]]) if len(digits) else np.empty(0, bool)
    outer = new | np.append(new[1:], True)[: len(new)]
    entries = np.stack([digits[outer], around[outer]], axis=1)
    return _requests(part, _range_edges(entries[:, 0], ranges), entries)


def _group_first_digits(requests: pa.Table) -> pa.Table:
    """Tell each part which of its first digits are in groups of several suffixes."""
    sent = [np.frombuffer(x, np.uint64).reshape(-1, 2) for x in requests.column("digits").to_pylist()]
    entries = np.concatenate(sent)
    order = np.lexsort((entries[:, 1], entries[:, 0]))
    digits, around = entries[order, 0], entries[order, 1]
    first = np.flatnonzero(np.concatenate([[True], digits[1:] != digits[:-1]]))
    last = np.append(first[1:], len(digits)) - 1
    kinds = np.where(first == last, 0, np.where(around[first] == around[last], ALL_REPEAT, SOME_REPEAT))
    answers, different = [], digits[first]
    parts, here = requests.column("part").to_pylist(), requests.column("hash_range")[0].as_py()
    for part, own in zip(parts, sent, strict=True):
        own = np.unique(own[:, 0])
        kind = kinds[np.searchsorted(different, own)]
        answers += [(part, here, k, own[kind == k].tobytes()) for k in (ALL_REPEAT, SOME_REPEAT) if (kind == k).any()]
    return _answers(answers)


def _undecided(data: np.ndarray, runs: Runs, answers: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs that repeat as a whole, and the suffixes of undecided runs with the hashes of their first bytes."""
    found = {kind: [np.empty(0, np.uint64)] for kind in (ALL_REPEAT, SOME_REPEAT)}
    for kind, packed in zip(answers.column("kind").to_pylist(), answers.column("found").to_pylist(), strict=True):
        if kind in found:
            found[kind].append(np.frombuffer(packed, np.uint64))
    repeats, some = (np.isin(runs.digits, np.concatenate(x)) for x in found.values())
    starts = each_start(runs.starts[some], runs.sizes[some])
    return repeats, starts, hash_strings(data, starts, length)


def _whole_strings(key: tuple, texts: pa.Table, answers: pa.Table, length: int, ranges: int) -> pa.Table:
    """Each different string among the undecided suffixes of a part."""
    if not len(texts):
        return _requests(0, [0, 0], np.empty(0))
    data, bounds = _text_bytes(texts.column("text"))
    strings = np.unique(_undecided(data, find_runs(data, bounds, length), answers, length)[2])
    return _requests(key[0].as_py(), _range_edges(strings, ranges), strings)


def _group_strings(requests: pa.Table) -> pa.Table:
    """Tell each part, bit by bit, which of its strings another part has, too."""
    sent = [np.frombuffer(x, np.uint64) for x in requests.column("digits").to_pylist()]
    strings, counts = np.unique(np.concatenate(sent), return_counts=True)
    repeated = counts > 1
    here = requests.column("hash_range")[0].as_py()
    parts = requests.column("part").to_pylist()
    bits = (np.packbits(repeated[np.searchsorted(strings, own)]).tobytes() for own in sent)
    return _answers([(part, here, 0, found) for part, found in zip(parts, bits, strict=True)])


def _remove(key: tuple, texts: pa.Table, answers: pa.Table, length: int, ranges: int) -> pa.Table:
    """The texts of a part without the strings that repeat."""
    data, bounds = _text_bytes(texts.column("text"))
    runs = find_runs(data, bounds, length)
    repeats, undecided, hashes = _undecided(data, runs, answers, length)
    strings, which, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    repeated, edges = counts > 1, _range_edges(strings, ranges)
    rows = zip(*(answers.column(x).to_pylist() for x in ("kind", "hash_range", "found")), strict=True)
    for kind, i, packed in rows:
        if kind == 0:
            own = slice(edges[i], edges[i + 1])
            bits = np.unpackbits(np.frombuffer(packed, np.uint8), count=edges[i + 1] - edges[i])
            repeated[own] |= bits.astype(bool)
    starts = np.sort(np.concatenate([each_start(runs.starts[repeats], runs.sizes[repeats]), undecided[repeated[which]]]))
    text_of = np.searchsorted(bounds, starts, "right") - 1
    new = np.flatnonzero(np.concatenate([[True], (np.diff(starts) > length) | (np.diff(text_of) > 0)])) if len(starts) else starts
    begins, ends = starts[new], starts[np.append(new[1:], len(starts))[: len(new)] - 1] + length
    owner = text_of[new]
    keep = np.ones(len(data), bool)
    for begin, end in zip(begins.tolist(), ends.tolist(), strict=True):
        keep[begin:end] = False
    removed = np.bincount(owner, weights=ends - begins, minlength=len(texts)).astype(np.int64)
    upto = np.concatenate([[0], np.cumsum(np.diff(bounds) - removed)])
    kept = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(texts), [None, pa.py_buffer(upto), pa.py_buffer(data[keep])]
    )
    spans = pa.StructArray.from_arrays([pa.array(x - bounds[owner], pa.int64()) for x in (begins, ends)], ["begin", "end"])
    first_span = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.table(
        {
            "id": texts.column("id"),
            "n_bytes": np.diff(bounds),
            "removed": pa.ListArray.from_arrays(pa.array(first_span), spans),
            "kept": kept.cast(pa.binary()),
        }
    )


def remove_repeated_strings(
    documents: DataFrame,
    length: int = LENGTH,
    id_column: str = "doc_id",
    text_column: str = "text",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Each text without the bytes of all strings of ``length`` bytes that also begin anywhere else.

    Texts count as UTF-8. Strings may overlap, lie in the same text, and are
    judged on the texts as given. Returns one row per row of ``documents``:
    ``id_column``, ``n_bytes``, ``removed`` (runs of removed bytes, as ``begin``
    and ``end``) and ``kept`` (the other bytes, which may begin or end within a
    character). Null texts are empty, and shorter ones than ``length`` stay
    whole. Ids may be null or repeat; a repeated row is a repeated text. Strings
    count as equal if 64-bit hashes of them are.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    rows = documents.select(documents[id_column].alias("id"), documents[text_column].cast("string").cast("binary").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // part_bytes + 1
    ranges = parts // PARTS_PER_RANGE + 1
    options = {"length": length, "ranges": ranges}

    texts = rows.select(
        F.pmod(F.xxhash64("id", "text"), F.lit(parts)).cast("int").alias("part"), "id", F.coalesce("text", F.lit(b"")).alias("text")
    )
    by_part = texts.groupBy("part")

    def first(table: pa.Table) -> pa.Table:
        return _first_digits(table, **options)

    def second(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        return _whole_strings(key, left, right, **options)

    def last(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        return _remove(key, left, right, **options)

    digits = by_part.applyInArrow(first, _REQUEST).groupBy("hash_range").applyInArrow(_group_first_digits, _ANSWER)
    strings = by_part.cogroup(digits.groupBy("part")).applyInArrow(second, _REQUEST)
    answers = digits.unionByName(strings.groupBy("hash_range").applyInArrow(_group_strings, _ANSWER))
    schema = f"id {kind}, n_bytes long, removed array<struct<begin:long,end:long>>, kept binary"
    return by_part.cogroup(answers.groupBy("part")).applyInArrow(last, schema).withColumnRenamed("id", id_column)


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each text of the table ``documents``, as a SHA-256 digest, and how much was removed."""
    left = remove_repeated_strings(spark.read.parquet(f"{folder}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["begin"])
    return left.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
