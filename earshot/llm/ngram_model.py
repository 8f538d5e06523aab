"""Log probability of texts under a bigram model with interpolated modified Kneser-Ney smoothing.

The model is counted in Spark and kept as sorted arrays in the shared folder,
which the workers memory-map to score texts:

1. Words are counted and numbered in the order of their hashes.
2. Pairs of neighbouring words are counted as pairs of these numbers.
3. Discounts follow from how many pairs occur once, twice, three and four
   times. Each word gets the discounts taken from the pairs it begins, and the
   number of different words it follows.

Every step adds up counts in numpy before the shuffle and sends them on as
packed arrays, one row for each range of keys. Ranges grow in number with the
corpus, not in size, and hold even shares of the keys however often one word
occurs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.shared_files import new_folder, open_array, write_array
from earshot.llm.words import BLANK_SEPARATED, hashed_words, scramble, slices

#: Stands for the end of a text, and for what comes before its first word.
END = np.uint64(0x5851F42D4C957F2D)
PAIRS_PER_RANGE = 4_000_000
MOST_KEYS_HELD = 2_000_000
HELD_OUT_SHARE, HELD_OUT_REST = 7, 2
PACKED = "part int, keys binary, counts binary"


class Tokens(NamedTuple):
    """Words of several texts with an end behind each text."""

    hashes: np.ndarray
    bounds: np.ndarray


def tokens_of(texts: pa.Array) -> Tokens:
    words = hashed_words(texts, BLANK_SEPARATED)
    hashes = np.insert(words.hashes, words.bounds[1:], END)
    return Tokens(hashes, words.bounds + np.arange(len(words.bounds)))


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts[order], first)


def even_range(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The part of each hash, if all 64-bit values are cut into equal ranges."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)


def packed(keys: np.ndarray, counts: np.ndarray, part: np.ndarray) -> pa.RecordBatch:
    """One row for each part, with its keys and counts as bytes."""
    order = np.argsort(part, kind="stable")
    keys, counts, part = keys[order], counts[order], part[order]
    edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1)).tolist() if len(part) else []
    cuts, pieces = edges[:-1], [slice(a, b) for a, b in zip(edges, edges[1:], strict=False)]
    columns = [pa.array([x[p].tobytes() for p in pieces], pa.binary()) for x in (keys, counts)]
    return pa.RecordBatch.from_arrays([pa.array(part[cuts], pa.int32()), *columns], ["part", "keys", "counts"])


def unpacked(table: pa.Table, dtype: type, count_type: type) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of a part, and the sums over all its rows."""
    read = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
    return table.column("part")[0].as_py(), *summed(read("keys", dtype), read("counts", count_type))


class Vocabulary:
    """Words numbered in the order of their hashes, in files for equal ranges of hashes."""

    def __init__(self, folder: str, sizes: list[int], tokens: int) -> None:
        self.folder, self.sizes, self.tokens = folder, sizes, tokens
        self.first = np.concatenate([[0], np.cumsum(sizes)])

    def __len__(self) -> int:
        return int(self.first[-1])

    def array(self, name: str, part: int, dtype: type) -> np.ndarray:
        return open_array(f"{self.folder}/{name}-{part}", dtype)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, or -1."""
        distinct, which = np.unique(hashes, return_inverse=True)
        found = np.full(len(distinct), -1)
        parts = even_range(distinct, len(self.sizes))
        for part in np.unique(parts).tolist():
            if self.sizes[part]:
                here = np.flatnonzero(parts == part)
                known = self.array("words", part, np.uint64)
                at = np.minimum(np.searchsorted(known, distinct[here]), len(known) - 1)
                found[here] = np.where(known[at] == distinct[here], at + self.first[part], -1)
        return found[which]

    def look_up(self, name: str, numbers: np.ndarray, dtype: type) -> np.ndarray:
        """An entry of the arrays ``name`` for each number, 0 for -1."""
        distinct, which = np.unique(numbers, return_inverse=True)
        found = np.zeros(len(distinct), dtype)
        cuts = np.searchsorted(distinct, self.first)
        for part, (begin, end) in enumerate(zip(cuts.tolist(), cuts[1:].tolist(), strict=False)):
            if end > begin:
                found[begin:end] = self.array(name, part, dtype)[distinct[begin:end] - self.first[part]]
        return found[which]


def pair_keys(vocabulary: Vocabulary, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Number of each token and of the one before it. A text begins after an end."""
    numbers = vocabulary.numbers(tokens.hashes)
    before = np.roll(numbers, 1)
    if len(numbers):
        before[tokens.bounds[:-1]] = numbers[-1]
    return before, numbers


def _held(parts: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sums over as many arrays as fit the memory of a task."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for part in parts:
        held.append(part)
        if sum(len(x) for x, _ in held) > MOST_KEYS_HELD:
            held = [summed(*map(np.concatenate, zip(*held, strict=True)))]
            if len(held[0][0]) > MOST_KEYS_HELD // 2:
                yield held.pop()
    if held:
        yield summed(*map(np.concatenate, zip(*held, strict=True)))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    for batch in batches:
        for begin, end in slices(batch.column(0)):
            yield batch.column(0).slice(begin, end - begin)


def _count_words(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    counted = (np.unique(tokens_of(texts).hashes, return_counts=True) for texts in _texts(batches))
    for keys, counts in _held(counted):
        yield packed(keys, counts, even_range(keys, parts))


def _count_pairs(batches: Iterator[pa.RecordBatch], parts: int, vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    def counted() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for texts in _texts(batches):
            before, numbers = pair_keys(vocabulary, tokens_of(texts))
            keys, counts = np.unique(before.astype(np.uint64) << np.uint64(32) | numbers.astype(np.uint64), return_counts=True)
            yield keys, counts.astype(np.uint32)

    for keys, counts in _held(counted()):
        yield packed(keys, counts.astype(np.uint32), even_range(scramble(keys), parts))


def _store_words(table: pa.Table, folder: str) -> pa.Table:
    part, words, counts = unpacked(table, np.uint64, np.int64)
    write_array(f"{folder}/words-{part}", words)
    write_array(f"{folder}/counts-{part}", counts)
    return pa.table({"part": pa.array([part], pa.int32()), "size": [len(words)], "tokens": [int(counts.sum())]})


def _times_seen(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5].tolist()


def _store_pairs(table: pa.Table, folder: str) -> pa.Table:
    part, pairs, counts = unpacked(table, np.uint64, np.uint32)
    write_array(f"{folder}/pairs-{part}", pairs)
    write_array(f"{folder}/pair_counts-{part}", counts.astype(np.uint32))
    return pa.table({"part": pa.array([part], pa.int32()), "size": [len(pairs)], "seen": [_times_seen(counts)]})


def discounts(seen: list[int]) -> np.ndarray:
    """What modified Kneser-Ney smoothing takes from counts of 0, 1, 2 and 3 or more.

    Small corpora can lack one of the counts; half of each count is taken then.
    """
    if min(seen) == 0:
        return np.array([0, 0.5, 1, 1.5])
    once, twice, thrice, four = seen
    share = once / (once + 2 * twice)
    found = [1 - 2 * share * twice / once, 2 - 3 * share * thrice / twice, 3 - 4 * share * four / thrice]
    return np.array([0, *(min(max(x, 0.05), i + 0.95) for i, x in enumerate(found))])


class Model(NamedTuple):
    """A counted model. Its arrays lie in the folder of the vocabulary."""

    vocabulary: Vocabulary
    pair_parts: int
    discounts: np.ndarray
    pairs: int
    follow_discounts: np.ndarray
    spread: float

    def pair_counts(self, keys: np.ndarray) -> np.ndarray:
        found, parts = np.zeros(len(keys), np.uint32), even_range(scramble(keys), self.pair_parts)
        for part in np.unique(parts).tolist():
            here = np.flatnonzero(parts == part)
            known = open_array(f"{self.vocabulary.folder}/pairs-{part}", np.uint64)
            if len(known):
                at = np.minimum(np.searchsorted(known, keys[here]), len(known) - 1)
                counts = open_array(f"{self.vocabulary.folder}/pair_counts-{part}", np.uint32)[at]
                found[here] = np.where(known[at] == keys[here], counts, 0)
        return found

    def log_probabilities(self, before: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """log10 of the probability of each token after the one before it."""
        words = self.vocabulary
        if not self.pairs:
            return np.zeros(len(numbers))
        follows = words.look_up("follows", numbers, np.uint32)
        lower = (follows - self.follow_discounts[np.minimum(follows, 3)]) / self.pairs + self.spread / (len(words) + 1)
        both = np.flatnonzero((before >= 0) & (numbers >= 0))
        keys, which = np.unique(
            before[both].astype(np.uint64) << np.uint64(32) | numbers[both].astype(np.uint64), return_inverse=True
        )
        pairs = np.zeros(len(numbers), np.int64)
        pairs[both] = self.pair_counts(keys)[which]
        begun = np.maximum(words.look_up("counts", before, np.int64), 1)
        left = np.where(before >= 0, words.look_up("taken", before, np.float32) / begun, 1.0)
        return np.log10((pairs - self.discounts[np.minimum(pairs, 3)]) / begun + left * lower)


def _word_statistics(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, taken: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For stored pairs: what discounts take from the pairs of each first word, and how often each second word is one."""
    for batch in batches:
        for part in batch.column(0).to_pylist():
            pairs = open_array(f"{vocabulary.folder}/pairs-{part}", np.uint64)
            counts = open_array(f"{vocabulary.folder}/pair_counts-{part}", np.uint32)
            first, mass = summed((pairs >> np.uint64(32)).astype(np.uint32), taken[np.minimum(counts, 3)])
            second, follows = np.unique((pairs & np.uint64(0xFFFFFFFF)).astype(np.uint32), return_counts=True)
            for sign, keys, values in ((0, first, mass.astype(np.float32)), (1, second, follows.astype(np.float32))):
                where = np.searchsorted(vocabulary.first, keys, "right") - 1
                yield packed(keys, values, (2 * where + sign).astype(np.int32))


def _store_statistics(table: pa.Table, vocabulary: Vocabulary) -> pa.Table:
    part, keys, sums = unpacked(table, np.uint32, np.float32)
    part, sign = divmod(part, 2)
    values = np.zeros(vocabulary.sizes[part], np.uint32 if sign else np.float32)
    values[keys - vocabulary.first[part]] = sums
    write_array(f"{vocabulary.folder}/{'follows' if sign else 'taken'}-{part}", values)
    seen = _times_seen(values) if sign else [0] * 4
    more = int((values > 2).sum()) if sign else 0
    return pa.table({"seen": [seen], "more": [more]})


def train_model(texts: DataFrame, text_column: str = "text") -> Model:
    """Count a model over all texts. Null texts count as empty: they only have an end."""
    spark = texts.sparkSession
    folder = new_folder(spark, "ngrams")
    column = texts.select(texts[text_column].cast("string").alias("text"))
    parts = column.rdd.getNumPartitions() // 4 + 1

    def stored(rows: DataFrame, store: Callable[[pa.Table], pa.Table], schema: str) -> list:
        def put(table: pa.Table) -> pa.Table:
            return store(table)

        return rows.groupBy("part").applyInArrow(put, schema).collect()

    words = column.mapInArrow(partial(_count_words, parts=parts), PACKED)
    found = stored(words, partial(_store_words, folder=folder), "part int, size long, tokens long")
    sizes = {row.part: row.size for row in found}
    tokens = sum(row.tokens for row in found)
    vocabulary = Vocabulary(folder, [sizes.get(part, 0) for part in range(parts)], tokens)
    if len(vocabulary) >= 1 << 32:
        raise ValueError("The texts have more different words than 32 bits can number")

    parts = tokens // PAIRS_PER_RANGE + 1
    pairs = column.mapInArrow(partial(_count_pairs, parts=parts, vocabulary=vocabulary), PACKED)
    found = stored(pairs, partial(_store_pairs, folder=folder), "part int, size long, seen array<long>")
    there = {row.part for row in found}
    for part in set(range(parts)) - there:  # small corpora leave ranges empty
        write_array(f"{folder}/pairs-{part}", np.empty(0, np.uint64))
        write_array(f"{folder}/pair_counts-{part}", np.empty(0, np.uint32))
    taken = discounts(np.sum([row.seen for row in found] or [[0] * 4], axis=0).tolist())
    kinds = sum(row.size for row in found)

    tasks = spark.range(0, parts, 1, parts)
    rows = tasks.mapInArrow(partial(_word_statistics, vocabulary=vocabulary, taken=taken), PACKED)
    found = stored(rows, partial(_store_statistics, vocabulary=vocabulary), "seen array<long>, more long")
    seen = np.sum([row.seen for row in found] or [[0] * 4], axis=0).tolist()
    follow_taken = discounts(seen)
    spread = seen[0] * follow_taken[1] + seen[1] * follow_taken[2] + sum(row.more for row in found) * follow_taken[3]
    return Model(vocabulary, parts, taken, kinds, follow_taken, spread / max(kinds, 1))


def _score(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    words = model.vocabulary
    for batch in batches:
        for begin, end in slices(batch.column(1)):
            part = batch.slice(begin, end - begin)
            tokens = tokens_of(part.column(1))
            before, numbers = pair_keys(words, tokens)
            counts = words.look_up("counts", numbers, np.int64)
            total = lambda values, at=tokens.bounds[:-1]: np.add.reduceat(values, at)
            base = np.log10((counts + 1) / (words.tokens + len(words) + 1))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    pa.array(np.diff(tokens.bounds), pa.int64()),
                    pa.array(total((counts > 0).astype(np.int64)), pa.int64()),
                    pa.array(np.full(len(part), words.tokens), pa.int64()),
                    pa.array(total(base), pa.float64()),
                    pa.array(total(model.log_probabilities(before, numbers)), pa.float64()),
                ],
                ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )


def score_texts(documents: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log probability (base 10) of each text, one row per row of ``documents``.

    Tokens are words between ASCII white space, with A-Z folded to a-z, and an
    end. ``base_score`` is that of single words with one added to each count,
    and ``score`` that of the model. Null and blank texts only have an end. Ids
    may be null or repeat.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    columns = f"id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return (
        documents.select(documents[id_column].alias("id"), documents[text_column].cast("string").alias("text"))
        .mapInArrow(partial(_score, model=model), columns)
        .withColumnRenamed("id", id_column)
    )


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the table ``documents``. Every seventh document or so is held out from training."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    rest = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_SHARE
    held_out = F.coalesce(rest == HELD_OUT_REST, F.lit(False))
    scores = score_texts(documents, train_model(documents.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
