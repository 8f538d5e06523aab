"""Byte-pair encoding of whole texts, and decoding back to text.

Texts are cut into pieces (words with their leading space, numbers, runs of
symbols or white space) with array operations over many texts at once. Each
distinct piece is then merged once: a segment tree over its adjacent pairs has
the leftmost pair of the lowest rank at its root. Merging that pair changes
three leaves, and each change moves up the tree in logarithmic time.

The vocabulary comes from a ``tokenizer.json`` file of the public ``tokenizers``
format, read by each worker from a path that all of them have.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import pre_tokenizers

from earshot.llm.words import WordRule, scramble, slices, span_hashes, text_bytes

NO_PAIR = 1 << 62
#: Encoded pieces that a worker keeps, twice: those in use, and those used before them. A piece takes some 200 bytes.
MOST_PIECES_KEPT = 1 << 18
BLOCK_BYTES = 1 << 20
UNKNOWN, LETTER, NUMBER, SPACE, SYMBOL = range(5)
#: Short forms that are split off behind an apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
EXACT = WordRule(np.ones(256, bool), scramble(np.arange(1, 257, dtype=np.uint64)))


def merge_pairs(symbols: list[int], ranks: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge the leftmost pair of the lowest rank until no pair has a rank.

    ``ranks`` has the rank of each mergeable pair and the symbol it becomes.
    """
    count = len(symbols)
    leaves = 1 << max(0, count - 2).bit_length()
    none = (NO_PAIR, 0, 0)
    tree = [none] * (2 * leaves)
    for i in range(count - 1):
        if pair := ranks.get((symbols[i], symbols[i + 1])):
            tree[leaves + i] = (pair[0], i, pair[1])
    for node in range(leaves - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def put(leaf: int, value: tuple[int, int, int]) -> None:
        node = leaves + leaf
        tree[node] = value
        while node > 1:
            node >>= 1
            least = min(tree[2 * node], tree[2 * node + 1])
            if tree[node] == least:
                return
            tree[node] = least

    before, after = list(range(-1, count - 1)), list(range(1, count + 1))
    while tree[1] is not none and tree[1][0] < NO_PAIR:
        _, left, merged = tree[1]
        right = after[left]
        symbols[left], symbols[right] = merged, -1
        follower = after[left] = after[right]
        if right < leaves:
            put(right, none)
        pair = None
        if follower < count:
            before[follower] = left
            pair = ranks.get((merged, symbols[follower]))
        put(left, (pair[0], left, pair[1]) if pair else none)
        if (leader := before[left]) >= 0:
            pair = ranks.get((symbols[leader], merged))
            put(leader, (pair[0], leader, pair[1]) if pair else none)
    return [x for x in symbols if x >= 0]


def byte_letters() -> dict[str, int]:
    """The letter by which vocabulary files write each byte: itself if it can be seen, else one from 256 on."""
    seen = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    unseen = [b for b in range(256) if b not in set(seen)]
    return {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(unseen)}


class BytePairCodec:
    """Encodes and decodes many texts at once under one vocabulary file.

    Only byte-level vocabularies without normalizer are read, and added tokens
    that are matched as they are written; others raise a ValueError.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        model, split = parts["model"], parts["pre_tokenizer"] or {}
        added = parts["added_tokens"]
        if model["type"] != "BPE" or split.get("type") != "ByteLevel" or split["add_prefix_space"] or parts["normalizer"]:
            raise ValueError(f"{path} isn't a byte-level BPE vocabulary without normalizer")
        if any(x["single_word"] or x["lstrip"] or x["rstrip"] for x in added):
            raise ValueError(f"{path} has added tokens that depend on the text around them")
        letters, vocabulary = byte_letters(), model["vocab"]
        merges = [x.split(" ") if isinstance(x, str) else x for x in model["merges"]]
        self.ranks = {
            (vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in reversed([*enumerate(merges)])
        }
        self.byte_ids = [0] * 256
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocabulary[letter]
        spelled = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items()}
        self.added = {x["content"].encode(): x["id"] for x in added}
        spelled |= {i: token for token, i in self.added.items()}
        self.added_pattern = re.compile(b"|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or b"(?!)")
        tokens = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_bounds = np.concatenate([[0], np.cumsum([len(x) for x in tokens])])
        self.classes = np.zeros(0x110000, np.uint8)
        self.library_split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        self.pieces: dict[int, bytes] = {}
        self.older_pieces: dict[int, bytes] = {}

    def _classify(self, letters: np.ndarray) -> None:
        """Learn the classes of new characters from how the tokenizer library splits them from others."""
        for code in np.unique(letters).tolist():
            joins = lambda text: len(self.library_split.pre_tokenize_str(text)) == 1
            letter = chr(code)
            self.classes[code] = (
                LETTER if joins("a" + letter) else NUMBER if joins("1" + letter) else SYMBOL if joins("!" + letter) else SPACE
            )

    def piece_starts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """First byte of each piece of the texts between ``bounds``."""
        codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        if not len(codes):
            return np.empty(0, np.int64)
        at = np.flatnonzero((data & 0xC0) != 0x80)
        kinds = self.classes[codes]
        if (new := kinds == UNKNOWN).any():
            self._classify(codes[new])
            kinds = self.classes[codes]
        firsts = np.zeros(len(codes) + 1, bool)
        firsts[np.searchsorted(at, bounds)] = True
        runs = firsts[:-1].copy()
        runs[1:] |= kinds[1:] != kinds[:-1]
        blank, space = codes == ord(" "), kinds == SPACE
        starts = runs.copy()
        # A blank belongs to what follows it; of several white spaces, the last one stands apart from the others.
        starts[1:] &= firsts[1:-1] | space[1:] | ~blank[:-1]
        starts[:-1] |= space[:-1] & ~space[1:] & ~firsts[1:-1]
        for i in np.flatnonzero((codes == ord("'")) & starts[: len(codes)]).tolist():
            for short in CONTRACTIONS:
                end = i + 1 + len(short)
                if codes[i + 1 : end].tolist() == [*map(ord, short)] and not firsts[i + 1 : end].any():
                    starts[i + 1] = False
                    if end < len(codes):
                        starts[end] = True
        return at[starts]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids in a row, and where those of each text begin and the last end."""
        data, bounds = text_bytes(column)
        whole = data.tobytes()
        special: dict[int, int] = {}
        cuts = [bounds]
        if self.added_pattern.search(whole):
            for begin, end in zip(bounds.tolist(), bounds[1:].tolist(), strict=False):
                for found in self.added_pattern.finditer(whole, begin, end):
                    special[found.start()] = self.added[found.group()]
                    cuts.append(np.array(found.span()))
        edges = np.unique(np.concatenate(cuts))
        starts = self.piece_starts(data, edges)
        if special:  # an added token is one piece
            inside = np.zeros(len(data), bool)
            for begin in special:
                inside[begin + 1 : begin + len(self.token(special[begin]))] = True
            starts = starts[~inside[starts]]
        ends = np.append(starts[1:], len(data))[: len(starts)]
        distinct, example, which = np.unique(
            span_hashes(data, starts, ends, EXACT), return_index=True, return_inverse=True
        )
        found = []
        if len(self.pieces) > MOST_PIECES_KEPT:  # pieces in use move on to the new dictionary
            self.older_pieces, self.pieces = self.pieces, {}
        for key, begin, end in zip(distinct.tolist(), starts[example].tolist(), ends[example].tolist(), strict=True):
            ids = self.pieces.get(key)
            if ids is None:
                ids = self.older_pieces.get(key)
                if ids is None:
                    token = special.get(begin)
                    symbols = [self.byte_ids[b] for b in whole[begin:end]]
                    ids = np.array([token] if token is not None else merge_pairs(symbols, self.ranks), np.int32).tobytes()
                self.pieces[key] = ids
            found.append(ids)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        flat = np.frombuffer(b"".join(found), np.int32)
        ids = gather(flat, np.concatenate([[0], np.cumsum(sizes)]), which)
        upto = np.concatenate([[0], np.cumsum(sizes[which])])
        return ids, upto[np.searchsorted(starts, bounds)]

    def token(self, i: int) -> bytes:
        return self.token_bytes[self.token_bounds[i] : self.token_bounds[i + 1]].tobytes()

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids. Bytes that are no UTF-8 become U+FFFD."""
        return gather(self.token_bytes, self.token_bounds, ids).tobytes().decode("utf-8", "replace")


def gather(values: np.ndarray, bounds: np.ndarray, which: np.ndarray) -> np.ndarray:
    """The groups ``which`` of ``values``, one after another; group ``i`` lies from ``bounds[i]`` to ``bounds[i + 1]``."""
    sizes = (bounds[1:] - bounds[:-1])[which]
    ends = np.cumsum(sizes)
    return values[np.repeat(bounds[which] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


@lru_cache(maxsize=2)
def codec(path: str) -> BytePairCodec:
    return BytePairCodec(path)


def _encode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, end in slices(batch.column(1), BLOCK_BYTES):
            part = batch.slice(begin, end - begin)
            ids, bounds = codec(path).encode(part.column(1))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([part.column(0), lists], ["id", "ids"])


def _token_lists(column: pa.ListArray) -> Iterator[np.ndarray]:
    values, bounds = column.values.to_numpy(), column.offsets.to_numpy().tolist()
    yield from (values[a:b] for a, b in zip(bounds, bounds[1:], strict=False))


def _decode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin in range(0, len(batch), 1000):
            part = batch.slice(begin, 1000)
            texts = [codec(path).decode(ids) for ids in _token_lists(part.column(1))]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["id", "ids", "text"])


def encode_texts(documents: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column`` and the token ``ids`` of each text under the vocabulary file at path ``vocabulary``.

    No tokens are put around a text; added tokens that a text contains are
    encoded as such. Null texts count as empty and have no ids. Every row is
    encoded by itself, so ids may be null or repeat.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    return (
        documents.select(documents[id_column].alias("id"), documents[text_column].alias("text"))
        .mapInArrow(partial(_encode, path=vocabulary), f"id {kind}, ids array<int>")
        .withColumnRenamed("id", id_column)
    )


def decode_texts(encoded: DataFrame, vocabulary: str, id_column: str = "doc_id") -> DataFrame:
    """Adds the ``text`` of the token lists that ``encode_texts`` returns."""
    kind = encoded.schema[id_column].dataType.simpleString()
    return (
        encoded.select(encoded[id_column].alias("id"), "ids")
        .mapInArrow(partial(_decode, path=vocabulary), f"id {kind}, ids array<int>, text string")
        .withColumnRenamed("id", id_column)
    )


def encode_and_decode(documents: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ``ids`` of each text and the ``text`` that they decode to, in one pass with one copy of the vocabulary."""
    kind = documents.schema[id_column].dataType.simpleString()

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _decode(_encode(batches, vocabulary), vocabulary)

    return (
        documents.select(documents[id_column].alias("id"), documents[text_column].alias("text"))
        .mapInArrow(both, f"id {kind}, ids array<int>, text string")
        .withColumnRenamed("id", id_column)
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = [*_token_lists(batch.column(1))]
        packed = [hashlib.sha256(x.astype("<u4")).hexdigest() for x in lists]
        texts = [hashlib.sha256(x.as_py().encode()).hexdigest() for x in batch.column(2)]
        columns = [batch.column(0), pa.array(map(len, lists), pa.int64()), pa.array(packed), pa.array(texts)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def round_trip(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Token count of each document, with SHA-256 digests of its ids (little-endian, 32 bits) and of the decoded text."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _digests(_decode(_encode(batches, vocabulary), vocabulary))

    return documents.select("doc_id", "text").mapInArrow(
        digests, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def encoded_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of the encoded and decoded table ``documents``.

    ``vocabulary`` defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    return round_trip(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary or default_vocabulary())


def default_vocabulary() -> str:
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
