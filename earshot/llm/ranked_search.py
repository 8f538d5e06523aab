"""Ranks all documents for each text of a set of queries, by the words they share.

The index holds a Bloom signature of each document. Signatures lie in slices:
row ``i`` of a block has bit ``i`` of many documents, so that a word is looked
up in all of them by the intersection of a few rows. A word goes in once for each
level of how often it occurs (once, twice, three times, five times and so on).
Signatures can show words that aren't there, never hide one. Adding up the
weights of the words on each level therefore bounds a document's score from above.

1. Documents and words are counted, which gives the weights of the queries' words.
2. The documents with the highest bounds are scored exactly. The score that enough
   of them reach is one that the best documents can't fall short of.
3. All documents whose bound reaches it are scored exactly as well.

Queries are sent to the workers in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earshot.llm.words import ALPHANUMERIC, hashed_words, scramble, slices
from earshot.session import job_folder

BEST = 10
#: Documents with the highest bounds that are scored first, for each query.
SCORED_FIRST = 40
BLOCK_BYTES = 1 << 23
BLOCK_ROWS = 1 << 12
#: Text of the queries that is sent to the workers at a time.
QUERY_BYTES = 1 << 22
#: Up to so many documents to be scored are sent to all workers. More are joined by a shuffle.
MOST_BROADCAST = 1 << 18
BITS_PER_WORD, ROWS_PER_WORD = 8, 3
WORDS_AT_ONCE = 1 << 10
#: A word has level ``i`` if it occurs so often.
LEVELS = np.array([1, 2, *(2**i + 1 for i in range(1, 40))])
LENGTH_SHARE = 75
INDEX = "width int, keys binary, sizes binary, rows binary"


class Query(NamedTuple):
    """A query's different words by their number, and the weight of each times how often the query has it."""

    words: np.ndarray
    weights: np.ndarray


class Queries(NamedTuple):
    """A block of queries with the counts that scores depend on: documents with words, and words in all of them."""

    vocabulary: np.ndarray
    queries: list[Query]
    documents: int
    length: int


def length_factors(sizes: np.ndarray, documents: int, length: int) -> np.ndarray:
    """What the number of words of each document adds below the fraction of its score."""
    return np.array([100 - LENGTH_SHARE + LENGTH_SHARE * n * documents // max(length, 1) for n in sizes.tolist()], np.int64)


def saturated(times: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """What a word adds to a score for each unit of its weight, if it occurs so many times."""
    return 1_000_000_000 * times // np.maximum(1000 * times + 8 * factors, 1)


def row_numbers(words: np.ndarray, level: int, width: int) -> Iterator[np.ndarray]:
    """The rows of a signature of ``width`` bits that stand for words on a level. ``width`` is a power of two."""
    for i in range(ROWS_PER_WORD):
        yield (scramble(words + np.uint64(level * ROWS_PER_WORD + i + 1)) & np.uint64(width - 1)).astype(np.int64)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in blocks of bounded number and text, which is the second column."""
    for batch in batches:
        for begin, end in slices(batch.column(1), BLOCK_BYTES):
            for at in range(begin, end, BLOCK_ROWS):
                yield batch.slice(at, min(end - at, BLOCK_ROWS))


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signatures of documents, in blocks of equal width."""
    places = np.uint64(BLOCK_ROWS - 1)
    shift = np.uint64(BLOCK_ROWS.bit_length() - 1)
    for shard in _shards(batches):
        words = hashed_words(shard.column(1), ALPHANUMERIC)
        sizes = np.diff(words.bounds)
        keys = shard.column(0).to_numpy()
        text_of = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
        # Words of one document become neighbours: it takes the highest bits, and the word gives up its lowest.
        sorted_words = np.sort(text_of << np.uint64(64 - int(shift)) | words.hashes >> shift)
        first = np.flatnonzero(np.diff(sorted_words, prepend=~sorted_words[:1]))
        times = np.diff(first, append=len(sorted_words))
        entries = sorted_words[first]
        owner = (entries >> np.uint64(64 - int(shift)) & places).astype(np.int64)
        entries = entries << shift
        levels = np.searchsorted(LEVELS, times, "right")
        needed = BITS_PER_WORD * np.maximum(np.bincount(owner, levels, len(sizes)), 8)
        widths = 1 << np.ceil(np.log2(needed)).astype(np.int64)
        for width in np.unique(widths[sizes > 0]).tolist():
            members = np.flatnonzero((widths == width) & (sizes > 0))
            place = np.full(len(sizes), -1)
            place[members] = np.arange(len(members))
            own = place[owner] >= 0
            bits = np.zeros((width, len(members)), bool)
            level, hashes, often, at = 0, entries[own], times[own], place[owner[own]]
            while len(hashes):
                for row in row_numbers(hashes, level, width):
                    bits[row, at] = True
                level += 1
                more = often >= LEVELS[level]
                hashes, often, at = hashes[more], often[more], at[more]
            packed = [x.tobytes() for x in (keys[members], sizes[members].astype(np.int64), np.packbits(bits, axis=1))]
            columns = [pa.array([width], pa.int32()), *(pa.array([x], pa.binary()) for x in packed)]
            yield pa.RecordBatch.from_arrays(columns, ["width", "keys", "sizes", "rows"])


def _count(batches: Iterator[pa.RecordBatch], vocabulary: Broadcast) -> Iterator[pa.RecordBatch]:
    """In how many documents each query word occurs. -1 stands for any word, -2 for each word of each document."""
    known = vocabulary.value
    found, documents, length = np.zeros(len(known), np.int64), 0, 0
    for shard in _shards(batches):
        words = hashed_words(shard.column(1), ALPHANUMERIC)
        sizes = np.diff(words.bounds)
        documents, length = documents + int((sizes > 0).sum()), length + int(sizes.sum())
        numbers = _numbers(known, words.hashes)
        text_of = np.repeat(np.arange(len(sizes)), sizes)[numbers >= 0]
        pairs = np.unique(text_of * len(known) + numbers[numbers >= 0])
        found += np.bincount(pairs % max(len(known), 1), minlength=len(known))
    there = np.flatnonzero(found)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.append(there, [-1, -2]), pa.int64()), pa.array(np.append(found[there], [documents, length]), pa.int64())],
        ["word", "documents"],
    )


def _numbers(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The place of each word in a sorted vocabulary, or -1."""
    if not len(known):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at, -1)


class Block:
    """Signatures of some documents, looked up for one query after the other."""

    def __init__(self, queries: Queries, width: int, keys: bytes, sizes: bytes, rows: bytes) -> None:
        self.queries = queries
        self.keys, self.sizes = np.frombuffer(keys, np.int64), np.frombuffer(sizes, np.int64)
        self.rows = np.frombuffer(rows, np.uint8).reshape(width, -1)
        factors = length_factors(self.sizes, queries.documents, queries.length)
        levels = int(np.searchsorted(LEVELS, self.sizes.max(), "right"))
        added = [saturated(np.minimum(LEVELS[i + 1] - 1, self.sizes), factors) for i in range(levels)]
        #: What each level adds to the one before it, for each unit of a word's weight.
        self.added = [x - before for x, before in zip(added, [0, *added], strict=False)]

    def upper_bounds(self, query: Query, places: Callable[[int, int], list[np.ndarray]]) -> np.ndarray:
        """No document of the block has a higher score than this."""
        bounds = np.zeros(len(self.sizes), np.int64)
        for begin in range(0, len(query.words), WORDS_AT_ONCE):
            words = query.words[begin : begin + WORDS_AT_ONCE]
            weights = query.weights[begin : begin + WORDS_AT_ONCE].astype(np.float64)
            present = None
            for level, added in enumerate(self.added):
                looked_up = [self.rows[row[words]] for row in places(len(self.rows), level)]
                here = np.bitwise_and.reduce(looked_up if present is None else [present, *looked_up])
                some = here.any(axis=1)
                if not some.any():
                    break
                present, words, weights = here[some], words[some], weights[some]
                bounds += added * (weights @ np.unpackbits(present, axis=1, count=len(bounds))).astype(np.int64)
        return bounds


def _blocks(batches: Iterator[pa.RecordBatch], queries: Queries) -> Iterator[tuple[np.ndarray, Iterator[np.ndarray]]]:
    """The documents of each block, and their bounds for each query."""
    shift = np.uint64(BLOCK_ROWS.bit_length() - 1)
    words = queries.vocabulary >> shift << shift

    @lru_cache(maxsize=64)
    def places(width: int, level: int) -> list[np.ndarray]:
        return [*row_numbers(words, level, width)]

    for batch in batches:
        for packed in zip(*(x.to_pylist() for x in batch.columns), strict=True):
            block = Block(queries, *packed)
            yield block.keys, (block.upper_bounds(query, places) for query in queries.queries)


def _found(parts: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    numbers = np.repeat(np.array([i for i, _, _ in parts], np.int32), [len(keys) for _, keys, _ in parts])
    keys, bounds = (np.concatenate([np.empty(0, np.int64), *(part[i] for part in parts)]) for i in (1, 2))
    return pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(keys), pa.array(bounds)], ["query", "key", "bound"])


def _highest(batches: Iterator[pa.RecordBatch], block: Broadcast) -> Iterator[pa.RecordBatch]:
    """The documents of a task with the highest bounds for each query."""
    none = np.empty(0, np.int64)
    best = [(none, none)] * len(block.value.queries)
    for keys, all_bounds in _blocks(batches, block.value):
        for i, bounds in enumerate(all_bounds):
            both, sums = np.append(best[i][0], keys), np.append(best[i][1], bounds)
            first = np.argsort(-sums, kind="stable")[:SCORED_FIRST]
            best[i] = both[first], sums[first]
    yield _found([(i, keys[bounds > 0], bounds[bounds > 0]) for i, (keys, bounds) in enumerate(best)])


def _not_excluded(batches: Iterator[pa.RecordBatch], block: Broadcast, least: list[int]) -> Iterator[pa.RecordBatch]:
    """All documents whose bound for a query is its ``least`` score or more."""
    for keys, all_bounds in _blocks(batches, block.value):
        chosen = [(i, np.flatnonzero(bounds >= max(least[i], 1)), bounds) for i, bounds in enumerate(all_bounds)]
        yield _found([(i, keys[at], bounds[at]) for i, at, bounds in chosen])


def _score(batches: Iterator[pa.RecordBatch], block: Broadcast) -> Iterator[pa.RecordBatch]:
    """Exact scores of documents for the queries that come with them."""
    queries = block.value
    times = np.zeros(len(queries.vocabulary) + 1, np.int64)
    for shard in _shards(batches):
        words = hashed_words(shard.column(1), ALPHANUMERIC)
        sizes = np.diff(words.bounds)
        factors = length_factors(sizes, queries.documents, queries.length).tolist()
        numbers = _numbers(queries.vocabulary, words.hashes)
        rows, which, scores = [], [], []
        for i, wanted in enumerate(shard.column(2).to_pylist()):
            own = numbers[words.bounds[i] : words.bounds[i + 1]]
            np.add.at(times, own, 1)  # unknown words count at the end
            for number in wanted:
                query = queries.queries[number]
                rows.append(i)
                which.append(number)
                scores.append(int((query.weights * saturated(times[query.words], factors[i])).sum()))
            times[own] = 0
        ids = shard.column(0).take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays([ids, pa.array(which, pa.int32()), pa.array(scores, pa.int64())], ["id", "query", "score"])


def _with_counts(texts: DataFrame, column: pa.Array) -> Queries:
    """The words of some queries with their weights, from counts over all texts."""
    words = hashed_words(column, ALPHANUMERIC)
    vocabulary, numbers = np.unique(words.hashes, return_inverse=True)
    known = texts.sparkSession.sparkContext.broadcast(vocabulary)
    counted = texts.select("key", "text").mapInArrow(partial(_count, vocabulary=known), "word long, documents long")
    counts = dict(counted.groupBy("word").agg(F.sum("documents")).collect())  # a row for each word of the block
    documents = counts.get(-1, 0)
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(i, 0) + 1))) for i in range(len(vocabulary))]
    queries = []
    for begin, end in zip(words.bounds.tolist(), words.bounds[1:].tolist(), strict=False):
        own, repeats = np.unique(numbers[begin:end], return_counts=True)
        queries.append(Query(own, np.array(weights, np.int64)[own] * repeats))
    return Queries(vocabulary, queries, documents, counts.get(-2, 0))


def _best(rows: DataFrame, count: int, *order: str) -> DataFrame:
    """The first ``count`` rows of each query, with their ``rank``."""
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), *(F.asc_nulls_last(x) for x in order))
    return rows.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= count)


def _exact_scores(texts: DataFrame, found: DataFrame, block: Broadcast, folder: str) -> DataFrame:
    """``id``, ``query`` and ``score`` of the pairs of documents and queries in ``found``."""
    found.groupBy("key").agg(F.collect_set("query").alias("queries")).write.parquet(folder)
    wanted = texts.sparkSession.read.parquet(folder)
    if wanted.count() <= MOST_BROADCAST:
        wanted = F.broadcast(wanted)
    kind = texts.schema["id"].dataType.simpleString()
    joined = texts.join(wanted, "key").select("id", "text", "queries")
    return joined.mapInArrow(partial(_score, block=block), f"id {kind}, query int, score long").where("score > 0")


def rank_documents(
    documents: DataFrame,
    queries: DataFrame,
    best: int = BEST,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
) -> DataFrame:
    """The ``best`` documents for each row of ``queries``: ``item_column``, ``rank`` from 1, ``id_column`` and ``score``.

    Words are runs of ASCII letters and digits and of characters beyond ASCII,
    with A-Z folded to a-z. A word weighs more the fewer documents have it, and
    counts less with each repetition and in long documents. Documents without a
    common word aren't returned; equal scores are in the order of their ids, null
    last. Null and empty texts have no words. Ids and items may be null or
    repeat: each row is a document or a query of its own.
    """
    spark = documents.sparkSession
    folder = job_folder(spark, "ranking")
    text = documents[text_column].cast("string")
    texts = documents.select(documents[id_column].alias("id"), F.xxhash64(documents[id_column], text).alias("key"), text.alias("text"))
    texts.select("key", "text").mapInArrow(_index, INDEX).write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")

    kinds = [frame.schema[name].dataType.simpleString() for frame, name in ((queries, item_column), (documents, id_column))]
    results = spark.createDataFrame([], f"item {kinds[0]}, rank int, id {kinds[1]}, score long")
    asked = queries.select(queries[item_column].alias("item"), queries["text"].alias("text")).where("text is not null")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // QUERY_BYTES + 1
    for k in range(blocks):
        table = asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).toArrow().combine_chunks()
        if not len(table):
            continue
        known = _with_counts(texts, table.column("text").chunk(0))
        block = spark.sparkContext.broadcast(known)

        candidates = "query int, key long, bound long"
        highest = index.mapInArrow(partial(_highest, block=block), candidates)
        first = _best(highest.withColumnRenamed("bound", "score"), SCORED_FIRST, "key")
        scored = _best(_exact_scores(texts, first, block, f"{folder}/first-{k}"), best, "id")
        reached = {row.query: row.score for row in scored.where(F.col("rank") == best).collect()}
        least = [reached.get(i, 0) for i in range(len(table))]
        found = index.mapInArrow(partial(_not_excluded, block=block, least=least), candidates)
        ranked = _best(_exact_scores(texts, found, block, f"{folder}/all-{k}"), best, "id")

        items = spark.createDataFrame(
            pa.table({"query": pa.array(range(len(table)), pa.int32()), "item": table.column("item")})
        )
        results = results.unionByName(ranked.join(F.broadcast(items), "query").select("item", "rank", "id", "score"))
    return results.withColumnsRenamed({"item": item_column, "id": id_column})


def ranked_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best of the table ``documents`` for each item of the table ``benchmark``."""
    return rank_documents(*(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark")))
