"""Documents that hold passages of a benchmark, found with suffix arrays.

The documents are cut into shards of some megabytes, and each shard gets a
suffix array over its words. Every suffix of every benchmark item is looked up
in it by binary search, which gives all places where its first ``window``
words occur verbatim. Where the words before differ, a match begins, and it is
followed to its end. Words that no item has can't be part of a match, so they
and the short runs between them are left out of the suffix array.

The benchmark is sent to the workers in blocks of bounded size. A document
collects its matches from block to block, in its own row and without shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.words import ALPHANUMERIC, hashed_words, slices

WINDOW = 13
CONTAMINATED_PERCENT = 5
SHARD_BYTES = 1 << 24
#: Text of the benchmark that is sent to the workers at a time.
BLOCK_BYTES = 1 << 25
#: Suffixes that are looked up at a time, and pairs of places that are compared at a time.
SUFFIXES_AT_ONCE = 1 << 16
PAIRS_AT_ONCE = 1 << 22

MATCH = "struct<item:string,item_begin:int,begin:int,n_words:int>"


class Suffixes(NamedTuple):
    """Places of suffixes whose first ``width`` words count, equal ones side by side from each of ``bounds`` on."""

    width: int
    places: np.ndarray
    bounds: np.ndarray


class Benchmark(NamedTuple):
    """All texts of a benchmark as one row of words.

    ``vocabulary`` has the sorted word hashes, and ``words`` names them by
    their place in it. Before and after each text stands a word that matches
    nothing. ``begins`` has the first word of each text and ``names`` its item.
    """

    vocabulary: np.ndarray
    words: np.ndarray
    begins: np.ndarray
    names: list[str]
    suffixes: list[Suffixes]


def index_benchmark(items: pa.Array, texts: pa.Array, window: int) -> Benchmark:
    found = hashed_words(texts, ALPHANUMERIC)
    vocabulary, numbers = np.unique(found.hashes, return_inverse=True)
    sizes = np.diff(found.bounds)
    text_of = np.repeat(np.arange(len(sizes)), sizes)
    words = np.full(len(numbers) + len(sizes) + 1, -2, np.int32)
    words[np.arange(len(numbers)) + text_of + 1] = numbers
    begins = found.bounds[:-1] + np.arange(len(sizes)) + 1
    suffixes = []
    for width in np.unique(np.minimum(sizes, window)).tolist():
        own = np.minimum(sizes, window) == width
        upto = np.where(own, sizes - width, -1)[text_of]
        places = np.flatnonzero(np.arange(len(numbers)) - found.bounds[:-1][text_of] <= upto)
        if len(places):
            places += text_of[places] + 1
            ranks = suffix_ranks(words, width)[places]
            order = np.argsort(ranks, kind="stable")
            edges = np.flatnonzero(np.diff(ranks[order], prepend=-1, append=-1))
            suffixes.append(Suffixes(width, places[order], edges))
    return Benchmark(vocabulary, words, begins, [str(x) for x in items.to_pylist()], suffixes)


def suffix_ranks(words: np.ndarray, depth: int) -> np.ndarray:
    """The rank of each place in ``words`` by the ``depth`` words from it on, by prefix doubling."""
    ranks, width = np.unique(words, return_inverse=True)[1].astype(np.int64), 1
    while width < depth:
        step = min(width, depth - width)
        later = np.zeros(len(ranks), np.int64)
        later[:-step] = ranks[step:] + 1
        ranks = np.unique(ranks * (len(ranks) + 1) + later, return_inverse=True)[1].astype(np.int64)
        width += step
    return ranks


def find_range(words: np.ndarray, order: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``wanted``, the range of ``order`` whose suffixes begin with it."""
    width = wanted.shape[1]
    padded = np.concatenate([words, np.full(width, -2)])
    edges = []
    for after_equal in (False, True):
        low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(order))
        while (going := np.flatnonzero(low < high)).size:
            middle = (low[going] + high[going]) // 2
            here = padded[order[middle][:, None] + np.arange(width)]
            differs = here != wanted[going]
            first = differs.argmax(axis=1)
            rows = np.arange(len(going))
            before = np.where(differs.any(axis=1), here[rows, first] < wanted[going][rows, first], after_equal)
            low[going[before]] = middle[before] + 1
            high[going[~before]] = middle[~before]
        edges.append(low)
    return edges[0], edges[1]


def _begins_of_matches(
    words: np.ndarray, order: np.ndarray, benchmark: Benchmark, covered: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places in ``words`` and in the benchmark where a match begins. Counts in ``covered`` where words are hit."""
    here, there = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for width, places, bounds in benchmark.suffixes:
        for first in range(0, len(bounds) - 1, SUFFIXES_AT_ONCE):
            edges = bounds[first : first + SUFFIXES_AT_ONCE + 1]
            wanted = benchmark.words[places[edges[:-1]][:, None] + np.arange(width)]
            low, high = find_range(words, order, wanted)
            for i in np.flatnonzero(low < high).tolist():
                at, equal = order[low[i] : high[i]], places[edges[i] : edges[i + 1]]
                covered[at] += 1
                covered[at + width] -= 1
                before = benchmark.words[equal - 1]
                step = PAIRS_AT_ONCE // len(equal) + 1
                for k in range(0, len(at), step):
                    # The first place follows the last word, which matches nothing.
                    a, b = np.nonzero(words[at[k : k + step] - 1][:, None] != before)
                    here.append(at[k : k + step][a])
                    there.append(equal[b])
    return np.concatenate(here), np.concatenate(there)


def find_matches(hashes: np.ndarray, bounds: np.ndarray, benchmark: Benchmark) -> tuple[np.ndarray, list[dict[str, tuple]]]:
    """Whether each word of a shard is inside a match, and each text's longest match with every item found in it.

    A match is ``(-n_words, begin, item_begin)``, so that the least is the longest, and the first of these.
    """
    hit, longest = np.zeros(len(hashes), bool), [{} for _ in bounds[1:]]
    if not len(hashes) or not benchmark.suffixes:
        return hit, longest
    numbers = np.searchsorted(benchmark.vocabulary, hashes)
    numbers[numbers == len(benchmark.vocabulary)] = 0
    known = benchmark.vocabulary[numbers] == hashes
    text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    # Runs of known words within a text; each is followed by a word that matches nothing.
    begins, ends = known.copy(), known.copy()
    within = text_of[1:] == text_of[:-1]
    begins[1:] &= ~(known[:-1] & within)
    ends[:-1] &= ~(known[1:] & within)
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    long = ends - begins >= min(x.width for x in benchmark.suffixes)
    begins, sizes = begins[long], (ends - begins)[long] + 1
    upto = np.cumsum(sizes)
    if not len(upto):
        return hit, longest
    places = np.repeat(begins - upto + sizes, sizes) + np.arange(upto[-1])
    closing = upto - 1
    places[closing] = 0
    words = numbers[places]
    words[closing] = -1
    order = np.argsort(suffix_ranks(words, max(x.width for x in benchmark.suffixes)), kind="stable")
    covered = np.zeros(len(words) + 1, np.int64)
    here, there = _begins_of_matches(words, order, benchmark, covered)
    hit[places[np.cumsum(covered)[:-1] > 0]] = True
    length, going = np.zeros(len(here), np.int64), np.arange(len(here))
    while going.size:
        going = going[words[here[going] + length[going]] == benchmark.words[there[going] + length[going]]]
        length[going] += 1
    item = np.searchsorted(benchmark.begins, there, "right") - 1
    texts = text_of[places[here]]
    matches = (texts, item, -length, places[here] - bounds[texts], there - benchmark.begins[item])
    for text, k, *match in zip(*(x.tolist() for x in matches), strict=True):
        name = benchmark.names[k]
        longest[text][name] = min(tuple(match), longest[text].get(name, (0,)))
    return hit, longest


def _mark(batches: Iterator[pa.RecordBatch], block: Broadcast, last: bool) -> Iterator[pa.RecordBatch]:
    """Add the matches with one block of the benchmark to those found before."""
    for batch in batches:
        for begin, end in slices(batch.column(1), SHARD_BYTES):
            part = batch.slice(begin, end - begin)
            words = hashed_words(part.column(1), ALPHANUMERIC)
            bounds = words.bounds.tolist()
            hit, longest = find_matches(words.hashes, words.bounds, block.value)
            spans, matches = [], []
            for i, (first, after) in enumerate(zip(bounds, bounds[1:], strict=False)):
                own = hit[first:after]
                for span in part.column(3)[i].as_py() or ():
                    own[span["begin"] : span["end"]] = True
                edges = np.flatnonzero(np.diff(own, prepend=False, append=False)).tolist() if own.any() else []
                spans.append([{"begin": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)])
                new = [
                    {"item": name, "item_begin": there, "begin": here, "n_words": -size}
                    for name, (size, here, there) in longest[i].items()
                ]
                matches.append(sorted(new + (part.column(4)[i].as_py() or []), key=lambda x: x["item"]))
            place = [(name, pa.int32()) for name in ("item_begin", "begin", "n_words")]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    pa.nulls(len(part), pa.string()) if last else part.column(1).cast(pa.string()),
                    pa.array(np.diff(words.bounds), pa.int64()),
                    pa.array(spans, pa.list_(pa.struct({"begin": pa.int32(), "end": pa.int32()}))),
                    pa.array(matches, pa.list_(pa.struct([("item", pa.string()), *place]))),
                ],
                ["id", "text", "n_words", "spans", "matches"],
            )


def benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
) -> DataFrame:
    """What each document shares with the texts of a benchmark.

    Words are runs of ASCII letters and digits and of characters beyond ASCII,
    with A-Z folded to a-z. A match is an occurrence of ``window`` consecutive
    words of an item, or of a whole item with fewer words. Returns one row per
    row of ``documents``: ``id_column``, ``n_words``, ``spans`` (the word
    ranges inside matches, as ``begin`` and ``end``), ``n_hit`` (words in
    them), ``items`` (ids of the items found, sorted as strings), ``matches``
    (for each of these, its longest verbatim match: ``item``, ``item_begin``
    and ``begin``, its first word in the item and in the document, and
    ``n_words``; the first of equally long ones) and ``contaminated`` (whether
    at least 5 % of the words are hit). Null texts
    have no words; items without words or with a null id match nothing. Ids
    may be null or repeat, and other columns are ignored.
    """
    spark = documents.sparkSession
    items = benchmark.where(F.col(item_column).isNotNull() & F.col("text").isNotNull()).select(item_column, "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    kind = documents.schema[id_column].dataType.simpleString()
    spans = "array<struct<begin:int,end:int>>"
    found = documents.select(
        documents[id_column].alias("id"),
        documents[text_column].alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.lit(None).cast(spans).alias("spans"),
        F.lit(None).cast(f"array<{MATCH}>").alias("matches"),
    )
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64(item_column), F.lit(blocks)) == k).toArrow().combine_chunks()
        ids, texts = (pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type) for column in block.columns)
        index = spark.sparkContext.broadcast(index_benchmark(ids, texts, window))
        found = found.mapInArrow(
            partial(_mark, block=index, last=k == blocks - 1),
            f"id {kind}, text string, n_words long, spans {spans}, matches array<{MATCH}>",
        )
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["begin"])
    return (
        found.drop("text")
        .withColumn("n_hit", hit)
        .withColumn("items", F.col("matches.item"))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= CONTAMINATED_PERCENT * F.col("n_words")))
        .withColumnRenamed("id", id_column)
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Matches of the table ``documents`` with the table ``benchmark``, with a SHA-256 digest of the items found."""
    tables = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return benchmark_matches(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
