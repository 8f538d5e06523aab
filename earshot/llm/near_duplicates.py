"""Near-duplicate documents, found by bottom-k sketches of their word shingles.

One hash function maps every shingle to 64 bits. The ``SKETCH_SIZE`` smallest
hashes of a document are its sketch. Two documents that share most shingles
share most of their sketches, so inverted lists of the retained hashes bring
them together. The smallest hashes of two joined sketches then estimate their
similarity, and only pairs with a fair estimate are compared on all shingles.

Work stays proportional to the documents:

* Documents with equal sets are one class, of which only one is compared.
* A short sketch of ``FIRST_LOOK`` hashes is taken of every document. Only
  classes that share enough of it with others are looked at further.
* A document enters the inverted lists of its rarest hashes only. If similar
  documents share at least ``t`` of ``s`` retained hashes, they also share one
  of the ``s - t + 1`` rarest, with ``t - 1`` more to come. A passage that many documents quote therefore
  brings together only those that consist mostly of it.
* A long list isn't paired with itself. Its members are first compared with
  one leader. Then only those outside the list's largest group are compared with
  the other members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.components import connected_components
from earshot.llm.words import BLANK_SEPARATED, hashed_words, scramble, slices
from earshot.session import shared_folder

SKETCH_SIZE = 1024
#: Hashes that are compared to estimate the similarity of a pair.
ESTIMATE_SIZE = 128
FIRST_LOOK = 32
#: Standard errors by which a sketch may fall short of the expected overlap.
MARGIN = 6


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; texts with fewer words have one shingle, those without words none."""
    for begin, end in slices(texts):
        words = hashed_words(texts.slice(begin, end - begin), BLANK_SEPARATED)
        rolled = np.zeros(len(words.hashes), np.uint64)
        for k in range(width):
            rolled[: len(rolled) - k] = rolled[: len(rolled) - k] * np.uint64(0x9E3779B97F4A7C15) + words.hashes[k:]
        rolled = scramble(rolled).view(np.int64)
        bounds = words.bounds.tolist()
        for first, last in zip(bounds, bounds[1:], strict=False):
            if last - first >= width:
                yield np.unique(rolled[first : last - width + 1])
            elif last > first:
                short = np.zeros(1, np.uint64)
                for word in words.hashes[first:last]:
                    short = short * np.uint64(0xD1B54A32D192ED03) + word
                yield scramble(short + np.uint64(last - first)).view(np.int64)
            else:
                yield np.empty(0, np.int64)


def _list_array(parts: list[np.ndarray]) -> pa.Array:
    bounds = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(x) for x in parts], out=bounds[1:])
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(parts) if parts else np.empty(0, np.int64)))


def sketches(documents: DataFrame, width: int, size: int) -> DataFrame:
    """``id, n_shingles, digest`` of the whole set, and ``sketch`` with its ``size`` smallest hashes."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, smallest = [], [], []
            for found in shingle_sets(batch.column(1), width):
                sizes.append(len(found))
                digests.append(hashlib.blake2b(found, digest_size=16).digest())
                smallest.append(found[:size].copy())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), _list_array(smallest)],
                ["id", "n_shingles", "digest", "sketch"],
            )

    return documents.mapInArrow(build, "id long, n_shingles long, digest binary, sketch array<long>")


def full_sets(documents: DataFrame, width: int) -> DataFrame:
    """``id, shingles``: all shingle hashes of each document."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch.column(1)):
                part = batch.slice(begin, end - begin)
                found = _list_array(list(shingle_sets(part.column(1), width)))
                yield pa.RecordBatch.from_arrays([part.column(0), found], ["id", "shingles"])

    return documents.mapInArrow(build, "id long, shingles array<long>")


def _least_common(percent: int, size: int) -> Column:
    """How many of ``size`` retained hashes a document shares at least with any similar one.

    A sketch that holds the whole set shares them for certain. Of a larger set
    it is a sample of the union, drawn without putting back.
    """
    share = percent / 100
    whole = F.col("n_shingles") * (2 - 1 / share)
    error = F.sqrt(share * (1 - share) * size * (1 - share * size / F.col("n_shingles")))
    sample = share * size - MARGIN * error
    return F.greatest(F.lit(1), F.ceil(F.when(F.col("n_shingles") <= size, whole).otherwise(sample)))


def _postings(sets: DataFrame, percent: int) -> DataFrame:
    """``value, id`` for the rarest retained hashes of each class that another class retains too.

    ``rest`` counts the shared hashes from this one on, in order of rarity.
    ``weight`` is high for a document whose hashes many others hold, such as
    the original of many altered copies.
    """
    own = ["id", "n_shingles", "kept", "needed"]
    retained = (
        sets.select("id", F.size("shingles").alias("n_shingles"), F.slice("shingles", 1, SKETCH_SIZE).alias("sketch"))
        .withColumn("kept", F.size("sketch"))
        .withColumn("needed", _least_common(percent, SKETCH_SIZE))
        .select(*own, F.explode("sketch").alias("value"))
    )
    shared = retained.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1")
    # Hashes of one holder are the rarest and come first, though they need no list.
    lists = F.size("ranked") - F.col("needed") + 1
    entry = lambda x, i: F.struct(x["value"].alias("value"), (F.size("ranked") - i).alias("rest"))
    return (
        retained.join(shared, "value")
        .groupBy(*own)
        .agg(F.array_sort(F.collect_list(F.struct("holders", "value"))).alias("ranked"), F.sum("holders").alias("weight"))
        .where(lists > 0)
        .select("id", "n_shingles", "needed", "weight", F.inline(F.slice(F.transform("ranked", entry), F.lit(1), lists.cast("int"))))
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are at least ``percent`` similar."""
    share = percent / 100
    # Of the smallest hashes of both sets together, those that both sets hold estimate the similarity.
    small_a, small_b = (F.slice(name, 1, ESTIMATE_SIZE) for name in ("set_a", "set_b"))
    union = F.slice(F.array_sort(F.array_union(small_a, small_b)), 1, ESTIMATE_SIZE)
    estimate = F.size(F.array_intersect(union, F.array_intersect(small_a, small_b))) / F.size(union)
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b")
        .where(estimate >= share - MARGIN * (share * (1 - share) / ESTIMATE_SIZE) ** 0.5)
        .where(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common))
        .select("a", "b")
    )


def _with_leaders(postings: DataFrame) -> DataFrame:
    """Each document with the leader that most of its lists have.

    Altered copies are often closer to their original than to each other, so
    the member of most weight leads.
    """
    leaders = postings.groupBy("value").agg(F.max(F.struct("weight", "id"))["id"].alias("leader"))
    met = postings.join(leaders, "value").groupBy("id", "leader").agg(F.count("*").alias("lists"))
    usual = met.where("id <> leader").groupBy("id").agg(F.max(F.struct("lists", "leader"))["leader"].alias("leader"))
    return usual.select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct()


def _across_groups(postings: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs within a list that aren't connected yet: members outside its largest group with all others."""
    placed = postings.join(components, "id", "left").withColumn("group", F.coalesce("component", "id"))
    groups = placed.groupBy("value", "group").agg(F.count("*").alias("members"))
    largest = groups.groupBy("value").agg(
        F.max(F.struct("members", "group"))["group"].alias("largest"), F.count("*").alias("groups")
    )
    columns = ["value", "id", "group", "largest", "n_shingles", "needed", "rest"]
    open_lists = placed.join(largest.where("groups > 1"), "value").select(columns)
    apart = open_lists.where("group <> largest").toDF("value", *(f"{name}_a" for name in columns[1:]))
    alike = f"100 * least(n_shingles, n_shingles_a) >= {percent} * greatest(n_shingles, n_shingles_a)"
    # At the rarest hash that two documents share, all others that they share are still to come.
    whole = f"greatest(n_shingles, n_shingles_a) <= {SKETCH_SIZE}"
    common = f"if({whole}, {percent} * (n_shingles + n_shingles_a) / {100 + percent}, greatest(needed, needed_a))"
    pairs = apart.join(open_lists, "value").where(
        f"group <> group_a and (group = largest or id < id_a) and {alike} and least(rest, rest_a) >= {common}"
    )
    return pairs.select(F.least("id", "id_a").alias("a"), F.greatest("id", "id_a").alias("b")).distinct()


def near_duplicate_groups(
    documents: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The near-duplicate group of each document.

    Words are separated by ASCII white space, with A-Z folded to a-z. A
    document's set holds its distinct shingles of ``width`` words. Documents
    whose sets are at least ``percent`` similar (Jaccard) are linked, and a
    group is everything that links connect.

    Returns one row per row of ``documents``: ``id_column``, ``n_shingles``,
    ``component_id`` (smallest id of the group) and ``kept`` (whether the
    document is that one). A text of fewer words is a single shingle. Null or
    blank texts have no shingles and stay alone. Rows with a null id have a
    null group and are kept. Repeated ids count as one document if their texts
    are alike. Other columns are ignored.
    """
    shared_folder(documents.sparkSession)
    texts = documents.select(documents[id_column].cast("long").alias("id"), documents[text_column].alias("text"))
    looked_at = sketches(texts, width, FIRST_LOOK).checkpoint()
    filled = looked_at.where("n_shingles > 0 and id is not null")
    leading = filled.groupBy("digest").agg(F.min("id").alias("b")).checkpoint()
    copies = filled.join(leading, "digest").where("id <> b").select(F.col("id").alias("a"), "b")
    first = (
        filled.join(leading.select(F.col("b").alias("id")), "id", "left_semi")
        .withColumn("needed", _least_common(percent, FIRST_LOOK))
        .select("id", "needed", F.explode("sketch").alias("value"))
    )
    met = first.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1")
    alike = first.join(met, "value").groupBy("id", "needed").agg(F.count("*").alias("shared")).where("shared >= needed")
    sets = full_sets(texts.join(alike, "id", "left_semi"), width).dropDuplicates(["id"]).checkpoint()

    postings = _postings(sets, percent).checkpoint()
    links = _confirmed(_with_leaders(postings), sets, percent).checkpoint()
    rest = _confirmed(_across_groups(postings, connected_components(links), percent), sets, percent)
    components = connected_components(links.union(rest).union(copies))
    return (
        looked_at.join(components, "id", "left")
        .select("id", "n_shingles", F.coalesce("component", "id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))
        .withColumnRenamed("id", id_column)
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the table ``documents`` on shingles of four words."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), width=4)
