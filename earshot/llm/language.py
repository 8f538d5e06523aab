"""Language of web pages, from their text and what surrounds it.

Four pieces of evidence are joined by Bayes' rule: the likelihood of the text
under letter trigrams of each language, the language that the markup declares,
the suffix of the address, and a prior for the host. How far declarations and
suffixes can be trusted is counted over all pages, against the language that
the text alone suggests. The prior of a host is smoothed with that of its
domain, the domain's with that of all pages, each from grouped counts. A page
doesn't count toward the prior of its own host.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.words import slices, text_bytes
from earshot.session import shared_folder

BUCKETS = 1 << 15
#: Trigrams overlap and repeat, so each counts for less than an independent observation.
TEXT_WEIGHT = 0.2
#: Pages that the wider group adds to the counts of a host or domain.
SMOOTHING = 5.0

_HIDDEN = re.compile(r"(?is)<(script|style|noscript|template)\b.*?</\1\s*>|<!--.*?-->")
_TAG = re.compile(r"(?s)<[^>]*>")


def visible_text(page: str | None) -> str:
    return html.unescape(_TAG.sub(" ", _HIDDEN.sub(" ", page or "")))


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the three letters that begin at each byte, and the text it belongs to. Others than letters are blanks."""
    data, bounds = text_bytes(texts)
    folded = np.full(256, 32, np.int64)
    folded[128:] = np.arange(128, 256)
    for small in range(ord("a"), ord("z") + 1):
        folded[small] = folded[small - 32] = small
    letters = folded[data]
    text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    if len(letters) < 3:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    whole = (text_of[2:] == text_of[:-2]) & ((letters[:-2] != 32) | (letters[1:-1] != 32))
    buckets = (letters[:-2] * 961 + letters[1:-1]) * 961 + letters[2:]
    return buckets[whole] % BUCKETS, text_of[:-2][whole]


class TextModel(NamedTuple):
    """Log probability of each trigram bucket, one row per language."""

    languages: list[str]
    rows: np.ndarray

    def likelihoods(self, texts: pa.Array) -> np.ndarray:
        buckets, text_of = trigrams(texts)
        sums = [np.bincount(text_of, row[buckets], minlength=len(texts)) for row in self.rows]
        return np.column_stack(sums) * TEXT_WEIGHT


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for begin, end in slices(batch.column(1)):
            part = batch.slice(begin, end - begin)
            buckets, text_of = trigrams(part.column(1))
            languages = part.column(0).dictionary_encode()
            which = languages.indices.to_numpy()[text_of]
            for i, language in enumerate(languages.dictionary.to_pylist()):
                found = np.bincount(buckets[which == i], minlength=BUCKETS)
                sums[language] = sums.get(language, 0) + found
    if sums:
        columns = [pa.array([*sums]), pa.array([x.astype(np.int64).tobytes() for x in sums.values()])]
        yield pa.RecordBatch.from_arrays(columns, ["language", "counts"])


def _add_up(table: pa.Table) -> pa.Table:
    total = np.sum([np.frombuffer(x, np.int64) for x in table.column("counts").to_pylist()], axis=0)
    return pa.table({"language": table.column("language").slice(0, 1), "counts": [total.tobytes()]})


def train_text_model(documents: DataFrame, language_column: str = "lang", text_column: str = "text") -> TextModel:
    """Count the trigrams of each language over all documents with a language and a text."""
    texts = documents.select(documents[language_column].alias("language"), documents[text_column].alias("text"))
    counted = texts.dropna().mapInArrow(_count, "language string, counts binary")
    found = sorted(counted.groupBy("language").applyInArrow(_add_up, "language string, counts binary").collect())
    if not found:
        raise ValueError("No document has both a language and a text")
    rows = np.array([np.frombuffer(row.counts, np.int64) for row in found]) + 0.5
    return TextModel([row.language for row in found], np.log(rows / rows.sum(axis=1, keepdims=True)))


def _read_pages(batches: Iterator[pa.RecordBatch], model: TextModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, end in slices(batch.column(3)):
            part = batch.slice(begin, end - begin)
            texts = pa.array([visible_text(x) for x in part.column(3).to_pylist()], pa.string())
            found = pa.array([*model.likelihoods(texts)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*part.columns[:3], found], ["page_id", "host", "declared", "text_score"])


def _shares(pages: DataFrame, key: str, languages: list[str]) -> DataFrame:
    """For each value of ``key``, how many pages seem to be in each language by their text."""
    counts = [F.count_if(F.col("guess") == i).cast("double") for i in range(len(languages))]
    return pages.groupBy(key).agg(F.array(*counts).alias(f"{key}_counts"))


def _evidence(counts: str, totals: list[int]) -> Column:
    """Log probability of a value in pages of each language, with one page added to each count."""
    totals_column = F.array(*(F.lit(float(x)) for x in totals))
    added = F.transform(F.col(counts), lambda n, i: F.log((n + 1) / (F.get(totals_column, i) + 10)))
    return F.coalesce(added, F.array(*[F.lit(0.0)] * len(totals)))


def page_languages(pages: DataFrame, model: TextModel) -> DataFrame:
    """The most likely language of each page, one row per row of ``pages`` (``page_id, url, html``).

    Returns ``page_id``, ``language``, its ``probability``, ``text_language``
    (by the text alone, null without text) and ``declared`` (the first two letters of the markup's
    ``lang``). Pages without text, declaration or address are judged by what
    remains. Of equally likely languages, the first by name is taken. Ids may
    be null or repeat.
    """
    shared_folder(pages.sparkSession)
    languages = model.languages
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"""(?i)<html[^>]*\blang\s*=\s*["']?([a-z]{2})""", 1))
    kind = pages.schema["page_id"].dataType.simpleString()
    read = (
        pages.select("page_id", host.alias("host"), declared.alias("declared"), F.coalesce("html", F.lit("")).alias("html"))
        .mapInArrow(partial(_read_pages, model=model), f"page_id {kind}, host string, declared string, text_score array<double>")
        .withColumn("most", F.array_max("text_score"))
        .withColumn("guess", F.when(F.col("most") > F.array_min("text_score"), F.array_position("text_score", F.col("most")) - 1))
        .withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1))
        .withColumn("suffix", F.regexp_extract("host", r"([^.]+)$", 1))
        .checkpoint()
    )
    found = {row.guess: row["count"] for row in read.groupBy("guess").count().collect() if row.guess is not None}
    totals = [found.get(i, 0) for i in range(len(languages))]
    pages_in_all = max(sum(totals), 1)
    overall = F.array(*(F.lit((x + 1) / (pages_in_all + len(languages))) for x in totals))

    smoothed = lambda counts, wider: F.transform(
        counts,
        lambda n, i: (n + SMOOTHING * F.get(wider, i)) / (F.aggregate(counts, F.lit(0.0), lambda a, b: a + b) + SMOOTHING),
    )
    others = F.transform("host_counts", lambda n, i: n - F.coalesce((i == F.col("guess")).cast("double"), F.lit(0.0)))
    joined = read
    for key in ("declared", "suffix", "domain", "host"):
        joined = joined.join(_shares(read, key, languages), key, "left")
    total = F.transform(
        "text_score",
        lambda x, i: x
        + F.log(F.get("prior", i))
        + F.get("by_markup", i)
        + F.get("by_suffix", i),
    )
    best = F.array_max("scores")
    name = lambda at: F.get(F.array(*map(F.lit, languages)), at.cast("int"))
    return (
        joined.withColumn("domain_prior", smoothed(F.col("domain_counts"), overall))
        .withColumn("own_host", others)
        .withColumn("prior", smoothed(F.col("own_host"), F.col("domain_prior")))
        .withColumn("by_markup", _evidence("declared_counts", totals))
        .withColumn("by_suffix", _evidence("suffix_counts", totals))
        .withColumn("scores", total)
        .select(
            "page_id",
            name(F.array_position("scores", best) - 1).alias("language"),
            (1 / F.aggregate("scores", F.lit(0.0), lambda a, x: a + F.exp(x - best))).alias("probability"),
            name(F.col("guess")).alias("text_language"),
            "declared",
        )
    )


def languages_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of the table ``pages``, with the text model of the table ``documents``."""
    model = train_text_model(spark.read.parquet(f"{folder}/documents.parquet"))
    return page_languages(spark.read.parquet(f"{folder}/pages.parquet"), model)
