"""Quality score of documents, learnt from labelled ones.

Each text is described by a few statistics. Random Fourier features of them
approximate a Gaussian kernel, and a ridge regression on these features is
fitted by normal equations that each task sums over its rows. An isotonic
curve, fitted on labelled rows that the regression hasn't seen, turns its
output into the probability of good quality.

All labelled rows count. Only matrices of a fixed size and a histogram of
``BINS`` bins reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.words import BLANK_SEPARATED, slices, span_hashes, text_bytes, word_spans
from earshot.session import shared_folder

FEATURES = 256
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
BINS = 1000
GOOD = 0.7
HELD_OUT_SHARE, HELD_OUT_REST, CALIBRATION_REST = 4, 2, 3


def _kinds() -> np.ndarray:
    """The kind of each byte: beyond ASCII, control, blank, line feed, digit, lower case, capital, or a mark."""
    kinds = np.zeros(256, np.int64)
    for byte in range(128):
        letter = chr(byte)
        if letter in ".,;:?'\"-()":
            kinds[byte] = 7
        elif letter == "!":
            kinds[byte] = 8
        elif letter == "|":
            kinds[byte] = 9
        elif letter == "\n":
            kinds[byte] = 3
        elif letter.isspace():
            kinds[byte] = 2
        elif letter.isdigit():
            kinds[byte] = 4
        elif letter.islower():
            kinds[byte] = 5
        elif letter.isupper():
            kinds[byte] = 6
        else:
            kinds[byte] = 10 if letter.isprintable() else 1
    return kinds


_KINDS = _kinds()
N_KINDS = int(_KINDS.max()) + 1
N_STATISTICS = N_KINDS + 6


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics for each text; empty texts have zeros."""
    data, bounds = text_bytes(texts)
    starts, ends = word_spans(data, bounds, BLANK_SEPARATED)
    words = span_hashes(data, starts, ends, BLANK_SEPARATED)
    sizes, first = np.diff(bounds), np.searchsorted(starts, bounds)
    text_of = np.repeat(np.arange(len(sizes)), sizes)
    shares = np.bincount(text_of * N_KINDS + _KINDS[data], minlength=len(sizes) * N_KINDS).reshape(-1, N_KINDS)
    shares = np.sqrt(shares / np.maximum(sizes, 1)[:, None])
    counts = np.diff(first)
    word_of = np.repeat(np.arange(len(counts)), counts)
    again = np.zeros(len(words))
    again[1:] = (words[1:] == words[:-1]) & (word_of[1:] == word_of[:-1])
    order = np.lexsort((words, word_of))
    new = np.ones(len(words), bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (word_of[1:] != word_of[:-1])
    per_text = lambda values: np.bincount(word_of, values, minlength=len(counts)) / np.maximum(counts, 1)
    length = per_text((ends - starts).astype(float))
    spread = np.sqrt(np.maximum(per_text((ends - starts).astype(float) ** 2) - length**2, 0))
    own = [np.log1p(counts), np.log1p(sizes), length, spread, per_text(again), per_text(new[np.argsort(order)].astype(float))]
    return np.column_stack([shares, *own])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, end in slices(batch.column(1)):
            part = batch.slice(begin, end - begin)
            rows = text_statistics(part.column(1))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), N_STATISTICS).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([part.column(0), lists], ["id", "statistics"])


class Features(NamedTuple):
    """Scales statistics and maps them to random Fourier features, with a constant one in front."""

    mean: np.ndarray
    deviation: np.ndarray

    def of(self, column: pa.ListArray) -> np.ndarray:
        rows = (column.flatten().to_numpy().reshape(-1, N_STATISTICS) - self.mean) / self.deviation
        random = np.random.default_rng(20)
        waves = random.normal(0, 1 / KERNEL_WIDTH, (N_STATISTICS, FEATURES))
        waves = np.cos(np.clip(rows, -8, 8) @ waves + random.uniform(0, 2 * np.pi, FEATURES)) * (2 / FEATURES) ** 0.5
        return np.column_stack([np.ones(len(rows)), waves])


def _equations(batches: Iterator[pa.RecordBatch], features: Features) -> Iterator[pa.RecordBatch]:
    """The sums of one task: for each feature, its products with all features and with the label."""
    total = np.zeros((FEATURES + 1, FEATURES + 2))
    for batch in batches:
        x = features.of(batch.column(0))
        total += x.T @ np.column_stack([x, batch.column(1).to_numpy()])
    yield pa.RecordBatch.from_arrays([pa.array(range(FEATURES + 1), pa.int32()), pa.array(total.tolist())], ["row", "sums"])


def _add_up(table: pa.Table) -> pa.Table:
    sums = np.sum(table.column("sums").to_pylist(), axis=0)
    return pa.table({"row": table.column("row").slice(0, 1), "sums": [sums.tolist()]})


class Classifier(NamedTuple):
    features: Features
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def score(self, column: pa.ListArray) -> np.ndarray:
        return np.interp(self.features.of(column) @ self.weights, self.raw, self.calibrated)


def isotonic(values: list[float], sizes: list[float]) -> list[float]:
    """The rising sequence closest to ``values``, by pooling neighbours that fall."""
    blocks: list[list[float]] = []
    for value, size in zip(values, sizes, strict=True):
        blocks.append([value * size, size, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    return [total / size for total, size, count in blocks for _ in range(int(count))]


def _raw_scores(batches: Iterator[pa.RecordBatch], features: Features, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(features.of(batch.column(0)) @ weights), batch.column(1)], ["raw", "label"])


def fit_classifier(to_fit: DataFrame, to_calibrate: DataFrame) -> Classifier:
    """Fit on the columns ``statistics`` and ``label`` (0 or 1). Without rows to calibrate on, scores are cut to 0 and 1."""
    moments = to_fit.select(F.posexplode("statistics").alias("no", "value")).groupBy("no").agg(F.avg("value"), F.stddev_pop("value"))
    mean, deviation = np.zeros(N_STATISTICS), np.ones(N_STATISTICS)
    for no, average, spread in moments.collect():
        mean[no], deviation[no] = average, spread or 1
    features = Features(mean, deviation)
    labelled = [x.select("statistics", F.col("label").cast("double").alias("label")) for x in (to_fit, to_calibrate)]
    sums = labelled[0].mapInArrow(partial(_equations, features=features), "row int, sums array<double>")
    rows = sums.groupBy("row").applyInArrow(_add_up, "row int, sums array<double>").collect()
    total = np.zeros((FEATURES + 1, FEATURES + 2))
    for row in rows:
        total[row.row] = row.sums
    ridge = RIDGE * max(total[0, 0], 1) * np.eye(FEATURES + 1) / FEATURES
    ridge[0, 0] = 1e-9
    weights = np.linalg.solve(total[:, :-1] + ridge, total[:, -1])
    bins = (
        labelled[1]
        .mapInArrow(partial(_raw_scores, features=features, weights=weights), "raw double, label double")
        .groupBy(F.floor(F.greatest(F.lit(-0.5), F.least(F.lit(1.5), "raw")) * BINS).alias("bin"))
        .agg(F.avg("raw").alias("raw"), F.avg("label").alias("label"), F.count("*").alias("rows"))
        .orderBy("bin")
        .collect()
    )
    if not bins:
        return Classifier(features, weights, np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    rising = isotonic([x.label for x in bins], [x.rows for x in bins])
    return Classifier(features, weights, np.array([x.raw for x in bins]), np.clip(rising, 0, 1))


def _score(batches: Iterator[pa.RecordBatch], classifier: Classifier) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(classifier.score(batch.column(1)))], ["id", "score"])


def score_quality(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality"
) -> DataFrame:
    """The probability that each document is of good quality, one row per row of ``documents``.

    Labels are learnt from ids whose CRC-32 (of the id as text) leaves a rest
    other than 2 when divided by 4; the others are ``held_out``. Only the text
    enters a score. Null and empty texts get a score like any other. Rows with
    null ids are scored and teach nothing, as do null labels; without any label
    all scores are 0. ``predicted`` is 1 from a score of 0.7 on.
    """
    shared_folder(documents.sparkSession)
    kind = documents.schema[id_column].dataType.simpleString()
    described = (
        documents.select(documents[id_column].alias("id"), documents[text_column].cast("string").alias("text"))
        .mapInArrow(_describe, f"id {kind}, statistics array<double>")
        .checkpoint()
    )
    rest = F.crc32(F.col("id").cast("string")) % HELD_OUT_SHARE
    known = labels.select(labels[id_column].alias("id"), labels[label_column].alias("label")).where("label is not null")
    taught = described.join(known, "id").where(rest != HELD_OUT_REST)
    classifier = fit_classifier(taught.where(rest != CALIBRATION_REST), taught.where(rest == CALIBRATION_REST))
    return described.mapInArrow(partial(_score, classifier=classifier), f"id {kind}, score double").select(
        F.col("id").alias(id_column),
        F.coalesce(rest == HELD_OUT_REST, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of the table ``documents``, learnt from the table ``labels``."""
    return score_quality(*(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels")))
