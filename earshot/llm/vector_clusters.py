"""Clusters vectors around centroids, in exact integers.

Vectors and centroids are compared by their Walsh-Hadamard transforms, which
keep distances but for a constant factor. The first coefficients say how a
vector runs on the whole, the later ones its details. Squared differences are
added up from coarse to fine. After each step, centroids that can't be the
nearest any more are given up, and those that are left finish all coefficients.

Vectors are transformed once and stored. A round sends out the centroids, and
each task returns one sum for each of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.sums import nearest_long
from earshot.session import job_folder

SIZE = 64
SCALE = 1024
#: Larger components count as this much, so that all distances fit 64 bits.
GREATEST = 1 << 23
CLUSTERS, ROUNDS, SEED = 8, 10, 3


def transform(vectors: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row, in the order of its own rule. Twice gives the row times its length."""
    count, size = vectors.shape
    half = 1
    while half < size:
        pairs = vectors.reshape(count, -1, 2, half)
        vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(count, size)
        half *= 2
    return vectors


def coarse_to_fine(size: int) -> np.ndarray:
    """Coefficients by how often their pattern of signs changes."""
    signs = transform(np.eye(size, dtype=np.int64))
    return np.argsort((np.diff(signs, axis=1) != 0).sum(axis=1), kind="stable")


def _steps(size: int) -> list[slice]:
    """The first coefficient, then twice as many each time."""
    ends = [0, *(1 << i for i in range(size.bit_length()))]
    return [slice(a, b) for a, b in zip(ends, ends[1:], strict=False)]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector, the smaller one of equals, and the sum of squared differences.

    Both are transforms with coefficients from coarse to fine.
    """
    count, size = vectors.shape
    rows, places = np.divmod(np.arange(count * len(centroids)), len(centroids))
    sums = np.zeros(len(rows), np.int64)
    left, left_there = ((x * x).sum(axis=1) for x in (vectors, centroids))
    for step in _steps(size):
        here, there = vectors[:, step], centroids[:, step]
        differences = here[rows] - there[places]
        sums += (differences * differences).sum(axis=1)
        left, left_there = left - (here * here).sum(axis=1), left_there - (there * there).sum(axis=1)
        # What is still to come is at most twice the sum of what both have left.
        most = sums + 2 * (left[rows] + left_there[places])
        first = np.flatnonzero(np.diff(rows, prepend=-1))
        kept = sums <= np.minimum.reduceat(most, first)[rows] if len(first) else np.empty(0, bool)
        rows, places, sums = rows[kept], places[kept], sums[kept]
    # Only the nearest are left now, in the order of their numbers.
    first = np.flatnonzero(np.diff(rows, prepend=-1))
    return places[first], sums[first]


def _matrix(column: pa.Array, size: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(-1, size)


def _transformed(batches: Iterator[pa.RecordBatch], size: int, order: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch.column(1)
        sized = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(values), size), False))
        vectors = sized.column(1)
        if not len(sized):
            continue
        numbers = _matrix(vectors, size, np.float64)  # null components become NaN
        whole = np.isfinite(numbers).all(axis=1)
        steps = np.clip(np.floor(SCALE * numbers[whole]), -GREATEST, GREATEST).astype(np.int64)
        coefficients = transform(steps)[:, order].astype(np.int32)
        lists = pa.FixedSizeListArray.from_arrays(pa.array(coefficients.ravel()), size).cast(pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([sized.column(0).filter(pa.array(whole)), lists], ["id", "coefficients"])


def _sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The number of vectors nearest to each centroid, and the sums of their coefficients."""
    count, size = centroids.shape
    totals, members = np.zeros((count, size), np.int64), np.zeros(count, np.int64)
    for batch in batches:
        vectors = _matrix(batch.column(1), size, np.int64)
        cluster = nearest(vectors, centroids)[0]
        members += np.bincount(cluster, minlength=count)
        for i in np.unique(cluster).tolist():
            totals[i] += vectors[cluster == i].sum(axis=0)
    lists = pa.FixedSizeListArray.from_arrays(pa.array(totals.ravel()), size).cast(pa.list_(pa.int64()))
    yield pa.RecordBatch.from_arrays([pa.array(range(count), pa.int32()), pa.array(members), lists], ["cluster", "members", "sums"])


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    size = centroids.shape[1]
    for batch in batches:
        cluster, sums = nearest(_matrix(batch.column(1), size, np.int64), centroids)
        columns = [batch.column(0), pa.array(cluster, pa.int32()), pa.array(sums // size)]
        yield pa.RecordBatch.from_arrays(columns, ["id", "cluster", "distance"])


def _first_centroids(stored: DataFrame, clusters: int, seed: int) -> np.ndarray:
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    rows = stored.orderBy(F.sha2(name, 256), "coefficients").limit(clusters).collect()
    return np.array([row.coefficients for row in rows], np.int64)


def _moved(stored: DataFrame, centroids: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Each centroid as the mean of its vectors, rounded down in each component."""
    size = centroids.shape[1]
    parts = stored.mapInArrow(partial(_sums, centroids=centroids), "cluster int, members long, sums array<long>")
    total = [F.sum(F.get("sums", F.lit(i)).cast("decimal(38,0)")).alias(f"sum{i}") for i in range(size)]
    moved = centroids.copy()
    for cluster, members, *sums in parts.groupBy("cluster").agg(F.sum("members"), *total).collect():
        if members:
            straight = np.empty(size, object)
            straight[order] = [int(x) for x in sums]
            means = [int(x) // size // members for x in transform(straight[None])[0]]
            moved[cluster] = transform(np.array([means], np.int64))[0, order]
    return moved


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    seed: int = SEED,
    size: int = SIZE,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The cluster of each vector that has exactly ``size`` components, all of them finite numbers.

    ``size`` is a power of two. A component counts as the integer below 1024
    times its value, within 8192 on both sides of zero. The first centroids are
    the vectors with the least SHA-256 of ``<seed>:<id>``. Each round moves them
    to the mean of the vectors nearest to them, rounded down; a centroid without
    vectors stays. With fewer vectors than ``clusters``, each begins as a centroid.

    Returns ``id_column``, ``cluster``, the squared ``distance``, its sums
    ``cluster_inertia`` and ``inertia``, and the ``centroid``. Sums beyond 64
    bits become the greatest value. Ids may be null or repeat; each row counts.
    """
    spark, order = vectors.sparkSession, coarse_to_fine(size)
    kind = vectors.schema[id_column].dataType.simpleString()
    table = f"{job_folder(spark, 'vectors')}/transformed"
    (
        vectors.select(vectors[id_column].alias("id"), vectors[vector_column].cast("array<double>").alias("vector"))
        .mapInArrow(partial(_transformed, size=size, order=order), f"id {kind}, coefficients array<int>")
        .write.parquet(table)
    )
    stored = spark.read.parquet(table)
    centroids = _first_centroids(stored, clusters, seed)
    if not len(centroids):
        columns = "cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
        return spark.createDataFrame([], f"id {kind}, {columns}").withColumnRenamed("id", id_column)
    for _ in range(rounds):
        moved = _moved(stored, centroids, order)
        if (moved == centroids).all():  # further rounds would change nothing
            break
        centroids = moved
    assigned = stored.mapInArrow(partial(_assigned, centroids=centroids), f"id {kind}, cluster int, distance long")
    sums = dict(assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())
    straight = np.empty_like(centroids)
    straight[:, order] = centroids
    components, all_sums = (transform(straight) // size).tolist(), sum(sums.values())
    known = [(i, sums.get(i, Decimal(0)), all_sums, x) for i, x in enumerate(components)]
    columns = "cluster int, cluster_inertia decimal(38,0), inertia decimal(38,0), centroid array<long>"
    return (
        assigned.join(F.broadcast(spark.createDataFrame(known, columns)), "cluster")  # one row for each centroid
        .withColumns({name: nearest_long(F.col(name)) for name in ("cluster_inertia", "inertia")})
        .select(F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
    )


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of the table ``embeddings``, with a SHA-256 digest of each centroid."""
    return cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet")).select(
        "vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"),
    )
