"""Clusters of vectors against a plain version in Python integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from earshot.llm import vector_clusters

VECTORS = "vec_id long, embedding array<float>"


def by_plain_rounds(rows: list[tuple[int, list | None]], clusters: int = 8, rounds: int = 10) -> dict[int, tuple]:
    points = {}
    for i, vector in rows:
        if vector is not None and len(vector) == 64 and all(x is not None and math.isfinite(x) for x in vector):
            points[i] = [math.floor(1024 * float(np.float32(x))) for x in vector]
    centroids = [points[i] for i in sorted(points, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:clusters]]

    def assign() -> dict[int, tuple[int, int]]:
        apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
        return {i: min((apart(p, c), k) for k, c in enumerate(centroids)) for i, p in points.items()}

    for _ in range(rounds):
        found = assign()
        for k in range(len(centroids)):
            own = [points[i] for i, (_, cluster) in found.items() if cluster == k]
            if own:
                centroids[k] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    found = assign()
    sums = [sum(d for d, k in found.values() if k == cluster) for cluster in range(len(centroids))]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {i: (k, d, sums[k], sum(sums), names[k]) for i, (d, k) in found.items()}


def clustered(spark, rows, tmp_path) -> dict[int, tuple]:
    spark.createDataFrame(rows, VECTORS).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = vector_clusters.clustered_embeddings(spark, str(tmp_path)).collect()
    return {row.vec_id: tuple(row)[1:] for row in found}


def test_clusters_are_those_of_plain_rounds(spark, tmp_path):
    own = random.Random(1)
    centers = [[own.gauss(0, 0.3) for _ in range(64)] for _ in range(11)]
    rows = [(i, [x + own.gauss(0, 0.1) for x in own.choice(centers)]) for i in range(400)]
    rows += [(1000 + i, rows[7][1]) for i in range(50)]  # equal vectors
    rows += [(2000, None), (2001, []), (2002, [0.5] * 63), (2003, [0.5] * 65)]
    rows += [(2004, [None, *[0.5] * 63]), (2005, [math.nan] * 64), (2006, [math.inf, *[0.0] * 63]), (2007, [0.0] * 64)]
    assert clustered(spark, rows, tmp_path) == by_plain_rounds(rows)


@pytest.mark.parametrize("count", [0, 1, 5, 8])
def test_few_or_equal_vectors(spark, tmp_path, count):
    rows = [(i, [0.25 * (i % 3), *[-1.0] * 63]) for i in range(count)]
    assert clustered(spark, rows, tmp_path) == by_plain_rounds(rows)


def test_large_components_null_ids_and_repeated_rows(spark):
    rows = [(None, [3e38, *[0.0] * 63]), (None, [-3e38] * 64), (4, [1.0] * 64), (4, [1.0] * 64)]
    table = spark.createDataFrame(rows, VECTORS).selectExpr("*", "1 as id", "2 as cluster", "3 as distance")
    found = vector_clusters.cluster_vectors(table, clusters=2).collect()
    assert len(found) == 4 and all(row.distance >= 0 for row in found)


def test_search_finds_the_nearest_of_random_and_extreme_vectors():
    own = np.random.default_rng(2)
    order = vector_clusters.coarse_to_fine(64)
    for most in (3, 900, vector_clusters.GREATEST):
        vectors, centroids = (own.integers(-most, most + 1, (n, 64)) for n in (300, 9))
        centroids[5] = centroids[2]
        cluster, sums = vector_clusters.nearest(*(vector_clusters.transform(x)[:, order] for x in (vectors, centroids)))
        apart = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        assert (cluster == apart.argmin(axis=1)).all() and (sums == 64 * apart.min(axis=1)).all()
