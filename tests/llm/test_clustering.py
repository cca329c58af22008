import hashlib
import math

import numpy as np
import pytest

from tickframe.llm.clustering import Centroids, cluster_vectors, clustering_job

SCHEMA = "vec_id long, embedding array<float>, cluster string, x int"


def plain_clusters(rows, k, rounds, dimensions):
    """The same clustering by comparing every vector with every centroid."""
    kept = [(i, [math.floor(64 * float(np.float32(c))) for c in v]) for i, v in rows
            if v is not None and len(v) == dimensions and all(c is not None and math.isfinite(c) for c in v)]
    kept.sort(key=lambda r: (hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in kept[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for i, members in groups.items():
            centroids[i] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    return sorted(((i, *nearest(v)[::-1]) for i, v in kept), key=str), centroids


@pytest.mark.parametrize("n, k, rounds", [(300, 7, 5), (3, 5, 2), (40, 1, 2), (0, 4, 3)])
def test_clusters_equal_a_full_comparison(spark, n, k, rounds):
    random = np.random.default_rng(n)
    rows = [(i, (random.integers(-4, 4, 3) / 8 + random.integers(0, 3)).tolist()) for i in range(n)]
    rows += [(900, None), (901, [1.0]), (902, [1.0, None, 2.0]), (903, [1.0, float("nan"), 2.0]), (904, [float("inf")] * 3)]
    rows += [(1, rows[0][1]), (None, rows[1][1])] if n > 100 else []
    table = spark.createDataFrame([(*r, "made up", 5) for r in rows], SCHEMA)
    found = cluster_vectors(table, k, rounds, dimensions=3)
    expected, centroids = plain_clusters(rows, k, rounds, 3)
    assert sorted(map(tuple, found.vectors.collect()), key=str) == expected
    assert found.centroids.tolist() == centroids


def test_search_after_moves_finds_the_nearest_two():
    random = np.random.default_rng(3)
    x, points = random.integers(-50, 50, (2000, 4)), random.integers(-50, 50, (30, 4))
    state = np.zeros(2000, int), np.ones(2000, int), np.full(2000, np.inf), np.zeros(2000)
    before = None
    for _ in range(6):
        state = Centroids(points, before).assign(x, *state)
        away = ((x[:, None] - points) ** 2).sum(2)
        assert (state[0] == away.argmin(1)).all()
        true = np.sqrt(np.sort(away, 1))
        assert (state[2] >= true[:, 0] - 1e-6).all() and (state[3] <= true[:, 1] + 1e-6).all()
        before, points = points, points + random.integers(-3, 4, points.shape)


def test_job_on_odd_rows(spark, odd):
    rows = clustering_job(spark, odd).collect()
    table = spark.read.parquet(f"{odd}/embeddings.parquet").collect()
    expected, centroids = plain_clusters([(r.vec_id, r.embedding) for r in table], 16, 3, 64)
    assert sorted(((r.vec_id, r.cluster, r.distance) for r in rows), key=str) == expected
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    assert all(r.centroid_sha256 == digest[r.cluster] for r in rows)
    assert {r.inertia for r in rows} == {sum(r.distance for r in rows)}
