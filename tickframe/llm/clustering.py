"""K-means over integer vectors that skips most distance computations.

Every vector remembers its nearest and second-nearest centroid with an upper bound on the
distance to the first and a lower bound on the distance to all others.  Centroid moves loosen
the bounds; only where they no longer decide, the vector searches again.  It starts from
whichever of its two remembered centroids is closer now and walks through that one's
neighbours, nearest first.  A centroid can beat the second-best distance found so far only
inside a ball around the start, and the ball shrinks with every better find.  What remains is
compared by exact squared distances in integers, so ties and results do not depend on
rounding or on how rows are dealt out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.tables import read_table, stored
from tickframe.llm.vectors import DIMENSIONS, integer_vectors, matrix
from tickframe.session import ship_package

CLUSTERS = 16
ROUNDS = 3
_SLACK = 1 + 1e-9  # bounds are floating point; only clear differences decide
_STATE = "vec_id long, x array<int>, cluster int, second int, upper double, lower double"


def squared(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    apart = x - points
    return np.einsum("ij,ij->i", apart, apart)


class Centroids:
    """Centroids (rows of integers), and the others around each one, nearest first."""

    def __init__(self, points: np.ndarray, before: np.ndarray | None = None):
        self.points = points
        gaps = np.sqrt(np.stack([squared(points, p) for p in points]).astype(float))
        np.fill_diagonal(gaps, np.inf)
        self.order = np.argsort(gaps, axis=1, kind="stable")[:, :-1]
        self.gaps = np.take_along_axis(gaps, self.order, 1)
        self.half = gaps.min(axis=1) / 2
        # How far each centroid moved, and the farthest move among all others.
        self.moved = np.zeros(len(points)) if before is None else np.sqrt(squared(points, before).astype(float))
        self.others_moved = np.array([np.delete(self.moved, i).max(initial=0) for i in range(len(points))])

    def assign(self, x: np.ndarray, first: np.ndarray, second: np.ndarray, upper: np.ndarray,
               lower: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The new state of vectors ``x``: nearest and second centroid, upper and lower bound."""
        first, second = first.copy(), second.copy()
        upper, lower = upper + self.moved[first], lower - self.others_moved[first]

        def undecided(at: np.ndarray) -> np.ndarray:
            return upper[at] * _SLACK >= np.maximum(lower[at], self.half[first[at]])

        at = np.arange(len(x))
        at = at[undecided(at)]
        upper[at] = np.sqrt(squared(x[at], self.points[first[at]]))
        at = at[undecided(at)]
        a, b = first[at], second[at]
        near, next_ = squared(x[at], self.points[a]), squared(x[at], self.points[b])
        swap = (next_ < near) | ((next_ == near) & (b < a))
        a, b = np.where(swap, b, a), np.where(swap, a, b)
        near, next_ = np.where(swap, next_, near), np.where(swap, near, next_)
        start, away, live = a.copy(), np.sqrt(near), np.arange(len(at))
        for rank in range(len(self.points) - 1):
            live = live[self.gaps[start[live], rank] <= (away[live] + np.sqrt(next_[live])) * _SLACK]
            if not len(live):
                break
            c = self.order[start[live], rank]
            found = squared(x[at[live]], self.points[c])
            best = (found < near[live]) | ((found == near[live]) & (c < a[live]))
            runner_up = ~best & (found < next_[live])
            won, ran = live[best], live[runner_up]
            b[won], next_[won] = a[won], near[won]
            a[won], near[won] = c[best], found[best]
            b[ran], next_[ran] = c[runner_up], found[runner_up]
        first[at], second[at], upper[at] = a, b, np.sqrt(near)
        lower[at] = np.sqrt(next_) if len(self.points) > 1 else np.inf
        return first, second, upper, lower


def _assign(centroids: Centroids):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), centroids.points.shape[1])
            state = centroids.assign(x, *(batch.column(n).to_numpy() for n in ("cluster", "second", "upper", "lower")))
            kinds = (pa.int32(), pa.int32(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("x"), *map(pa.array, state, kinds)], names=batch.schema.names)

    return run


def _sum_clusters(k: int, dimensions: int):
    """Per task one row for each cluster and dimension; the last dimension counts the vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, dimensions + 1), np.int64)
        for batch in batches:
            x, cluster = matrix(batch.column("x"), dimensions), batch.column("cluster").to_numpy()
            np.add.at(total, cluster, np.column_stack((x, np.ones(len(x), np.int64))))
        cluster, dimension = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(v.ravel()) for v in (cluster, dimension, total)],
                                         names=["cluster", "dimension", "total"])

    return run


def _moved(state: DataFrame, points: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floor of its vectors' mean; one without vectors stays."""
    k, dimensions = points.shape
    sums = state.select("x", "cluster").mapInArrow(_sum_clusters(k, dimensions), "cluster long, dimension long, total long")
    total = np.zeros((k, dimensions + 1), np.int64)
    for r in sums.groupBy("cluster", "dimension").agg(F.sum("total").alias("total")).toLocalIterator():
        total[r.cluster, r.dimension] = r.total
    count = total[:, -1:]
    return np.where(count > 0, total[:, :-1] // np.maximum(count, 1), points)


def _assigned(centroids: Centroids):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster = batch.column("cluster")
            away = squared(matrix(batch.column("x"), centroids.points.shape[1]), centroids.points[cluster.to_numpy()])
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), cluster, pa.array(away)],
                                             names=["vec_id", "cluster", "distance"])

    return run


@dataclass
class Clustering:
    vectors: DataFrame     # vec_id, cluster, distance (squared) of every kept vector
    centroids: np.ndarray  # one row of integers per cluster


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 1,
                    dimensions: int = DIMENSIONS) -> Clustering:
    """Cluster the column ``embedding`` of ``vectors`` (see ``integer_vectors`` for which rows count).

    The first centroids are the vectors with the smallest SHA-256 of ``seed:vec_id``; a null
    vec_id reads as empty.  Each round assigns every vector to its nearest centroid (of equally
    near ones the smaller number) and moves the centroids; then vectors are assigned once more.
    Rows with equal ids or vectors each count.  With fewer vectors than ``clusters`` each
    starts a cluster; with none the result is empty.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    kept = integer_vectors(vectors, dimensions)
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    chosen = kept.orderBy(rank, "x").limit(clusters).collect()
    points = np.array([r.x for r in chosen], np.int64).reshape(-1, dimensions)
    if not len(points):
        return Clustering(spark.createDataFrame([], "vec_id long, cluster int, distance long"), points)
    second = min(1, len(points) - 1)
    state = kept.select(F.col("vec_id").cast("long").alias("vec_id"), "x", F.lit(0).alias("cluster"), F.lit(second).alias("second"),
                        F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower"))
    before = None
    for _ in range(rounds):
        state = stored(state.mapInArrow(_assign(Centroids(points, before)), _STATE), "clusters")
        before, points = points, _moved(state, points)
    last = Centroids(points, before)
    state = state.mapInArrow(_assign(last), _STATE)
    return Clustering(stored(state.mapInArrow(_assigned(last), "vec_id long, cluster int, distance long"), "clustered"), points)


def clustering_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every vector of ``embeddings``, with its distance and the clusters' inertia."""
    found = cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    inertia = {r.cluster: r.inertia for r in found.vectors.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids.tolist()]
    clusters = spark.createDataFrame(
        [(i, inertia.get(i, 0), sum(inertia.values()), digest) for i, digest in enumerate(digests)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.vectors.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
