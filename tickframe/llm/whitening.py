"""Whitened principal components of embedding vectors by shifted Cholesky QR.

The covariance matrix squares the condition of the data, so its small eigenvalues drown in
rounding.  Instead the centred rows are orthogonalised: a distributed pass sums their Gram
matrix, its Cholesky factor R gives rows divided by R through a triangular solve inside the
next pass, and so on until the Gram matrix is a projection (the identity, if no dimension
depends on others).  The product of all factors has the singular values and right singular
vectors of the centred data.  A small shift before each factorisation keeps it possible for
dependent or constant dimensions, whose singular values come out as zero.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.tables import read_table
from tickframe.llm.vectors import DIMENSIONS, integer_vectors, matrix
from tickframe.session import ship_package

COMPONENTS = 32
PASSES = 8  # three are enough unless dimensions depend on one another
_EXACT = 1e-12
_RANK = 1e-10  # singular values below this share of the largest count as zero


def _sums(dimensions: int):
    """Per task the sum of every dimension; the last entry counts the vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(dimensions + 1, np.int64)
        for batch in batches:
            total[:-1] += matrix(batch.column("x"), dimensions).sum(0)
            total[-1] += len(batch)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dimensions + 1)), pa.array(total)], names=["i", "total"])

    return run


def _gram(rows_of: Callable[[np.ndarray], np.ndarray], dimensions: int, size: int):
    """Per task the upper triangle of the Gram matrix of ``rows_of(vectors)``, ``size`` columns wide."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = rows_of(matrix(batch.column("x"), dimensions))
            total += rows.T @ rows
        i, j = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], names=["i", "j", "total"])

    return run


def _gram_matrix(vectors: DataFrame, rows_of: Callable[[np.ndarray], np.ndarray], dimensions: int, size: int) -> np.ndarray:
    parts = vectors.select("x").mapInArrow(_gram(rows_of, dimensions, size), "i long, j long, total double")
    out = np.zeros((size, size))
    for r in parts.groupBy("i", "j").agg(F.sum("total").alias("total")).toLocalIterator():
        out[r.i, r.j] = out[r.j, r.i] = r.total
    return out


@dataclass
class Whitening:
    """What turns integer vectors into whitened components."""

    n: int
    sums: np.ndarray        # per dimension
    directions: np.ndarray  # (dimensions, components), unit length
    variance: np.ndarray    # of each component, falling; 0 beyond the rank of the data
    total_variance: float
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """The distance of every vector from the mean, rounded once."""
        return (self.n * x - self.sums) / self.n

    def apply(self, x: np.ndarray) -> np.ndarray:
        """The whitened components that have a variance."""
        used = self.variance > 0
        return self.centred(x) @ (self.directions[:, used] / np.sqrt(self.variance[used]))


def _solve(factors: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
    """``rows`` divided from the right by every upper triangular factor in turn."""
    for r in factors:
        out = np.empty_like(rows)
        for j in range(r.shape[0]):
            out[:, j] = (rows[:, j] - out[:, :j] @ r[:j, j]) / r[j, j]
        rows = out
    return rows


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS, dimensions: int = DIMENSIONS) -> Whitening:
    """Fit to all rows of ``vectors`` (column x, see ``integer_vectors``); no row is sampled."""
    ship_package(vectors.sparkSession)
    total = np.zeros(dimensions + 1, np.int64)
    for r in vectors.select("x").mapInArrow(_sums(dimensions), "i long, total long").groupBy("i").agg(
            F.sum("total").alias("total")).collect():
        total[r.i] = r.total
    n = int(total[-1])
    size = min(components, dimensions)
    model = Whitening(n, total[:-1], np.eye(dimensions)[:, :size], np.zeros(size), 0.0)
    if not n:
        return model
    factors, product = [], np.eye(dimensions)
    for _ in range(PASSES):
        known = list(factors)
        gram = _gram_matrix(vectors, lambda x: _solve(known, model.centred(x)), dimensions, dimensions)
        if not factors:
            model.total_variance = float(np.trace(gram)) / n
            if not model.total_variance:
                return model  # all vectors are equal
        elif np.abs(gram - (np.eye(dimensions) if len(factors) < 3 else gram @ gram)).max() < _EXACT * dimensions:
            break  # a projection counts only once the shifts of three factors have shrunk the rest to nothing
        shift = 11 * dimensions * (dimensions + 1) * np.finfo(float).eps * np.linalg.norm(gram, 2)
        factors.append(np.linalg.cholesky(gram + shift * np.eye(dimensions)).T)
        product = factors[-1] @ product
    _, singular, directions = np.linalg.svd(product)
    singular[singular < _RANK * singular[0]] = 0
    model.directions, model.variance = directions[:size].T, singular[:size] ** 2 / n
    used = int((model.variance > 0).sum())
    covariance = _gram_matrix(vectors, model.apply, dimensions, used) / n
    model.identity_error = float(np.abs(covariance - np.eye(used)).max())
    return model


def squared_deviations(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """The exact sum over dimensions of (n * x - sums) squared, also where it needs over 64 bits."""
    apart = n * x - sums
    if len(x) and float(np.abs(apart).max()) ** 2 * x.shape[1] < 2.0 ** 62:
        return pa.array((apart * apart).sum(1)).cast(pa.decimal128(38, 0))
    return pa.array([Decimal(sum(a * a for a in row)) for row in apart.tolist()], pa.decimal128(38, 0))


def _whiten(model: Whitening, dimensions: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        missing = int((model.variance == 0).sum())
        for batch in batches:
            x = matrix(batch.column("x"), dimensions)
            found = np.column_stack((model.apply(x), np.full((len(x), missing), np.nan)))
            values = pa.array(found.ravel(), from_pandas=True)  # NaN becomes null
            ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * found.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), squared_deviations(x, model.n, model.sums), pa.ListArray.from_arrays(ends, values)],
                names=["vec_id", "deviation", "whitened"])

    return run


def whiten(vectors: DataFrame, model: Whitening, dimensions: int = DIMENSIONS) -> DataFrame:
    """vec_id, deviation and the array ``whitened`` of every vector (columns vec_id and x).

    Whitened components have mean 0 and variance 1 and are uncorrelated.  Those beyond the
    rank of the data are null.  deviation is the squared distance from the mean times the
    square of the number of vectors, a whole number.
    """
    ship_package(vectors.sparkSession)
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "x").mapInArrow(
        _whiten(model, dimensions), "vec_id long, deviation decimal(38,0), whitened array<double>")


def whitening_job(spark: SparkSession, tables_dir: str, offset: int = 1_000_000) -> DataFrame:
    """One row per vector of ``embeddings`` and component, with the share of variance it explains.

    A deviation beyond 64 bits is null here (``whiten`` keeps it whole).
    """
    vectors = integer_vectors(read_table(spark, tables_dir, "embeddings"), offset=offset)
    model = fit_whitening(vectors)
    explained = (model.variance / (model.total_variance or 1)).tolist()
    rows = whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        F.expr("try_cast(deviation AS long)").alias("deviation"), "whitened",
        F.get(F.array(*map(F.lit, explained)), F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))
