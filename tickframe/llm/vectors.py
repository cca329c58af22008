"""Embedding vectors as integers, so that distances and sums over any number of rows are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 64
DIMENSIONS = 64
LIMIT = 1 << 27  # squared distances of 64 components up to this size fit 64 bits


def integer_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE, offset: int = 0) -> DataFrame:
    """(vec_id, x): every component c of ``embedding`` becomes floor(scale * c) + offset.

    Null vectors, vectors of another length and vectors with a null or non-finite
    component are left out.  A component beyond ``LIMIT`` fails the job, since results
    would no longer be exact.  Other columns are not read.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    number = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale) + offset)
    fits = F.forall("x", lambda c: F.abs(c) <= LIMIT)
    return vectors.where((F.size("embedding") == dimensions) & F.coalesce(finite, F.lit(False))).select(
        "vec_id", number.alias("x")).select("vec_id", F.when(fits, F.col("x")).otherwise(
            F.raise_error(F.lit(f"a scaled vector component is beyond {LIMIT}"))).cast("array<int>").alias("x"))


def matrix(column: pa.ListArray, dimensions: int) -> np.ndarray:
    """The vectors of an Arrow column as rows of 64-bit integers."""
    return column.flatten().to_numpy().astype(np.int64).reshape(-1, dimensions)
