"""Keep-first deduplication by key.

``row_number() = 1`` over a window partitioned by the key lets Spark insert a partial
window group limit before the shuffle: every map task keeps only its first row per key,
so a key repeated millions of times (a symbol landed by every run) ships one row per
task instead of all its copies.  ``dropDuplicates`` would keep an arbitrary row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys``: the first in ``order``; all columns unchanged."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
