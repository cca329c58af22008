"""Partitioning helpers for CPU-heavy Python steps."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread an input with few partitions over all task slots before Python work.

    A table landed as a few large files reads as a few partitions, which would run a
    per-row Python parser on a few cores.  Inputs that already have enough partitions
    are left alone, so large inputs pay no extra shuffle.  Apply it to a scan (with
    filters), not below joins or shuffles: counting partitions plans the input.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
