"""Gap-free row numbering in a global order, without funnelling rows through one task.

``row_number()`` over an unpartitioned window sorts every row in a single task, and
``monotonically_increasing_id()`` alone leaves gaps.  Instead the rows are range
partitioned on the order columns and sorted within each partition; a row's position
inside its partition comes from ``monotonically_increasing_id`` (partition index in the
upper bits, row index in the lower 33 bits).  The per-partition row counts form a table
with one row per partition, whose running total gives each partition's first id.  That
table's size is bounded by the partition count, so it is broadcast.

Range partitioning samples the order columns, so a hot symbol holding a third of all
rows is split across many partitions rather than landing in one.  The order columns
must identify a row uniquely, so that recomputing a lost partition yields the same
numbers.

The range-partitioned rows are checkpointed in the shared folder before they are used
twice.  Otherwise column pruning gives the counting branch a narrower exchange than
the numbering branch, Spark cannot reuse one for the other, and two independent
samplings could choose different partition bounds.  A lost executor takes no part of a
checkpoint with it, and Spark's cleaner can remove the files once the table is out of use
(``spark.cleaner.referenceTracking.cleanCheckpoints``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.operators.joins import sized_for_join
from tickframe.session import work_dir

_ROW_BITS = 33

# Stored (compressed Parquet) bytes per numbering partition.  Sorting takes up to ten times as
# much memory, and each task of an executor sorts a partition of its own.
TARGET_PARTITION_BYTES = 32 * 1024 * 1024


def partitions_for(stored_bytes: int, target: int = TARGET_PARTITION_BYTES) -> int:
    """Partition count for numbering an input of ``stored_bytes`` on storage."""
    return max(1, -(-stored_bytes // target))


def number_rows(df: DataFrame, order: Sequence[Column | str], id_col: str = "id",
                start: int = 0, partitions: int | None = None,
                persist_input: bool = False) -> DataFrame:
    """Add ``id_col`` numbering rows ``start, start + 1, ...`` in ``order``.

    Range partitioning first samples its input, which runs the input's plan once more;
    ``persist_input`` keeps an expensive input (a Python UDF, say) from being computed
    twice.
    """
    work_dir(df.sparkSession)
    if persist_input:
        df = df.checkpoint()
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    # Without an explicit count, adaptive execution may merge neighbouring ranges; the
    # merged partitions are still contiguous ranges in order, and everything below reads
    # one persisted result, so positions and counts agree.
    ranged = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    ranged = (
        ranged
        .sortWithinPartitions(*cols)
        .withColumn("_row_tag", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_row_tag"), _ROW_BITS))
        .checkpoint()
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first")
    )
    local = F.col("_row_tag").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, F.lit(start) + F.col("_first") + local)
        .drop("_row_tag", "_part", "_first")
    )


def rows_before(counts: DataFrame, outer: str, columns: Sequence[str], inner: str | None = None) -> DataFrame:
    """Turn counts per group into how many rows all groups before each one hold.

    Groups are ordered by ``outer`` and then, if given, by ``inner``; each of ``columns`` is
    replaced by its running total without the group's own rows.  This numbers rows in
    order without sorting them: only the counts move, and one row per value of ``outer``
    (a watchlist position, say) passes through a single task.
    """
    whole = Window.orderBy(outer).rowsBetween(Window.unboundedPreceding, -1)

    def before(column: str, window) -> Column:
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    if inner is None:
        return counts.withColumns({c: before(c, whole) for c in columns})
    totals = counts.groupBy(outer).agg(*(F.sum(c).alias(c) for c in columns))
    starts = sized_for_join(totals.select(outer, *(before(c, whole).alias(f"_{c}") for c in columns)))
    within = Window.partitionBy(outer).orderBy(inner).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumns({c: before(c, within) for c in columns}).join(starts, outer).withColumns(
        {c: F.col(c) + F.col(f"_{c}") for c in columns}).drop(*(f"_{c}" for c in columns))
