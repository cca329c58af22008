"""Joins against dimension-like sides whose size is checked before broadcasting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast explicitly.
DEFAULT_BROADCAST_ROWS = 2_000_000
# The same where the larger side is just as narrow (a few numbers a row): shuffling it costs
# little, while the driver holds every broadcast side several times over as it builds it.
NARROW_ROWS = 100_000


def sized_for_join(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``small`` marked for broadcast if it has at most ``max_rows`` rows, else unchanged.

    The count stops after ``max_rows + 1`` rows, so an unexpectedly large side costs
    no full pass.  Above ``max_rows`` joins are left to the planner: a shuffle join,
    with adaptive execution splitting a skewed key's partition (one symbol can hold a
    large share of the bars) or still choosing a broadcast at run time.  Size a side
    once and reuse the result when it is joined more than once.
    """
    if small.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(small)
    return small


def join_checked(big: DataFrame, small: DataFrame, on: Sequence[str] | str, how: str = "inner",
                 max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only after counting it."""
    return big.join(sized_for_join(small, max_rows), on, how)
