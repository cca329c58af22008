"""A reproducible shuffle of a corpus into shards, computable in both directions.

Every row gets a global number, and a Feistel permutation sends it to a place in the
shuffled order.  Place ``p`` is slot ``p // shards`` of shard ``p % shards``: shard sizes
differ by one row at most, slots have no gaps, and both the place of a row and the row
at a place follow from the row count and the seed alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.llm.tables import read_table, stored

ROUNDS = 4
_ROW_BITS = 33  # monotonically_increasing_id: partition above, row in the partition below


def _round(x: Column, number: int, seed: int) -> Column:
    return F.xxhash64(x, F.lit(number), F.lit(seed))


def _sides(rows: int) -> tuple[int, int]:
    left = max(1, math.isqrt(max(rows, 1) - 1) + 1)
    return left, max(1, -(-rows // left))


def feistel(x: Column, rows: int, seed: int, inverse: bool = False) -> Column:
    """One pass of the permutation over ``left * right >= rows`` places.

    A number is a pair (l, r); rounds add a hash of one half to the other, which undoes
    by subtraction.  The two halves may have different sizes, so fewer than ``sqrt(rows)``
    places lie beyond the last row.
    """
    left, right = _sides(rows)
    pair = F.struct(F.floor(x / F.lit(right)).cast("long").alias("l"), (x % right).alias("r"))
    sign = -1 if inverse else 1

    def step(number: int):
        def add(half: Column, other: Column, size: int) -> Column:
            return F.pmod(half + sign * F.pmod(_round(other, number, seed), F.lit(size)), F.lit(size))

        if number % 2 == 0:
            return lambda p: F.struct(add(p["l"], p["r"], left).alias("l"), p["r"].alias("r"))
        return lambda p: F.struct(p["l"].alias("l"), add(p["r"], p["l"], right).alias("r"))

    for number in (reversed(range(ROUNDS)) if inverse else range(ROUNDS)):
        # A lambda variable keeps each half from being written out again in every round.
        pair = F.transform(F.array(pair), step(number))[0]
    return pair["l"] * right + pair["r"]


def walk_length(spark: SparkSession, rows: int, seed: int, inverse: bool = False) -> int:
    """Most passes any row needs until it lands on a place below ``rows``.

    Only rows that enter the surplus places (fewer than ``sqrt(rows)``) walk on.  A surplus
    place is entered if the pass undone leads to a row; following those places to their
    exits gives the exact bound.
    """
    left, right = _sides(rows)
    beyond, passes = spark.range(rows, left * right).where(
        feistel(F.col("id"), rows, seed, not inverse) < rows), 1
    while beyond.limit(1).count():
        passes += 1
        beyond = stored(beyond.select(feistel(F.col("id"), rows, seed, inverse).alias("id"))
                        .where(F.col("id") >= rows), "walk")
    return passes


def permuted(x: Column, rows: int, seed: int, passes: int, inverse: bool = False) -> Column:
    """The place of row ``x`` (or the row at place ``x``), walking the cycle past surplus places."""
    for i in range(passes):
        again = feistel(x, rows, seed, inverse)
        x = again if i == 0 else F.transform(
            F.array(x), lambda p: F.when(p < rows, p).otherwise(feistel(p, rows, seed, inverse)))[0]
    return x


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``row``: 0, 1, ... in the order of all the columns named, without gaps.

    Rows that agree in all of them are interchangeable; a tie column deals them over
    several partitions.
    """
    rows = stored(rows.withColumn("_tie", F.monotonically_increasing_id()), "shard-rows")
    keys = [*order, "_tie"]
    ranged = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .withColumn("_at", F.monotonically_increasing_id()), "shard-order")
    part = F.shiftright("_at", _ROW_BITS)
    counts = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    # One row per partition of the sort, however many documents there are.
    return (ranged.withColumn("_part", part).join(F.broadcast(first), "_part")
            .withColumn("row", F.col("_first") + F.col("_at").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
            .drop("_part", "_at", "_first", "_tie"))


def shard(docs: DataFrame, shards: int = 24, seed: int = 20240229) -> DataFrame:
    """Deal all documents into ``shards`` shuffled shards whose row counts differ by one at most.

    Returns one row per document: doc_id, size (UTF-8 bytes of the text plus 8),
    text_crc32 (of the UTF-8 bytes), law (``rows``), shard, slot and grown_shard (null:
    this law moves most rows when the shard count changes).  A null text has no bytes:
    size 8, checksum 0.  The row order behind the shuffle is (doc_id, checksum, size), so
    the same rows give the same shards however they are stored; equal rows are
    interchangeable.  Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = numbered(docs.select("doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
                                F.crc32(text).alias("text_crc32")), ["doc_id", "text_crc32", "size"])
    total = rows.count()
    passes = walk_length(docs.sparkSession, total, seed)
    return (rows.withColumn("place", permuted(F.col("row"), total, seed, passes)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
        (F.col("place") % shards).cast("int").alias("shard"),
        F.floor(F.col("place") / shards).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard")))


def sharding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document."""
    return shard(read_table(spark, tables_dir, "documents"))
