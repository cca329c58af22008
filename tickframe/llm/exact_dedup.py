"""Exact deduplication through an extendible-hash index in shared files.

The index maps a 64-bit hash of each text to a slot.  A directory over the leading hash
bits says which bucket holds a slot: a bucket with more than ``bucket_slots`` slots
splits on its next bit, doubling the directory where needed, so buckets stay even when
the hashes are not.  The slots are written bucket by bucket.

A slot used by one document is settled by its hash alone.  Where documents share a slot,
their texts are compared byte by byte, and different texts with one hash form a chain
in the slot.  Only those texts are shuffled, by bucket, hash and text, each distinct text
once per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.tables import read_table, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """The text with A-Z lower-cased and nothing else changed; null becomes empty.

    ``lower`` also maps letters outside A-Z, so it serves only texts that are all ASCII,
    where it is much faster than ``translate``.
    """
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER))


def directory(slots: DataFrame, bucket_slots: int, first_bits: int, most_bits: int) -> DataFrame:
    """(entry, bucket): for each value of the leading ``most_bits`` hash bits its bucket.

    A bucket is named by its own leading bits with a 1 before them.  Starting from
    ``first_bits``, an overfull bucket splits on its next bit until it fits or
    ``most_bits`` are used.  The directory has at most ``2 ** most_bits`` rows.
    """
    entries = slots.groupBy(F.shiftrightunsigned("hash", 64 - most_bits).alias("entry")).agg(
        F.count(F.lit(1)).alias("n"))
    depths = F.explode(F.sequence(F.lit(first_bits), F.lit(most_bits)))
    name = F.expr(f"shiftright(entry, {most_bits} - depth) + shiftleft(1L, depth)")
    levels = entries.withColumn("depth", depths).withColumn("bucket", name)
    fits = (levels.groupBy("bucket", "depth").agg(F.sum("n").alias("n"))
            .where((F.col("n") <= bucket_slots) | (F.col("depth") == most_bits)))
    return (levels.select("entry", "bucket").join(fits.select("bucket", "depth"), "bucket")
            .groupBy("entry").agg(F.min_by("bucket", "depth").alias("bucket")))


def exact_groups(docs: DataFrame, bucket_slots: int = 1_000_000, first_bits: int = 8,
                 most_bits: int = 16, hash_bits: int = 64) -> DataFrame:
    """Find documents with equal texts (A-Z compared without case).

    Returns one row per document: doc_id, keep_id (the largest doc_id among equal texts),
    group_size, kept and text_sha256 (of the normalised text).  A null text is an empty
    text.  A null doc_id stays only where no equal text has an id.  Repeated rows count
    towards group_size and share one decision.  Other columns are ignored.
    ``hash_bits`` below 64 makes hashes collide, to exercise the chains.
    """
    text = normalised(F.col("text"))
    whole = F.xxhash64("norm")
    hashed = whole if hash_bits == 64 else F.shiftleft(whole, 64 - hash_bits)
    keys = docs.select("doc_id", text.alias("norm")).select(
        "doc_id", hashed.alias("hash"), F.sha2("norm", 256).alias("text_sha256"))
    keys = stored(keys, "exact-keys")
    slots = keys.groupBy("hash").agg(F.count(F.lit(1)).alias("rows"), F.max("doc_id").alias("top"))
    slots = stored(slots, "exact-slots")
    entry = F.shiftrightunsigned("hash", 64 - most_bits)
    buckets = F.broadcast(directory(slots, bucket_slots, first_bits, most_bits))
    index = stored(slots.withColumn("entry", entry).join(buckets, "entry")
                   .repartitionByRange("bucket", "hash")
                   .sortWithinPartitions("bucket", "hash")
                   .select("bucket", "hash", "rows", "top"), "exact-index")

    alone = F.col("rows") == 1
    shared = index.where(~alone).select("hash", "bucket")
    texts = docs.select("doc_id", text.alias("norm")).select("doc_id", "norm", hashed.alias("hash"))
    chains = (texts.join(shared, "hash")
              .groupBy("bucket", "hash", "norm")
              .agg(F.count(F.lit(1)).alias("group_size"), F.max("doc_id").alias("keep_id"))
              .select("hash", F.sha2("norm", 256).alias("text_sha256"), "group_size", "keep_id"))
    single = keys.join(index.where(alone).select("hash"), "hash").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        "text_sha256")
    grouped = keys.join(chains, ["hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", "text_sha256")
    return single.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")


def exact_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of all documents stay when equal texts are reduced to one."""
    return exact_groups(read_table(spark, tables_dir, "documents"))
