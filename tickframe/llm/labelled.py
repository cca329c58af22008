"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds`` (null id: fold of '')."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, allowed: Column) -> DataFrame:
    """(text, y, part) of at most ``rows`` documents whose label is known and ``allowed`` holds.

    The documents with the lowest id hashes are taken, so the sample is the same on every
    run.  ``part`` (0 to 99) comes from the same hash and serves to split the sample.
    Documents with contradicting labels are left out.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & allowed)
             .groupBy("doc_id").agg(F.min(label).cast("long").alias("y"), F.max(label).alias("_top"))
             .where(F.col("y") == F.col("_top")).drop("_top"))
    mixed = F.xxhash64("doc_id", F.lit(7))
    chosen = known.withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(100))).orderBy(
        mixed, "doc_id").limit(rows)
    # The sample's size is a parameter, so it can be broadcast whatever the corpus holds.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "y", "part")
