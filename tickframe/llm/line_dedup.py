"""Fuzzy deduplication of lines across a corpus, by MinHash over character shingles.

Lines whose sets of ten-character shingles have a Jaccard similarity of 0.8 or more are
linked, and of each connected component one line stays: the first one in the document
with the smallest doc_id.  Lines under ``MIN_CHARS`` characters (headings, "Yes.") recur
in unrelated texts and are left alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.near_groups import band_keys, similar_groups, text_keys
from tickframe.llm.tables import read_table, stored
from tickframe.llm.words import ranges
from tickframe.operators.joins import sized_for_join

SHINGLE = 10
THRESHOLD = 0.8
BANDS, ROWS = 12, 4  # a pair at the threshold shares a band with probability 0.998
MIN_CHARS = 24
_NO_ID = (1 << 63) - 1
_CACHED = 1 << 16  # shingles worked on at a time


def char_shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(line index, 32-bit hash) of every run of ten characters; shorter lines have none."""
    lines = column.to_pylist()
    chars = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32)
    size = np.fromiter(map(len, lines), np.int64, len(lines))
    if len(chars) < SHINGLE:
        return np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def joined(left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
        """Hashes of runs whose last ``length`` characters have the hashes ``right``."""
        return left[:len(right)] * np.uint32(pow(0x01000193, length, 1 << 32)) + right

    two = joined(chars, chars[1:], 1)
    four = joined(two, two[2:], 2)
    hashed = joined(joined(four, four[4:], 4), two[8:], 2)
    hashed ^= hashed >> np.uint32(15)
    hashed *= np.uint32(0x2C1B3C6D)
    hashed ^= hashed >> np.uint32(12)
    # The last nine characters of a line begin no run.
    whole = np.ones(len(chars), bool)
    ends = np.cumsum(size)
    for back in range(1, SHINGLE):
        whole[(ends - back)[size >= back]] = False
    return np.repeat(np.arange(len(lines)), np.maximum(size - SHINGLE + 1, 0)), hashed[whole[:len(hashed)]]


def min_hashes(column: pa.Array) -> np.ndarray:
    line, item = char_shingles(column)
    out = np.zeros((len(column), BANDS), np.uint64)
    if len(line):
        start = np.flatnonzero(np.append(True, line[1:] != line[:-1]))
        random = np.random.default_rng(5)
        factors = random.integers(0, 1 << 31, (BANDS * ROWS, 2), np.uint32) * np.uint32(2) + np.uint32(1)
        samples = np.empty((len(factors), len(start)), np.uint32)
        ends = np.append(start, len(item))
        # Portions that stay in the processor's cache, and one buffer for all of a portion's hashes.
        for row, end in ranges(ends, _CACHED):
            part = item[ends[row]:ends[end]]
            mixed = np.empty_like(part)
            for (a, b), sample in zip(factors, samples, strict=True):
                np.multiply(part, a, out=mixed)
                np.add(mixed, b, out=mixed)
                np.minimum.reduceat(mixed, start[row:end] - start[row], out=sample[row:end])
        out[line[start]] = band_keys(samples.T, ROWS)
    return out


def jaccard(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Jaccard similarity of the sets of shingles."""
    (line_a, item_a), (line_b, item_b) = char_shingles(left), char_shingles(right)
    pair, item = np.concatenate((line_a, line_b)).astype(np.uint64), np.concatenate((item_a, item_b)).astype(np.uint64)
    second = np.arange(len(pair)) >= len(line_a)
    entries = np.sort((pair << np.uint64(33)) | (item << np.uint64(1)) | second)
    entries = entries[np.append(True, entries[1:] != entries[:-1])[:len(entries)]]
    # A shingle that both sets of a pair hold now stands twice in a row.
    items = entries >> np.uint64(1)
    both = np.bincount((items[1:][items[1:] == items[:-1]] >> np.uint64(32)).astype(np.int64), minlength=len(left))
    either = np.bincount((items >> np.uint64(32)).astype(np.int64), minlength=len(left)) - both
    return np.divide(both, either, out=np.zeros(len(left)), where=either > 0)


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(line index, shingle, 1) of every different shingle of each line."""
    line, item = char_shingles(column)
    entries = np.unique((line.astype(np.uint64) << np.uint64(32)) | item)
    return (entries >> np.uint64(32)).astype(np.int64), entries & np.uint64(0xFFFFFFFF), np.ones(len(entries), np.float32)


def _lines(docs: DataFrame, *columns) -> DataFrame:
    """(owner, ..., line_no, text) of every line that is long enough to compare."""
    owner = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("owner")
    return docs.select(owner, *columns, F.posexplode(F.split("text", "\n")).alias("line_no", "text")).where(
        F.char_length("text") >= MIN_CHARS)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(owner, t1, t2, drop): the numbers of the lines to drop, for each document that has any.

    t1 and t2 are hashes of the document's text.
    """
    groups = similar_groups(_lines(docs), min_hashes, BANDS, jaccard, shingle_sets, THRESHOLD)
    shared = sized_for_join(stored(groups.where("size > 1").drop("size"), "shared-lines"))
    whole = text_keys(F.col("text"))
    lines = _lines(docs, whole["h1"].alias("t1"), whole["h2"].alias("t2"))
    keys = lines.select("owner", "t1", "t2", "line_no", *(c.alias(n) for n, c in text_keys(F.col("text")).items()))
    document = ["owner", "t1", "t2"]
    # Distinct line numbers first: rows repeated in full then count as one document.
    at = keys.join(shared, ["h1", "h2"]).select(*document, "root", "keep", "line_no").distinct()
    by_group = at.groupBy(*document, "root", "keep").agg(F.array_sort(F.collect_list("line_no")).alias("at"))
    first_stays = F.when(F.col("owner") == F.col("keep"), F.slice("at", F.lit(2), F.size("at"))).otherwise(F.col("at"))
    return by_group.withColumn("drop", first_stays).where(F.size("drop") > 0).groupBy(*document).agg(
        F.flatten(F.collect_list("drop")).alias("drop"))


def _rewritten(docs: DataFrame) -> DataFrame:
    """doc, the row of ``docs`` with repeated lines taken out of its text, and how many were removed."""
    drops = sized_for_join(stored(repeated_lines(docs.select("doc_id", "text")), "dropped-lines"))
    whole = text_keys(F.col("text"))
    packed = docs.select(F.struct("*").alias("doc"), F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("owner"),
                         whole["h1"].alias("t1"), whole["h2"].alias("t2"))
    lines = F.split("doc.text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("drop"))
    text = F.when(F.size("drop") == F.size(lines), "").otherwise(
        F.array_join(F.transform(left, lambda i: F.get(F.col("lines"), i)), "\n"))
    return packed.join(drops, ["owner", "t1", "t2"], "left").withColumn("lines", F.when(F.col("drop").isNotNull(), lines)).select(
        F.when(F.col("drop").isNull(), F.col("doc")).otherwise(F.col("doc").withField("text", text)).alias("doc"),
        F.coalesce(F.size("drop"), F.lit(0)).alias("removed"))


def dedup_lines(docs: DataFrame) -> DataFrame:
    """All documents with repeated lines taken out of ``text``, and ``lines_removed``.

    A null text stays null.  An input column named lines_removed is replaced; the others
    stay.  Rows repeated in full are treated alike.
    """
    return _rewritten(docs.drop("lines_removed")).select("doc.*", F.col("removed").alias("lines_removed"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents after ``dedup_lines``, without those whose every line went."""
    return _rewritten(docs).where((F.col("removed") == 0) | F.col("doc.text").rlike("\\S")).select("doc.*")


def line_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text of every document without repeated lines, and how many were removed."""
    return dedup_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
