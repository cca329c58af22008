"""Near-duplicate documents by consistent weighted sampling over TF-IDF word shingles.

A shingle is five consecutive words; its weight is its number of occurrences times the
mean inverse document frequency of its words.  Improved consistent weighted sampling
draws from each document samples that two documents share with a probability equal to
their weighted Jaccard similarity.  Bands of samples propose pairs, and a pair counts
when its exact weighted Jaccard similarity reaches the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.near_groups import band_keys, overlap, similar_groups, text_keys
from tickframe.llm.tables import read_table
from tickframe.llm.words import mix, slices, words_of
from tickframe.operators.joins import sized_for_join
from tickframe.session import ship_package

SHINGLE = 5
THRESHOLD = 0.8
BANDS, ROWS = 24, 5  # a pair at the threshold shares a band with probability 0.9999, one at 0.3 with 0.06
_SLOTS = 1 << 16
_DRAWS = 1 << 15  # different random numbers per sample


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(48)).astype(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, texts = np.zeros(_SLOTS, np.int64), 0
    for batch in batches:
        texts += len(batch)
        for row, end in slices(batch.column(0)):
            words = words_of(batch.column(0).slice(row, end - row))
            counts += np.bincount(np.unique(words.text * _SLOTS + _slot(words.hash)) % _SLOTS, minlength=_SLOTS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(used, _SLOTS)), pa.array(np.append(counts[used], texts))],
                                     names=["slot", "n"])


def word_weights(texts: DataFrame) -> np.ndarray:
    """Inverse document frequencies over all texts, from 0.5 for words in all to 1 for rare ones.

    Words are counted in 65,536 hashed slots, so the table has one size for any corpus.
    """
    counts = np.zeros(_SLOTS + 1)
    for r in texts.mapInArrow(_count_words, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect():
        counts[r.slot] = r.n
    total = max(counts[-1], 1)
    return (0.5 + 0.5 * np.log((total + 1) / (counts[:-1] + 1)) / np.log(total + 1)).clip(0.5, 1).astype(np.float32)


def shingles(column: pa.Array, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text index, hash, weight) of every shingle; one to four words form a single shingle."""
    words = words_of(column)
    weight = np.concatenate(([0], np.cumsum(idf[_slot(words.hash)], dtype=np.float64)))
    first = np.cumsum(words.counts) - words.counts
    text, item, value = [], [], []
    for length in range(1, SHINGLE + 1):
        hashes, ok = words.run_hashes(length), words.run_ok(length)
        if length < SHINGLE:
            ok = first[words.counts == length]
        at = np.flatnonzero(ok) if length == SHINGLE else ok
        text.append(words.text[at])
        item.append(hashes[at])
        value.append((weight[at + length] - weight[at]) / length)
    return np.concatenate(text), np.concatenate(item), np.concatenate(value)


class WeightedSampler:
    """Signatures by improved consistent weighted sampling.

    The random numbers of a shingle come from a table row chosen by its hash.
    """

    def __init__(self, idf: np.ndarray, bands: int = BANDS, rows: int = ROWS):
        self.idf, self.rows, self.size, self.tables = idf, rows, bands * rows, None

    def _draw(self) -> None:
        random = np.random.default_rng(20240229)
        shape = (self.size, _DRAWS)
        self.tables = (random.gamma(2, 1, shape).astype(np.float32), np.log(random.gamma(2, 1, shape)).astype(np.float32),
                       random.random(shape, np.float32))

    def __call__(self, column: pa.Array) -> np.ndarray:
        if self.tables is None:
            self._draw()
        text, item, weight = shingles(column, self.idf)
        # Equal shingles of a text come together, texts stay contiguous: sort by both.
        key = (text.astype(np.uint64) << np.uint64(40)) | (item >> np.uint64(24))
        key, at, times = np.unique(key, return_index=True, return_counts=True)
        owner = (key >> np.uint64(40)).astype(np.int64)
        log_weight = np.log(weight[at] * times).astype(np.float32)
        slot = _slot(item[at]) % _DRAWS
        start = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else np.zeros(0, np.int64)
        out = np.zeros((len(column), self.size // self.rows), np.uint64)
        if len(start):
            samples = np.empty((len(start), self.size), np.uint32)
            for k in range(self.size):
                r, log_c, beta = (table[k][slot] for table in self.tables)
                level = r * (np.floor(log_weight / r + beta) - beta + 1)
                # The smallest value stands for the sampled shingle and its weight level.
                samples[:, k] = np.minimum.reduceat(log_c - level, start).astype(np.float32).view(np.uint32)
            out[owner[start]] = band_keys(samples, self.rows)
        return out


def weighted_jaccard(idf: np.ndarray):
    def similarity(left: pa.Array, right: pa.Array) -> np.ndarray:
        (text_a, item_a, weight_a), (text_b, item_b, weight_b) = shingles(left, idf), shingles(right, idf)
        return overlap(np.concatenate((text_a, text_b)), np.concatenate((item_a, item_b)),
                       np.concatenate((weight_a, weight_b)),
                       np.arange(len(text_a) + len(text_b)) >= len(text_a), len(left))

    return similarity


def weighted_bags(idf: np.ndarray):
    """The shingles of texts as items: the second occurrence in a text is an item of its own, and so on."""
    def bags(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        text, item, weight = shingles(column, idf)
        order = np.lexsort((item, text))
        text, item, weight = text[order], item[order], weight[order]
        at = np.arange(len(text))
        again = np.append(False, (text[1:] == text[:-1]) & (item[1:] == item[:-1]))[:len(text)]
        turn = at - np.maximum.accumulate(np.where(again, 0, at))
        return text, mix(item + turn.astype(np.uint64)), weight

    return bags


def near_groups(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(h1, h2, root, keep, size) of every distinct text; see ``similar_groups``.

    A null text is an empty text, a null doc_id reads as the largest number.
    """
    ship_package(docs.sparkSession)
    units = docs.select(_owner().alias("owner"), F.coalesce("text", F.lit("")).alias("text"))
    idf = word_weights(units.select("text"))
    return similar_groups(units, WeightedSampler(idf), BANDS, weighted_jaccard(idf), weighted_bags(idf), threshold)


def _owner():
    return F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))


def group_documents(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size and kept.

    keep_id is the smallest doc_id of the group and names it.  Texts without words are
    similar only to equal texts.  Repeated rows share one decision.
    """
    keys = docs.select("doc_id", *(c.alias(n) for n, c in text_keys(F.coalesce("text", F.lit(""))).items()))
    return keys.join(near_groups(docs, threshold), ["h1", "h2"]).select(
        "doc_id", F.when(F.col("keep") < (1 << 63) - 1, F.col("keep")).alias("keep_id"),
        F.col("size").alias("group_size"), (_owner() == F.col("keep")).alias("kept"))


def keep_one_per_group(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that stay, unchanged: of each group the one with the smallest doc_id.

    Where a group has no doc_id at all, every copy of one of its texts stays.
    """
    groups = sized_for_join(near_groups(docs, threshold).where("size > 1").select("h1", "h2", "keep"))
    packed = docs.select(F.struct("*").alias("doc"), _owner().alias("owner"),
                         *(c.alias(n) for n, c in text_keys(F.coalesce("text", F.lit(""))).items()))
    return packed.join(groups, ["h1", "h2"], "left").where("keep IS NULL OR keep = owner").select("doc.*")


def near_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and which document of it stays."""
    return group_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
