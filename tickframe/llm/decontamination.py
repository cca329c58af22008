"""Benchmark decontamination: find word windows of test items inside documents.

The windows of the test items form a hash set of flat arrays, which is built once and
broadcast.  Each document is scanned once: a small bit table turns away nearly all of its
windows, the hash set settles the rest, and a hit counts only after its words have been
compared.  The set's size is bounded: a benchmark with more text than ``block_bytes`` is split into blocks,
and the documents pass through one scan per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.tables import read_table
from tickframe.llm.words import slices, words_of
from tickframe.session import ship_package

WINDOW = 13
BLOCK_BYTES = 32 << 20
_TABLE_BITS = 20


def _phrase(data: np.ndarray, start: np.ndarray, end: np.ndarray, at: int, length: int) -> bytes:
    return b" ".join(data[start[i]:end[i]].tobytes() for i in range(at, at + length))


class WindowSet:
    """All windows of some test items, by length and sorted by hash.

    A window is kept as its hash, its item and the place of its first word among the words
    of all items: about 20 bytes besides the text.
    """

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.names = sorted({name for name, _ in items})
        number = {name: i for i, name in enumerate(self.names)}
        owner = np.array([number[name] for name, _ in items], np.int32)
        column = pa.array([text for _, text in items], pa.string())
        texts, parts, size, n_words = [], {}, 0, 0
        for row, stop in slices(column):
            words = words_of(column.slice(row, stop - row))
            lengths = np.minimum(words.counts, window)
            for length in np.unique(lengths[lengths > 0]).tolist():
                at = np.flatnonzero(words.run_ok(length))
                at = at[lengths[words.text[at]] == length]
                parts.setdefault(length, []).append(
                    (words.run_hashes(length)[at], (at + n_words).astype(np.int32), owner[row + words.text[at]]))
            texts.append((words.data, (words.start + size).astype(np.int32), (words.end + size).astype(np.int32)))
            size, n_words = size + len(words.data), n_words + len(words.hash)
        self.words = tuple(map(np.concatenate, zip(*texts, strict=True))) if texts else ()
        self.windows, self.tables = {}, {}
        for length, found in parts.items():
            hashes, at, owners = map(np.concatenate, zip(*found, strict=True))
            order = np.argsort(hashes, kind="stable")
            self.windows[length] = hashes[order], at[order], owners[order]
            self.tables[length] = np.zeros(1 << _TABLE_BITS, bool)
            self.tables[length][self._slot(hashes)] = True

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def _owners(self, length: int, value: int) -> dict[bytes, list[int]]:
        """The phrases with this hash, and the items that hold each."""
        hashes, at, owners = self.windows[length]
        first, end = (int(np.searchsorted(hashes, np.uint64(value), side)) for side in ("left", "right"))
        phrases: dict[bytes, set[int]] = {}
        for place, item in zip(at[first:end].tolist(), owners[first:end].tolist(), strict=True):
            phrases.setdefault(_phrase(*self.words, place, length), set()).add(item)
        return {phrase: sorted(items) for phrase, items in phrases.items()}

    def hits(self, words) -> Iterator[tuple[int, int, list[int]]]:
        """(first word, length, items) of every window that occurs in the texts."""
        for length, table in self.tables.items():
            hashes = words.run_hashes(length)
            maybe = np.flatnonzero(table[self._slot(hashes)] & words.run_ok(length))
            known: dict[int, dict[bytes, list[int]]] = {}
            for at, value in zip(maybe.tolist(), hashes[maybe].tolist(), strict=True):
                if value not in known:
                    known[value] = self._owners(length, value)
                owners = known[value] and known[value].get(_phrase(words.data, words.start, words.end, at, length))
                if owners:
                    yield at, length, owners


def _joined_spans(covered: np.ndarray) -> np.ndarray:
    """[first, end) pairs of the runs of True."""
    edges = np.diff(np.concatenate(([0], covered.astype(np.int8), [0])))
    return np.flatnonzero(edges).astype(np.int32)


def _scan(windows):
    """Add a block's hits to the columns _words, _spans and _items."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = windows.value
        for whole in batches:
            text = whole.column("text")
            for row, end in slices(text):
                batch = whole.slice(row, end - row)
                words = words_of(batch.column("text"))
                first = np.cumsum(words.counts) - words.counts
                covered = np.zeros(len(words.hash), bool)
                found: dict[int, set[str]] = {}
                for at, length, owners in known.hits(words):
                    covered[at:at + length] = True
                    found.setdefault(int(words.text[at]), set()).update(known.names[o] for o in owners)
                spans, names = [], []
                for i, (old, seen) in enumerate(zip(batch.column("_spans"), batch.column("_items"), strict=True)):
                    if i in found or len(old):
                        mark = covered[first[i]:first[i] + words.counts[i]]
                        for a, b in np.asarray(old.as_py(), np.int64).reshape(-1, 2):
                            mark[a:b] = True
                        spans.append(_joined_spans(mark))
                        names.append(sorted(found.get(i, set()) | set(seen.as_py())))
                    else:
                        spans.append([])
                        names.append([])
                keep = {n: batch.column(n) for n in batch.schema.names}
                keep |= {"_words": pa.array(words.counts, pa.int64()), "_spans": pa.array(spans, pa.list_(pa.int32())),
                         "_items": pa.array(names, pa.list_(pa.string()))}
                yield pa.RecordBatch.from_arrays(list(keep.values()), names=list(keep))

    return scan


def _item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """The test items in lists of about ``block_bytes`` of text, so any benchmark fits."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                             F.coalesce("text", F.lit("")).alias("text"))
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-total // block_bytes))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        yield [tuple(r) for r in part.distinct().collect()]


def find_overlap(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Mark the words of each document that lie inside a window of a test item.

    ``benchmark`` has item_id and text.  A window is ``window`` consecutive words of an
    item, or all words of a shorter one; items without words are skipped.  A null item_id
    reads as an empty string, and repeated items count once.  Returns the documents with
    the columns overlap_words (words in the text, 0 for null), overlap_spans ([first, end)
    word positions of the marked runs, flattened) and overlap_items (sorted ids of the
    items that occur); input columns of those names are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.drop("overlap_words", "overlap_spans", "overlap_items", "_words", "_spans", "_items")
    marked = docs.withColumns({"_words": F.lit(0).cast("long"), "_spans": F.array().cast("array<int>"),
                               "_items": F.array().cast("array<string>")})
    for items in _item_blocks(benchmark, block_bytes):
        windows = spark.sparkContext.broadcast(WindowSet(items, window))
        marked = marked.mapInArrow(_scan(windows), marked.schema)
    return marked.withColumnsRenamed(
        {"_words": "overlap_words", "_spans": "overlap_spans", "_items": "overlap_items"})


def judged(marked: DataFrame) -> DataFrame:
    """Add n_hit (marked words) and contaminated: any, and at least one word in twenty."""
    n_hit = F.aggregate("overlap_spans", F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).alias("sign")),
                        lambda a, x: F.struct((a["n"] + a["sign"] * x).alias("n"), (-a["sign"]).alias("sign")),
                        lambda a: a["n"])
    return marked.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("overlap_words")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents of which less than a twentieth overlaps the benchmark, unchanged."""
    packed = docs.select(F.struct("*").alias("doc"), "text")  # so that no column can clash with those added
    return judged(find_overlap(packed, benchmark)).where(~F.col("contaminated")).select("doc.*")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for row, end in slices(whole.column("text")):
            batch = whole.slice(row, end - row)
            words = words_of(batch.column("text"))
            first = np.cumsum(words.counts) - words.counts
            texts = batch.column("text").to_pylist()
            base = np.cumsum([0, *(len((t or "").encode()) for t in texts)])
            for i, spans in enumerate(batch.column("overlap_spans").to_pylist()):
                raw = (texts[i] or "").encode()
                for a, b in reversed(list(zip(spans[::2], spans[1::2], strict=True))):
                    begin, stop = words.start[first[i] + a] - base[i], words.end[first[i] + b - 1] - base[i]
                    raw = raw[:begin] + raw[stop:]
                texts[i] = raw.decode() if spans else texts[i]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))


def remove_spans(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All documents, with the overlapping passages cut out of their texts."""
    marked = find_overlap(docs, benchmark)
    return marked.mapInArrow(_cut, marked.schema).select(*docs.columns)


def decontamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the words inside benchmark windows, the items found and the verdict."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    marked = find_overlap(docs, read_table(spark, tables_dir, "benchmark"))
    return judged(marked).select(
        "doc_id", F.col("overlap_words").alias("n_words"), "n_hit",
        F.size("overlap_items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("overlap_items"), ","), 256).alias("items_sha256"), "contaminated")
