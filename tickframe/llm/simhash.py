"""Near-duplicate documents by SimHash fingerprints and Golay-code fuzzy hashing.

A fingerprint has 64 bits, cut into three segments of at most 23 bits.  The binary Golay code
has a codeword within three bits of every 23-bit word, so a segment hashes to the number of
its nearest codeword.  Two segments that differ in one bit have either the same nearest
codeword, or that of the one lies within four bits of the other: a lookup therefore tries
one or six codewords.  Three differing bits leave some segment equal and another one with at
most one difference, or fall on each segment once; then half of the first and half of the
second are equal.  A key joins such an equal part with a fuzzy segment (33 bits or more), and
every pair that meets under a key is verified by counting its differing bits.

Edited copies of one text can crowd a key with thousands of fingerprints.  Crowded ones are
linked without comparing pairs: two fingerprints differ in at most three bits exactly if some
64-bit word lies within one bit of the first and two bits of the second.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.near_groups import components
from tickframe.llm.tables import read_table, stored
from tickframe.llm.words import slices
from tickframe.operators.joins import NARROW_ROWS, sized_for_join
from tickframe.session import ship_package

SHINGLE = 3
SEED = 42
DISTANCE = 3
CROWD = 64  # fingerprints stored under one key up to which pairs are compared
_RUN = 1 << 16  # shingles hashed at a time
_CODE_BITS, _CHECK_BITS = 23, 11
_GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
# Shift and width of the parts of a fingerprint: three segments, and halves of the first two.
_SEGMENTS = [(0, 22), (22, 21), (43, 21)]
_HALVES = [[(0, 11), (11, 11)], [(22, 10), (32, 11)]]


def fingerprint(text: bytes) -> int:
    """A bit is 1 if it is set in over half of the hashes of all three-word shingles.

    Words are separated by ASCII white space and A-Z are lower-cased.  One or two words are
    a single shingle; without words the fingerprint is 0.
    """
    from xxhash import xxh64_intdigest

    text = b" ".join(text.lower().split())
    if not text:
        return 0
    space = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
    count = max(1, len(space) + 2 - SHINGLE)
    start, end = np.append(0, space + 1)[:count], np.append(space, len(text))[-count:]
    ones = np.zeros(64, np.int64)
    for first in range(0, count, _RUN):
        run = slice(first, first + _RUN)
        hashes = np.array([xxh64_intdigest(text[a:b], SEED) for a, b in zip(start[run].tolist(), end[run].tolist(), strict=True)],
                          "<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for row, end in slices(whole.column("text"), 8 << 20):
            batch = whole.slice(row, end - row)
            prints = np.array([fingerprint(t or b"") for t in batch.column("text").cast(pa.binary()).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))],
                                             names=["doc_id", "print"])


def _remainders(words: np.ndarray) -> np.ndarray:
    """The remainder of each 23-bit word by the generator: equal for words that differ by a codeword."""
    words = words.copy()
    for bit in range(_CODE_BITS - 1, _CHECK_BITS - 1, -1):
        words ^= ((words >> bit) & 1) * (_GENERATOR << (bit - _CHECK_BITS))
    return words


def _errors() -> np.ndarray:
    """For each remainder the differences to the nearest codeword and to those four bits away.

    The first column leads to the nearest codeword.  Only words three bits from theirs have
    others within four bits, always five; elsewhere the first entry is repeated.
    """
    patterns = {w: np.array([sum(1 << i for i in bits) for bits in combinations(range(_CODE_BITS), w)]) for w in range(5)}
    out = np.zeros((1 << _CHECK_BITS, 6), np.int64)
    for weight in range(4):
        out[_remainders(patterns[weight])] = patterns[weight][:, None]
    four = patterns[4][np.argsort(_remainders(patterns[4]), kind="stable")]
    at = _remainders(four.reshape(-1, 5)[:, 0])
    out[at, 1:] = four.reshape(-1, 5)
    return out


def segment_codewords(words: np.ndarray, errors: np.ndarray) -> np.ndarray:
    """Numbers of the codewords near each word, the nearest one first."""
    return (words[:, None] ^ errors[_remainders(words)]) >> _CHECK_BITS


def _part(prints: np.ndarray, part: tuple[int, int]) -> np.ndarray:
    return (prints >> part[0]) & ((1 << part[1]) - 1)


def _keys(lookup: bool):
    """(key, print): the ten keys under which a fingerprint is stored, or all it looks up."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        errors = _errors()
        for batch in batches:
            prints = batch.column("print").to_numpy()
            near = [segment_codewords(_part(prints, s), errors)[:, :6 if lookup else 1] for s in _SEGMENTS]
            equal = [(_part(prints, _SEGMENTS[i]), near[j]) for i in range(3) for j in range(3) if i != j]
            equal += [(_part(prints, a) << 11 | _part(prints, b), near[2]) for a in _HALVES[0] for b in _HALVES[1]]
            for kind, (exact, fuzzy) in enumerate(equal):
                keys = (kind << 34 | exact << 12)[:, None] | fuzzy
                new = np.ones(keys.shape, bool)
                new[:, 1:] = keys[:, 1:] != keys[:, :1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[new]), pa.array(np.repeat(prints, new.sum(1)))], names=["key", "print"])

    return run


def _around(distance: int):
    """(point, print): every 64-bit word within ``distance`` bits (1 or 2) of a fingerprint."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.uint64(1) << np.arange(64, dtype=np.uint64)
        flips = np.concatenate(([np.uint64(0)], bits, *([a | b for a, b in combinations(bits, 2)],) * (distance == 2)))
        for whole in batches:
            for row in range(0, len(whole), 256):
                prints = whole.column("print").slice(row, 256).to_numpy()
                points = prints[:, None] ^ flips.view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(points.ravel()), pa.array(np.repeat(prints, len(flips)))],
                                                 names=["point", "print"])

    return run


def close_links(prints: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) that connect all fingerprints (distinct, column print) at most three bits apart."""
    ship_package(prints.sparkSession)
    kept, looked_up = (prints.mapInArrow(_keys(lookup), "key long, print long") for lookup in (False, True))
    kept = stored(kept, "simhash-keys")
    crowded = sized_for_join(stored(kept.groupBy("key").count().where(F.col("count") > crowd).select("key"), "simhash-crowds"), NARROW_ROWS)
    # Spark takes the lookups for as small as the fingerprints, of which they are up to 60 times as
    # many, and would gather them in the driver for a broadcast; likewise the points below.
    pairs = kept.join(crowded, "key", "left_anti").withColumnRenamed("print", "a").join(
        looked_up.withColumnRenamed("print", "b").hint("merge"), "key").where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= DISTANCE)).select("a", "b")

    hubs = kept.join(crowded, "key", "left_semi").select("print").distinct().mapInArrow(_around(1), "point long, print long")
    # A member has 2,081 points, so this side is worth a broadcast for longer than the others.
    hubs = sized_for_join(stored(hubs.groupBy("point").agg(F.min("print").alias("a")), "simhash-hubs"), 5 * NARROW_ROWS)
    members = looked_up.join(crowded, "key", "left_semi").select("print").distinct()
    stars = members.mapInArrow(_around(2), "point long, print long").hint("merge").join(hubs, "point").select("a", F.col("print").alias("b"))
    return pairs.union(stars.where("a != b").distinct())


def group_fingerprints(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hexadecimal digits) and component_id.

    Documents whose fingerprints differ in at most three bits are linked, and component_id is
    the smallest doc_id that links lead to.  A null text is an empty text; texts without words
    share the fingerprint 0.  Rows may repeat; a null doc_id never names a component unless
    all of it lack one.  Other columns are not read.
    """
    ship_package(docs.sparkSession)
    prints = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _fingerprints, "doc_id long, print long"), "simhash")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")), "simhash-prints")
    roots = components(close_links(distinct.select("print"))).withColumnRenamed("node", "print")
    placed = distinct.join(sized_for_join(roots, NARROW_ROWS), "print", "left")
    # Fingerprints without links or copies are components of their own and need no entry.
    several = placed.where("root IS NOT NULL OR n > 1").withColumn("root", F.coalesce("root", "print"))
    smallest = several.groupBy("root").agg(F.min("first").alias("component_id"))
    found = sized_for_join(stored(several.join(smallest, "root").select("print", "component_id"), "simhash-components"), NARROW_ROWS)
    return prints.join(found, "print", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.coalesce("component_id", "doc_id").alias("component_id"))


def simhash_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint and the component of near duplicates of every document."""
    return group_fingerprints(read_table(spark, tables_dir, "documents"))
