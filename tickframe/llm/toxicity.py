"""Toxicity scores from gradient-boosted trees over dense text features.

The features are densities of lexicon words and word stems, how near they stand to words
that address the reader, and the rates of capitals, punctuation and disguised words.  The
lexicon is learned: words and stems that mark toxic documents in one part of the
training sample.  A second part fits the trees, a third calibrates their scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.boosting import fit_isotonic, fit_trees
from tickframe.llm.labelled import fold, labelled_sample
from tickframe.llm.tables import read_table
from tickframe.llm.words import slices, span_hashes, utf8, words_of
from tickframe.session import ship_package

SAMPLE_ROWS = 24_000
LEXICON_SIZE = 4096
STEMS = (4, 5, 6, 7)  # word beginnings of so many bytes are looked up beside whole words
# Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = ("you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos "
                 "usted ustedes tú ti tus vosotros").split()
_NEAR = 5
# Digits that stand for letters in disguised words: 0 o, 1 i, 3 e, 4 a, 5 s, 7 t.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[48, 49, 51, 52, 53, 55]] = [111, 105, 101, 97, 115, 116]
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True


def _forms(words, data: np.ndarray) -> list[np.ndarray]:
    """Hashes of each word and of its beginnings (0 where the word is no longer than that)."""
    whole = span_hashes(data, words.start, words.end)
    stems = [np.where(words.end - words.start > n,
                      span_hashes(data, words.start, np.minimum(words.start + n, words.end)) ^ np.uint64(n), 0)
             for n in STEMS]
    return [whole, *stems]


def _label_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every form that occurs in a text, once per text, with the text's label."""
    for whole in batches:
        for row, end in slices(whole.column("text")):
            batch = whole.slice(row, end - row)
            words = words_of(batch.column("text"))
            y = batch.column("y").to_numpy(zero_copy_only=False)
            forms = _forms(words, words.data)
            pairs = np.unique(np.stack([np.concatenate(forms), np.tile(words.text, len(forms)).astype(np.uint64)]),
                              axis=1) if len(words.hash) else np.zeros((2, 0), np.uint64)
            pairs = pairs[:, pairs[0] != 0]
            yield pa.RecordBatch.from_arrays(
                [pa.array(pairs[0].view(np.int64)), pa.array(y[pairs[1].astype(np.int64)].astype(np.int64))],
                names=["form", "y"])


def learn_lexicon(sample: DataFrame, size: int = LEXICON_SIZE) -> np.ndarray:
    """The hashes of up to ``size`` words and stems that mark toxic texts most reliably."""
    forms = sample.mapInArrow(_label_words, "form long, y long").groupBy("form").agg(
        F.sum("y").alias("toxic"), F.count(F.lit(1)).alias("texts"))
    strength = F.col("toxic") / (F.col("texts") + 2)
    top = forms.where((F.col("toxic") >= 5) & (strength > 0.6)).orderBy(
        F.desc(F.col("toxic") * strength), "form").limit(size).collect()
    return np.sort(np.array([r.form for r in top], np.int64).view(np.uint64))


def _rates(data: np.ndarray, at: np.ndarray, flags: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(flags)))
    return (sums[at[1:]] - sums[at[:-1]]) / np.maximum(at[1:] - at[:-1], 1)


def features(column: pa.Array, lexicon: np.ndarray) -> np.ndarray:
    """One row of features per text; an empty text has zeros."""
    words, (raw, at) = words_of(column), utf8(column)
    texts, n = len(column), np.maximum(words.counts, 1)

    def count(flags: np.ndarray) -> np.ndarray:
        return np.bincount(words.text[flags], minlength=texts)

    def listed(hashes: np.ndarray) -> np.ndarray:
        return np.isin(hashes, lexicon) if len(lexicon) else np.zeros(len(hashes), bool)

    plain = [listed(f) for f in _forms(words, words.data)]
    hit = np.logical_or.reduce(plain)
    has_digit = np.add.reduceat(np.append(np.isin(words.data, np.frombuffer(b"013457", np.uint8)), False).astype(
        np.int32), np.stack([words.start, words.end], 1).ravel())[::2] > 0 if len(hit) else hit
    disguised = np.zeros(len(hit), bool)
    if has_digit.any():
        disguised = ~hit & has_digit & np.logical_or.reduce([listed(f) for f in _forms(words, _PLAIN[words.data])])
    hit = hit | disguised
    address = np.isin(words.hash, _ADDRESS)
    sums = np.concatenate(([0], np.cumsum(address)))
    place = np.arange(len(hit))
    near = sums[np.minimum(place + _NEAR + 1, len(hit))] - sums[np.maximum(place - _NEAR, 0)] > 0
    letters = _LETTER[raw]
    upper = (raw >= 65) & (raw < 91)
    marks = (raw > 32) & ~letters & ~((raw >= 48) & (raw < 58))
    inside = marks.copy()  # a mark between two letters, as in "w*rd"
    if len(raw) > 2:
        inside[1:-1] &= letters[:-2] & letters[2:]
    return np.stack([
        count(hit), count(hit) / n, count(plain[0]) / n, *(count(p) / n for p in plain[1:]),
        count(disguised) / n, count(hit & near) / n, count(address) / n, np.log1p(words.counts),
        _rates(raw, at, upper), _rates(raw, at, marks), _rates(raw, at, inside)], 1).astype(np.float32)


_ADDRESS = np.sort(words_of(pa.array([" ".join(SECOND_PERSON)])).hash)


def _sample_features(lexicon: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end in slices(batch.column("text")):
                x = features(batch.column("text").slice(row, end - row), lexicon)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(x), pa.list_(pa.float32())), batch.column("y").slice(row, end - row),
                     batch.column("part").slice(row, end - row)], names=["x", "y", "part"])

    return run


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS):
    """Fit lexicon, trees and calibration on at most ``sample_rows`` labelled documents.

    Only documents outside fold 0 of 5 are used.  ``labels`` has doc_id and toxic.
    """
    ship_package(docs.sparkSession)
    sample = labelled_sample(docs, labels, "toxic", sample_rows, fold(5) != 0)
    lexicon = learn_lexicon(sample.where("part < 40"))
    rows = sample.where("part >= 40").mapInArrow(_sample_features(lexicon), "x array<float>, y long, part long").collect()
    width = features(pa.array([""]), lexicon).shape[1]
    x = np.array([r.x for r in rows], np.float32).reshape(len(rows), width)
    y, part = np.array([r.y for r in rows], float), np.array([r.part for r in rows], int)
    trees = fit_trees(x[part < 85], y[part < 85])
    return lexicon, trees, fit_isotonic(trees.log_odds(x[part >= 85]), y[part >= 85])


def has_learned(model) -> bool:
    """False if the labelled documents told nothing, so that every text gets the same score."""
    return bool(model[1].leaf.any())


def score_toxicity(docs: DataFrame, model) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to all documents; a null text scores as an empty one.

    An input column of that name is replaced; all other columns stay.
    """
    lexicon, trees, (xs, ys) = model
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for row, end in slices(whole.column("text")):
                batch = whole.slice(row, end - row)
                score = np.interp(trees.log_odds(features(batch.column("text"), lexicon)), xs, ys)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score, pa.float64())],
                                                 names=[*batch.schema.names, "toxicity"])

    docs = docs.drop("toxicity")
    return docs.mapInArrow(run, docs.withColumn("toxicity", F.lit(0.0)).schema)


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, and whether it is 0.5 or more."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
