"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  The evidence for a line is its own features and those of the
lines before and after it; a transition score links neighbouring labels.  Forward-backward
gives each line's probability of being good, and a document's quality is their mean
weighted by line length, mapped to a probability on the training sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.boosting import fit_isotonic
from tickframe.llm.labelled import fold, labelled_sample
from tickframe.llm.tables import read_table
from tickframe.llm.words import mix, slices, span_hashes, utf8, words_of
from tickframe.session import ship_package

SAMPLE_ROWS = 6_000
_SLICE = 4 << 20


def line_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features, bytes, text index) of every line; a text without breaks is one line."""
    raw, at = utf8(column)
    breaks = np.flatnonzero(raw == 10)
    start = np.sort(np.concatenate((at[:-1], breaks + 1)), kind="stable")
    # Where texts are empty or end in a break, several lines start at one place.
    text = np.repeat(np.arange(len(column)), np.diff(np.searchsorted(breaks, at)) + 1)
    end = np.append(start[1:], len(raw))
    same = np.append(text[1:] == text[:-1], False)
    end = np.where(same, end - 1, end)
    size = np.maximum(end - start, 1)

    def rate(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(flags)))
        return (sums[end] - sums[start]) / size

    words = words_of(column)
    line = np.searchsorted(start, words.start, "right") - 1
    n_words = np.bincount(line, minlength=len(start))
    first = np.searchsorted(words.start, start)
    repeat = np.zeros(len(words.hash), bool)
    repeat[1:] = (words.hash[1:] == words.hash[:-1]) & (line[1:] == line[:-1])
    length = words.end - words.start
    n = np.maximum(n_words, 1)
    keys = mix(span_hashes(raw, start, end) + text.astype(np.uint64))
    _, first_seen = np.unique(keys, return_index=True)
    again = np.ones(len(start))
    again[first_seen] = 0
    upper = (raw >= 65) & (raw < 91)
    letter = upper | ((raw >= 97) & (raw < 123)) | (raw >= 128)
    stop = np.isin(raw, np.frombuffer(b".,;:'\"-?", np.uint8))
    mark = (raw > 32) & ~letter & ~stop & ~((raw >= 48) & (raw < 58))
    x = np.stack([
        rate(letter), rate(upper), rate(mark), np.sqrt(rate(mark)), rate(stop), rate(raw == 32),
        np.bincount(line, repeat, len(start)) / n, np.bincount(line, length, len(start)) / n / 10,
        np.bincount(line, length <= 3, len(start)) / n, np.log1p(size) / 8, np.log1p(n_words) / 6, again,
        (first < len(words.hash)) & (n_words > 0)], 1)
    return x.astype(np.float32), size, text


def with_neighbours(x: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Each line's features, those of the lines before and after in its text, and a constant."""
    before, after = np.zeros_like(x), np.zeros_like(x)
    same = (text[1:] == text[:-1])[:, None]
    before[1:], after[:-1] = x[:-1] * same, x[1:] * same
    return np.concatenate((x, before, after, np.ones((len(x), 1), np.float32)), 1)


def marginals(unary: np.ndarray, link: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """P(good) of every line, and the expected counts of the four label pairs.

    ``unary`` is a line's score for good over bad, ``link[a, b]`` that of label b after a.
    All texts advance together, one line per step, longest texts first.
    """
    count = np.bincount(text)
    first = np.cumsum(count) - count
    order = np.argsort(-count, kind="stable")
    first, count = first[order], count[order]
    steps = int(count[0]) if len(count) else 0
    active = np.searchsorted(-count, -np.arange(steps), "left")  # texts with more than t lines
    potential = np.exp(np.clip(np.stack([np.zeros_like(unary), unary], 1), -30, 30)).astype(np.float64)
    forward, backward, jump = np.empty_like(potential), np.ones_like(potential), np.exp(link)
    for t in range(steps):
        row = first[:active[t]] + t
        now = potential[row] if t == 0 else (forward[row - 1] @ jump) * potential[row]
        forward[row] = now / now.sum(1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        row = first[:active[t + 1]] + t
        now = (backward[row + 1] * potential[row + 1]) @ jump.T
        backward[row] = now / now.sum(1, keepdims=True)
    both = forward * backward
    pairs = np.flatnonzero(text[1:] == text[:-1])
    joint = forward[pairs][:, :, None] * jump * (potential * backward)[pairs + 1][:, None, :]
    joint /= joint.sum((1, 2), keepdims=True)
    return both[:, 1] / both.sum(1), joint.sum(0)


def fit_field(x: np.ndarray, text: np.ndarray, y: np.ndarray, steps: int = 120, l2: float = 1e-3):
    """Weights and links that make the lines' labels ``y`` likely (gradient ascent with Adam)."""
    weights = np.zeros(x.shape[1] + 4)
    pairs = text[1:] == text[:-1]
    seen = np.bincount(2 * y[:-1][pairs] + y[1:][pairs], minlength=4)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        p, joint = marginals(x @ weights[:-4], weights[-4:].reshape(2, 2), text)
        slope = np.concatenate((x.T @ (y - p), seen - joint.ravel())) / max(len(x), 1) - l2 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights += 0.15 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return weights[:-4].astype(np.float32), weights[-4:].reshape(2, 2)


def raw_quality(column: pa.Array, field) -> np.ndarray:
    """The mean probability of a text's lines to be good, weighted by their lengths."""
    x, size, text = line_features(column)
    good, _ = marginals(with_neighbours(x, text) @ field[0], field[1], text)
    return np.bincount(text, good * size, len(column)) / np.bincount(text, size, len(column))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS):
    """Fit the field on at most ``sample_rows`` labelled documents outside fold 2 of 4.

    ``labels`` has doc_id and quality.  All lines of a document take its label; a fifth of
    the sample maps the weighted means to probabilities.
    """
    rows = labelled_sample(docs, labels, "quality", sample_rows, fold(4) != 2).collect()
    chosen = [r for r in rows if r.part < 80] or rows
    texts = pa.array([r.text for r in chosen], pa.string())
    if not rows:
        return (np.zeros(40, np.float32), np.zeros((2, 2))), fit_isotonic(np.zeros(0), np.zeros(0))
    # In slices, as in tasks: the arrays behind the features take many times the text.
    parts = [(row, line_features(texts.slice(row, end - row))) for row, end in slices(texts)]
    x = np.concatenate([x for _, (x, _, _) in parts])
    text = np.concatenate([text + row for row, (_, _, text) in parts])
    field = fit_field(with_neighbours(x, text), text, np.array([r.y for r in chosen], np.int64)[text])
    rest = [r for r in rows if r.part >= 80] or rows
    texts = pa.array([r.text for r in rest], pa.string())
    score = np.concatenate([raw_quality(texts.slice(row, end - row), field) for row, end in slices(texts)])
    return field, fit_isotonic(score, np.array([r.y for r in rest], float))


def score_quality(docs: DataFrame, model) -> DataFrame:
    """Add ``quality`` (0 to 1) to all documents; a null text scores as one empty line.

    An input column of that name is replaced; all other columns stay.
    """
    field, (xs, ys) = model
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for row, end in slices(whole.column("text"), _SLICE):
                batch = whole.slice(row, end - row)
                score = np.interp(raw_quality(batch.column("text"), field), xs, ys)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score, pa.float64())],
                                                 names=[*batch.schema.names, "quality"])

    docs = docs.drop("quality")
    return docs.mapInArrow(run, docs.withColumn("quality", F.lit(0.0)).schema)


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, and whether it is 0.7 or more."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", (fold(4) == 2).alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= 0.7).cast("int").alias("predicted"))
