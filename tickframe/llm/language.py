"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads windows of a text's UTF-8 bytes from both ends and gives every position
a probability for each language; a document's probabilities are the means over its
letters.  It is trained here, by backpropagation through time in numpy, on windows of a
bounded sample of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.llm.labelled import fold
from tickframe.llm.tables import read_table
from tickframe.llm.words import slices, utf8
from tickframe.session import ship_package

SAMPLE_PER_LANGUAGE = 200
HIDDEN = 12
WINDOW = 128
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True


def _gate(x: np.ndarray) -> np.ndarray:
    """The logistic function, in place and by way of tanh, which does not overflow."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


class ByteNetwork:
    """Two gated recurrent layers, one per direction, and a softmax over languages."""

    def __init__(self, languages: int, hidden: int = HIDDEN, seed: int = 3):
        random = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {
            "input": random.normal(0, 0.3, (2, 256, 3 * hidden)).astype(np.float32),
            "state": random.normal(0, hidden ** -0.5, (2, hidden, 3 * hidden)).astype(np.float32),
            "out": random.normal(0, 0.1, (2 * hidden, languages)).astype(np.float32),
            "bias": np.zeros(languages, np.float32),
        }

    def _read(self, codes: np.ndarray, direction: int, trace: list | None = None) -> np.ndarray:
        """States after each byte; ``codes`` is (steps, rows), read backwards for direction 1."""
        h, steps = self.hidden, len(codes)
        table, state = self.weights["input"][direction], self.weights["state"][direction]
        out = np.empty((steps, codes.shape[1], h), np.float32)
        last = np.zeros((codes.shape[1], h), np.float32)
        for t in range(steps) if direction == 0 else range(steps - 1, -1, -1):
            x, u = table[codes[t]], last @ state
            gates = _gate(x[:, :2 * h] + u[:, :2 * h])
            update, reset = gates[:, :h], gates[:, h:]
            new = np.tanh(x[:, 2 * h:] + reset * u[:, 2 * h:])
            if trace is not None:
                trace.append((t, last, update, reset, new, u[:, 2 * h:]))
            last = new + update * (last - new)
            out[t] = last
        return out

    def probabilities(self, codes: np.ndarray, traces: tuple = (None, None)) -> tuple[np.ndarray, np.ndarray]:
        """(steps, rows, languages) probabilities, and the states they come from."""
        states = np.concatenate([self._read(codes, d, traces[d]) for d in (0, 1)], 2)
        scores = states @ self.weights["out"] + self.weights["bias"]
        scores -= scores.max(2, keepdims=True)
        np.exp(scores, out=scores)
        return scores / scores.sum(2, keepdims=True), states

    def gradients(self, codes: np.ndarray, mask: np.ndarray, language: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean cross-entropy over the masked positions."""
        traces, h = ([], []), self.hidden
        p, states = self.probabilities(codes, traces)
        p[:, np.arange(len(language)), language] -= 1
        p *= mask[:, :, None] / max(mask.sum(), 1)
        slope = {name: np.zeros_like(w) for name, w in self.weights.items()}
        slope["out"] = np.tensordot(states, p, ((0, 1), (0, 1)))
        slope["bias"] = p.sum((0, 1))
        back = p @ self.weights["out"].T
        for d in (0, 1):
            carry = np.zeros((codes.shape[1], h), np.float32)
            for t, last, update, reset, new, recurrent in reversed(traces[d]):
                carry = carry + back[t, :, d * h:(d + 1) * h]
                d_new = carry * (1 - update) * (1 - new ** 2)
                d_update = carry * (last - new) * update * (1 - update)
                d_reset = d_new * recurrent * reset * (1 - reset)
                np.add.at(slope["input"][d], codes[t], np.concatenate((d_update, d_reset, d_new), 1))
                d_state = np.concatenate((d_update, d_reset, d_new * reset), 1)
                slope["state"][d] += last.T @ d_state
                carry = carry * update + d_state @ self.weights["state"][d].T
        return slope


def train(texts: list[str], languages: list[int], count: int, steps: int = 160, rows: int = 192,
          window: int = 48, seed: int = 3) -> ByteNetwork:
    """Train on random windows, with every language equally often in a batch."""
    network, random = ByteNetwork(count, seed=seed), np.random.default_rng(seed)
    raw = [np.frombuffer(t.encode(), np.uint8) for t in texts]
    by_language = [[r for r, k in zip(raw, languages, strict=True) if k == c and len(r)] for c in range(count)]
    present = [c for c in range(count) if by_language[c]]
    moments = {n: (np.zeros_like(w), np.zeros_like(w)) for n, w in network.weights.items()}
    for step in range(1, steps + 1 if len(present) > 1 else 1):
        codes, language = np.zeros((window, rows), np.uint8), np.array([present[i % len(present)] for i in range(rows)])
        for i, c in enumerate(language):
            text = by_language[c][random.integers(len(by_language[c]))]
            at = random.integers(max(1, len(text) - window // 2))
            piece = text[at:at + window]
            codes[:len(piece), i] = piece
        for name, slope in network.gradients(codes, _LETTER[codes].astype(np.float32), language).items():
            mean, square = moments[name]
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            rate = 0.02 * min(1, 2 * (1 - step / (steps + 1)))
            network.weights[name] -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-7)
    return network


def document_probabilities(column: pa.Array, network: ByteNetwork) -> np.ndarray:
    """Mean probabilities over the letters of each whole text; zeros where there are none."""
    raw, at = utf8(column)
    languages = len(network.weights["bias"])
    total, letters = np.zeros((len(column), languages)), np.zeros(len(column))
    windows = -(-np.diff(at) // WINDOW)
    text = np.repeat(np.arange(len(column)), windows)
    start = at[:-1][text] + (np.arange(len(text)) - (np.cumsum(windows) - windows)[text]) * WINDOW
    for low in range(0, len(text), 2048):
        owner, begin = text[low:low + 2048], start[low:low + 2048]
        place = begin[None, :] + np.arange(WINDOW)[:, None]
        inside = place < at[1:][owner][None, :]
        codes = np.where(inside, raw[np.minimum(place, len(raw) - 1)], 0).astype(np.uint8)
        mask = _LETTER[codes]
        p, _ = network.probabilities(codes)
        sums = (p * mask[:, :, None]).sum(0)
        for c in range(languages):
            total[:, c] += np.bincount(owner, sums[:, c], len(column))
        letters += np.bincount(owner, mask.sum(0), len(column))
    return total / np.maximum(letters, 1)[:, None]


def fit_language(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> tuple[list[str], ByteNetwork]:
    """Train on at most ``per_language`` documents of each language, none from fold 0 of 5."""
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = (docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & (fold(5) != 0))
              .select("doc_id", "lang").withColumn("_rank", rank).where(F.col("_rank") <= per_language))
    # Languages are few and the rows of each are bounded, so the choice can be broadcast.
    chosen = chosen.select("doc_id", F.col("lang").alias("_lang")).distinct()
    rows = (docs.join(F.broadcast(chosen), "doc_id").where(F.col("text").isNotNull() & F.col("lang").eqNullSafe(F.col("_lang")))
            .select("text", "lang").collect())
    rows.sort()
    names = sorted({r.lang for r in rows})
    return names, train([r.text for r in rows], [names.index(r.lang) for r in rows], max(len(names), 1))


def identify(docs: DataFrame, model: tuple[list[str], ByteNetwork]) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) to all documents.

    A text that is null or has no letter is ``und`` with score 0.  Input columns of those
    names are replaced; the others stay.
    """
    names, network = model
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for row, end in slices(whole.column("text")):
                batch = whole.slice(row, end - row)
                p = document_probabilities(batch.column("text"), network)
                best, score = p.argmax(1), p.max(1)
                raw, at = utf8(batch.column("text"))
                plain = np.concatenate(([0], np.cumsum(_LETTER[raw] & (raw < 128))))
                known = plain[at[1:]] > plain[at[:-1]]
                for i in np.flatnonzero(~known & (np.diff(at) > 0)):
                    known[i] = any(c.isalpha() for c in batch.column("text")[i].as_py())
                known &= len(names) > 0
                found = [names[b] if k else "und" for b, k in zip(best, known, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(found, pa.string()), pa.array(np.where(known, score, 0).astype(float))],
                    names=[*batch.schema.names, "lang_pred", "lang_score"])

    docs = docs.drop("lang_pred", "lang_score")
    return docs.mapInArrow(run, docs.withColumns({"lang_pred": F.lit(""), "lang_score": F.lit(0.0)}).schema)


def language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return identify(docs.select("doc_id", "text"), fit_language(docs)).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
