"""Gradient-boosted trees on numpy arrays: fitted on a bounded sample, applied in tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Trees:
    """Trees of one depth as arrays; the children of node i are 2i + 1 and 2i + 2."""

    base: float
    feature: np.ndarray    # (trees, inner nodes)
    threshold: np.ndarray
    leaf: np.ndarray       # (trees, leaves)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        out = np.full(len(x), self.base, np.float32)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            out += leaf[node - inner]
        return out


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2,
              bins: int = 32, l2: float = 2.0) -> Trees:
    """Boost trees for the logistic loss, with splits at quantiles of each feature."""
    x, y = np.asarray(x, np.float32), np.asarray(y, np.float64)
    n, width = x.shape
    inner, leaves = 2 ** depth - 1, 2 ** depth
    if not n:
        return Trees(0.0, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, leaves)))
    cuts = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0).astype(np.float32).T
    binned = np.stack([np.searchsorted(np.unique(c), x[:, j], "left") for j, c in enumerate(cuts)], 1)
    edges = [np.append(np.unique(c), np.inf) for c in cuts]
    mean = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(mean / (1 - mean)))
    out = Trees(base, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf, np.float32),
                np.zeros((trees, leaves), np.float32))
    score = np.full(n, base)
    cell = binned + np.arange(width) * bins
    for t in range(trees):
        p = sigmoid(score)
        grad, hess = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            at = 2 ** level - 1
            flat = ((node - at)[:, None] * (width * bins) + cell).ravel()
            g, h = (np.bincount(flat, np.repeat(w, width), 2 ** level * width * bins)
                    .reshape(2 ** level, width, bins).cumsum(2) for w in (grad, hess))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + l2) + (all_g - g) ** 2 / (all_h - h + l2) - all_g ** 2 / (all_h + l2)
            gain[(h < 1) | (all_h - h < 1)] = 0
            best = gain.reshape(2 ** level, -1).argmax(1)
            for k, b in enumerate(best):
                j, cut = divmod(int(b), bins)
                if gain[k, j, cut] > 1e-6:
                    out.feature[t, at + k], out.threshold[t, at + k] = j, edges[j][min(cut, len(edges[j]) - 1)]
            node = 2 * node + 1 + (x[np.arange(n), out.feature[t, node]] > out.threshold[t, node])
        g, h = (np.bincount(node - inner, w, leaves) for w in (grad, hess))
        out.leaf[t] = rate * g / (h + l2)
        score += out.leaf[t][node - inner]
    return out


def fit_isotonic(score: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of a rising function from scores to probabilities (pool adjacent violators).

    One row of each label is added at the ends, so no score maps to exactly 0 or 1.
    """
    order = np.argsort(score, kind="stable")
    low, high = (score.min() - 1, score.max() + 1) if len(score) else (-1.0, 1.0)
    pools: list[list[float]] = []  # sum of labels, rows, sum of scores
    for s, label in [(low, 0.0), (low, 0.5), *zip(score[order], y[order], strict=True), (high, 0.5), (high, 1.0)]:
        pools.append([float(label), 1.0, float(s)])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            top = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], top, strict=True)]
    return np.array([s / n for _, n, s in pools]), np.array([t / n for t, n, _ in pools])
