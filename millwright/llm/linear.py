"""Sparse logistic regression on hashed features, for samples of bounded size."""

from __future__ import annotations

import zlib
from collections.abc import Iterable

import numpy as np


def hashed(features: Iterable[str]) -> np.ndarray:
    """The distinct features as sorted 32-bit hashes."""
    return np.unique(np.fromiter((zlib.crc32(f.encode("utf-8", "replace")) for f in features), np.int64))


# Cost of a squared weight; keeps weights finite if a feature decides the label.
RIDGE = 1e-4


def _positions(known: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Where the features are in the sorted array `known`, or -1."""
    at = np.minimum(np.searchsorted(known, features), len(known) - 1)
    return np.where(known[at] == features, at, -1) if len(known) else np.full(len(features), -1)


class Rows:
    """Binary feature rows; each row holds distinct column numbers."""

    def __init__(self, rows: list[np.ndarray], width: int):
        self.sizes = np.array([len(r) for r in rows], np.int64)
        self.columns = np.concatenate([np.zeros(0, np.int64), *rows]).astype(np.int64)
        self.row = np.repeat(np.arange(len(rows)), self.sizes)
        self.count, self.width = len(rows), width

    def times(self, w: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, w[self.columns], self.count)

    def back(self, r: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, r[self.row], self.width)


def fit(
    samples: list[np.ndarray],
    labels: np.ndarray,
    twins: list[tuple[np.ndarray, np.ndarray]] = (),
    twin_penalty: float = 0.0,
    sparsity: float = 3e-4,
    least_rows: int = 10,
    steps: int = 150,
) -> tuple[dict[int, float], float]:
    """Weights by feature hash, and the intercept.

    `labels` are probabilities from 0 to 1. `twins` are pairs of feature rows that should
    score alike; the squared difference of their scores costs `twin_penalty` on average.
    With `sparsity`, weights that the data don't support become zero, and the others are then
    fitted once more without it, since it also shrinks them. Features in fewer than `least_rows`
    rows are left out. Without samples the model always answers one half.
    """
    if not len(samples):
        return {}, 0.0
    known, seen = np.unique(np.concatenate([np.zeros(0, np.int64), *samples]), return_counts=True)
    known = known[seen >= least_rows]

    def place(r: np.ndarray) -> np.ndarray:
        at = _positions(known, r)
        return at[at >= 0]

    x = Rows([place(r) for r in samples], len(known))
    left, right = Rows([place(a) for a, _ in twins], len(known)), Rows([place(b) for _, b in twins], len(known))
    y, n, m = np.asarray(labels, float), len(samples), max(1, len(twins))

    def curvature() -> float:
        """Largest eigenvalue of the loss's second derivative, by power iteration."""
        v, size = np.ones(len(known)), 1.0
        for _ in range(12):
            u = x.back(x.times(v)) / (4 * n)
            if len(twins):
                d = left.times(v) - right.times(v)
                u = u + 2 * twin_penalty * (left.back(d) - right.back(d)) / m
            size = float(np.linalg.norm(u)) or 1.0
            v = u / size
        return 1.1 * size + 0.25

    rate = 1 / curvature()
    w, bias, ahead, ahead_bias, pace = np.zeros(len(known)), 0.0, np.zeros(len(known)), 0.0, 1.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(x.times(ahead) + ahead_bias, -30, 30))) - y
        slope = x.back(error) / n + RIDGE * ahead
        if len(twins):
            d = left.times(ahead) - right.times(ahead)
            slope += 2 * twin_penalty * (left.back(d) - right.back(d)) / m
        new = ahead - rate * slope
        new = np.sign(new) * np.maximum(np.abs(new) - rate * sparsity, 0)
        new_bias = ahead_bias - rate * error.mean()
        new_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = new + (pace - 1) / new_pace * (new - w)
        ahead_bias = new_bias + (pace - 1) / new_pace * (new_bias - bias)
        w, bias, pace = new, new_bias, new_pace
    used = np.flatnonzero(w)
    if sparsity:
        strong = known[used]

        def kept(r: np.ndarray) -> np.ndarray:
            return r[_positions(strong, r) >= 0]

        again = [(kept(a), kept(b)) for a, b in twins]
        return fit([kept(r) for r in samples], labels, again, twin_penalty, 0.0, least_rows, steps)
    return dict(zip(known[used].tolist(), w[used].tolist())), float(bias)


class Scorer:
    """Applies a fitted model; remembers the weights of features it has met."""

    def __init__(self, weights: dict[int, float], bias: float, remembered: int = 300_000):
        self.weights, self.bias, self.remembered, self.known = weights, bias, remembered, {}

    def probability(self, features: set[str]) -> float:
        total, known = self.bias, self.known
        for f in features:
            w = known.get(f)
            if w is None:
                if len(known) >= self.remembered:
                    known.clear()
                w = known[f] = self.weights.get(zlib.crc32(f.encode("utf-8", "replace")), 0.0)
            total += w
        return float(1 / (1 + np.exp(-max(-30.0, min(30.0, total)))))
