"""Small linear learners over sparse rows, for samples that fit in memory.

A data set is a list of index arrays (the features present in each row,
without repeats) with either one value per feature and row, or none where
the features are indicators.
"""

from __future__ import annotations

import numpy as np


def fit_svm(rows: list[np.ndarray], values: list[np.ndarray], y: np.ndarray, dim: int,
            c: float = 1.0, epochs: int = 20, seed: int = 7) -> tuple[np.ndarray, float]:
    """Linear support vector machine with the hinge loss, by dual coordinate descent.

    Each step solves the dual problem of one row exactly and updates the
    weights with it.  ``y`` holds -1 and 1.  The intercept is the weight of a
    constant feature.
    """
    w, b, alpha = np.zeros(dim), 0.0, np.zeros(len(rows))
    norms = [float(v @ v) + 1.0 for v in values]
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        moved = 0.0
        for i in order.permutation(len(rows)):
            idx, v = rows[i], values[i]
            gradient = y[i] * (float(w[idx] @ v) + b) - 1.0
            new = min(max(alpha[i] - gradient / norms[i], 0.0), c)
            step = (new - alpha[i]) * y[i]
            if step:
                alpha[i] = new
                w[idx] += step * v
                b += step
                moved = max(moved, abs(step))
        if moved < 1e-4 * c:
            break
    return w, b


class Indicators:
    """Rows of present features, kept flat for fast products with a vector."""

    def __init__(self, rows: list[np.ndarray], dim: int):
        self.n, self.dim = len(rows), dim
        self.cols = np.concatenate([*rows, np.zeros(0, dtype=np.int64)]).astype(np.int64)
        self.row = np.repeat(np.arange(self.n), [len(r) for r in rows])

    def times(self, w: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights=w[self.cols], minlength=self.n)

    def transposed_times(self, g: np.ndarray) -> np.ndarray:
        return np.bincount(self.cols, weights=g[self.row], minlength=self.dim)


def sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35.0, 35.0)))
