"""Gradient-boosted regression trees for two classes, in numpy."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """`trees`: per tree the feature and limit of each inner node, level by level, and the leaves."""

    depth: int = 4
    base: float = 0.0
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3) -> BoostedTrees:
        """Fit the log odds of y (0 or 1). Limits are tried at up to BINS quantiles of a feature."""
        limits = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in x.T]
        binned = np.stack([np.searchsorted(q, column) for q, column in zip(limits, x.T)], 1)
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        model = cls(depth, float(np.log(share / (1 - share))))
        odds = np.full(len(y), model.base)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-odds))
            grad, hess = y - p, p * (1 - p)
            node = np.zeros(len(y), np.int64)
            features, cuts = np.zeros(2**depth - 1, np.int64), np.full(2**depth - 1, np.inf)
            for level in range(depth):
                first, n = 2**level - 1, 2**level
                best = np.full(n, 1e-6)
                for f, q in enumerate(limits):
                    cell = node * BINS + binned[:, f]
                    g = np.bincount(cell, grad, n * BINS).reshape(n, BINS).cumsum(1)
                    h = np.bincount(cell, hess, n * BINS).reshape(n, BINS).cumsum(1)
                    gain = lambda a, b: a * a / (b + 1)
                    gains = gain(g, h) + gain(g[:, -1:] - g, h[:, -1:] - h) - gain(g[:, -1:], h[:, -1:])
                    gains = gains[:, : len(q)]
                    if gains.shape[1]:
                        at = gains.argmax(1)
                        better = gains[np.arange(n), at] > best
                        best = np.where(better, gains[np.arange(n), at], best)
                        features[first : first + n][better] = f
                        cuts[first : first + n][better] = q[at[better]]
                own = first + node
                node = 2 * node + (x[np.arange(len(x)), features[own]] > cuts[own])
            leaves = rate * np.bincount(node, grad, 2**depth) / (np.bincount(node, hess, 2**depth) + 1)
            model.trees.append((features, cuts, leaves))
            odds += leaves[node]
        return model

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        out, rows = np.full(len(x), self.base), np.arange(len(x))
        for features, cuts, leaves in self.trees:
            node = np.zeros(len(x), np.int64)
            for level in range(self.depth):
                own = 2**level - 1 + node
                node = 2 * node + (x[rows, features[own]] > cuts[own])
            out += leaves[node]
        return out
