"""Gradient-boosted trees for two classes, in NumPy."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Complete trees of one depth over binned features, fitted to the logistic loss."""

    def __init__(self, trees: int = 40, depth: int = 4, rate: float = 0.3, bins: int = 32, least: float = 1.0):
        self.n_trees, self.depth, self.rate, self.bins, self.least = trees, depth, rate, bins, least

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, self.bins + 1)[1:-1])) for c in x.T]
        binned = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T)], 1)
        n, k = x.shape
        self.start = float(np.log((y.mean() + 1e-6) / (1 - y.mean() + 1e-6)))
        total, self.trees = np.full(n, self.start), []
        for _ in range(self.n_trees):
            p = 1 / (1 + np.exp(-total))
            slope, curve = y - p, p * (1 - p)
            feature, cut = np.zeros(2**self.depth, int), np.full(2**self.depth, np.inf)
            at = np.ones(n, int)
            for level in range(self.depth):
                nodes = 2**level
                spot = (at - nodes)[:, None] * k * self.bins + np.arange(k) * self.bins + binned
                shape = (nodes, k, self.bins)
                g, h = (np.bincount(spot.ravel(), np.repeat(w, k), nodes * k * self.bins).reshape(shape).cumsum(2) for w in (slope, curve))
                gain = g**2 / (h + self.least) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + self.least)
                for node, best in enumerate(gain.reshape(nodes, -1).argmax(1)):
                    f, b = divmod(int(best), self.bins)
                    feature[nodes + node] = f
                    cut[nodes + node] = cuts[f][b] if b < len(cuts[f]) else np.inf
                at = 2 * at + (x[np.arange(n), feature[at]] > cut[at])
            leaf = at - 2**self.depth
            value = self.rate * np.bincount(leaf, slope, 2**self.depth) / (np.bincount(leaf, curve, 2**self.depth) + self.least)
            self.trees.append((feature, cut, value))
            total += value[leaf]
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, cut, value in self.trees:
            at = np.ones(len(x), int)
            for _ in range(self.depth):
                at = 2 * at + (x[rows, feature[at]] > cut[at])
            total += value[at - 2**self.depth]
        return 1 / (1 + np.exp(-total))
