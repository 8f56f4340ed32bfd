"""Gradient-boosted trees for yes-or-no labels, small enough to train beside a job."""

from __future__ import annotations

import numpy as np

BINS = 32


class BoostedTrees:
    """Trees of a fixed depth over binned features; ``predict`` gives log-odds."""

    def __init__(self, trees: int = 50, depth: int = 4, rate: float = 0.3, penalty: float = 1.0):
        self.trees, self.depth, self.rate, self.penalty = trees, depth, rate, penalty

    def fit(self, features: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Train on rows of numbers and labels 0 or 1; the same rows give the same trees."""
        quantiles = np.quantile(features, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
        self.edges = [np.unique(edges) for edges in quantiles]
        binned = self._binned(features)
        self.base = float(np.log((labels.mean() + 1e-6) / (1 - labels.mean() + 1e-6)))
        odds = np.full(len(labels), self.base)
        self.splits, self.values = [], []
        for _ in range(self.trees):
            chance = 1 / (1 + np.exp(-odds))
            leaf, splits = self._grow(binned, labels - chance, chance * (1 - chance))
            gains = np.bincount(leaf, labels - chance, 1 << self.depth)
            values = self.rate * gains / (np.bincount(leaf, chance * (1 - chance), 1 << self.depth) + self.penalty)
            self.splits.append(splits)
            self.values.append(values)
            odds += values[leaf]
        return self

    def _binned(self, features: np.ndarray) -> np.ndarray:
        columns = [np.searchsorted(edges, column, "right") for edges, column in zip(self.edges, features.T)]
        return np.stack(columns, axis=1).astype(np.int16) if len(features) else np.zeros(features.shape, np.int16)

    def _grow(self, binned: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Split all nodes of a level at once, each where it gains most; returns each row's leaf."""
        node, splits = np.zeros(len(binned), np.int64), []
        for level in range(self.depth):
            nodes = 1 << level
            best = np.full(nodes, -1.0)
            split = np.tile(np.array([0, BINS]), (nodes, 1))  # by default all rows go left
            for k in range(binned.shape[1]):
                cell = node * BINS + binned[:, k]
                g, h = (np.bincount(cell, x, nodes * BINS).reshape(nodes, BINS).cumsum(axis=1) for x in (slope, curve))
                score = lambda a, b: a * a / (b + self.penalty)
                gain = score(g, h) + score(g[:, -1:] - g, h[:, -1:] - h) - score(g[:, -1:], h[:, -1:])
                at = gain.argmax(axis=1)
                better = gain[np.arange(nodes), at] > np.maximum(best, 1e-9)
                best[better] = gain[better, at[better]]
                split[better] = np.stack((np.full(nodes, k), at), axis=1)[better]
            splits.append(split)
            node = 2 * node + (binned[np.arange(len(binned)), split[node, 0]] > split[node, 1])
        return node, splits

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Log-odds of label 1 for each row."""
        binned, rows = self._binned(features), np.arange(len(features))
        odds = np.full(len(features), self.base)
        for splits, values in zip(self.splits, self.values):
            node = np.zeros(len(features), np.int64)
            for split in splits:
                chosen = split[node]
                node = 2 * node + (binned[rows, chosen[:, 0]] > chosen[:, 1])
            odds += values[node]
        return odds
