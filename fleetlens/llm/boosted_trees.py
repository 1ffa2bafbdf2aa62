"""Gradient-boosted decision trees for small training sets that fit on the driver."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Log-odds of the positive class as a sum of shallow trees.

    A tree of depth d is a row of 2^d - 1 (feature, threshold) tests and 2^d leaf values, so a
    whole table of rows walks down a tree with a few array operations.
    """

    start: float = 0.0
    depth: int = 3
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        out = np.full(len(x), self.start)
        rows = np.arange(len(x))
        for features, thresholds, values in self.trees:
            at = np.zeros(len(x), int)
            for _ in range(self.depth):
                at = 2 * at + 1 + (x[rows, features[at]] > thresholds[at])
            out += values[at - len(features)]
        return out


def best_split(x: np.ndarray, slope: np.ndarray, weight: np.ndarray, penalty: float) -> tuple[int, float]:
    """The test that lowers the loss most; ties go to the first feature and lowest threshold."""
    best, found = 1e-9, (0, np.inf)
    total = slope.sum() ** 2 / (weight.sum() + penalty)
    for f in range(x.shape[1]):
        order = np.argsort(x[:, f], kind="stable")
        values = x[order, f]
        cuts = np.flatnonzero(values[1:] > values[:-1])
        if not len(cuts):
            continue
        s, w = np.cumsum(slope[order])[cuts], np.cumsum(weight[order])[cuts]
        gain = s**2 / (w + penalty) + (slope.sum() - s) ** 2 / (weight.sum() - w + penalty) - total
        if gain.max() > best:
            best, i = gain.max(), cuts[gain.argmax()]
            found = f, float(values[i] + values[i + 1]) / 2
    return found


def fit(x: np.ndarray, y: np.ndarray, n_trees: int = 40, depth: int = 3, rate: float = 0.3, penalty: float = 1.0) -> BoostedTrees:
    """Newton boosting of the logistic loss on rows ``x`` with labels ``y`` (0 or 1)."""
    share = np.clip(y.mean(), 0.01, 0.99)
    model = BoostedTrees(float(np.log(share / (1 - share))), depth)
    n_tests = 2**depth - 1
    for _ in range(n_trees):
        p = 1 / (1 + np.exp(-model.log_odds(x)))
        slope, weight = y - p, p * (1 - p)
        features, thresholds = np.zeros(n_tests, int), np.full(n_tests, np.inf)
        at = np.zeros(len(x), int)
        for node in range(n_tests):
            here = np.flatnonzero(at == node)
            if len(here) > 1:
                features[node], thresholds[node] = best_split(x[here], slope[here], weight[here], penalty)
            at[here] = 2 * node + 1 + (x[here, features[node]] > thresholds[node])
        leaves = at - n_tests
        values = rate * np.bincount(leaves, slope, 2**depth) / (np.bincount(leaves, weight, 2**depth) + penalty)
        model.trees.append((features, thresholds, values))
    return model
