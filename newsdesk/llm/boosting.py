"""Gradient-boosted trees for two classes, in numpy.

Every level of a tree asks one question of all rows (a feature above a
threshold), so a tree is a short list of questions and a table of leaf values.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Per tree: the features and thresholds of its levels, and its leaves' log odds."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves):
            total += leaves[((rows[:, features] > thresholds) << np.arange(len(features))).sum(1)]
        return total


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.3, bins: int = 24, ridge: float = 5.0) -> Trees:
    """Fit by Newton steps on the logistic loss; thresholds are quantiles of each feature."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, rows.T)], 1)
    odds, fitted = np.zeros(len(rows)), []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        slope, weight = labels - chance, chance * (1 - chance)
        leaf, questions = np.zeros(len(rows), np.int64), []
        for level in range(depth):
            best = (-np.inf, 0, 0)
            for f, cut in enumerate(cuts):
                cells = leaf * (bins + 1) + binned[:, f]
                size = (bins + 1) << level
                below = [np.bincount(cells, w, size).reshape(-1, bins + 1).cumsum(1) for w in (slope, weight)]
                above = [part[:, -1:] - part for part in below]
                gain = (below[0] ** 2 / (below[1] + ridge) + above[0] ** 2 / (above[1] + ridge)).sum(0)[:len(cut)]
                if gain.max() > best[0]:
                    best = (gain.max(), f, int(gain.argmax()))
            _, f, k = best
            questions.append((f, cuts[f][k]))
            leaf |= (rows[:, f] > cuts[f][k]).astype(np.int64) << level
        values = rate * np.bincount(leaf, slope, 1 << depth) / (np.bincount(leaf, weight, 1 << depth) + ridge)
        odds += values[leaf]
        fitted.append((*zip(*questions), values))
    features, thresholds, leaves = zip(*fitted)
    return Trees(np.array(features), np.array(thresholds), np.array(leaves))
