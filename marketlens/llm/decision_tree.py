"""A small classification tree for a few dozen labelled rows, evaluated on NumPy columns."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Tree:
    """A leaf has ``share``, the part of its training rows labelled 1; others split a feature."""

    share: float
    feature: int = -1
    limit: float = 0.0
    low: Tree | None = None
    high: Tree | None = None

    def predict(self, rows: np.ndarray) -> np.ndarray:
        if self.low is None or self.high is None:
            return np.full(len(rows), self.share)
        below = rows[:, self.feature] <= self.limit
        out = np.empty(len(rows))
        out[below] = self.low.predict(rows[below])
        out[~below] = self.high.predict(rows[~below])
        return out


def _impurity(labels: np.ndarray) -> float:
    share = labels.mean() if len(labels) else 0.0
    return len(labels) * share * (1 - share)


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> Tree:
    """Split greedily by Gini impurity, halfway between neighbouring feature values."""
    best = (_impurity(labels) - 1e-9, -1, 0.0)
    for feature in range(rows.shape[1] if depth else 0):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            below = rows[:, feature] <= limit
            best = min(best, (_impurity(labels[below]) + _impurity(labels[~below]), feature, float(limit)))
    if best[1] < 0:
        return Tree(float(labels.mean()))
    below = rows[:, best[1]] <= best[2]
    return Tree(
        float(labels.mean()), best[1], best[2],
        grow_tree(rows[below], labels[below], depth - 1), grow_tree(rows[~below], labels[~below], depth - 1),
    )
