"""Gradient-boosted trees for yes-or-no labels, with monotonic features, as flat numpy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Complete binary trees of one depth.  Node i has children 2i + 1 (value <= limit) and 2i + 2."""

    feature: np.ndarray  # trees x inner nodes
    limit: np.ndarray
    leaf: np.ndarray  # trees x leaves
    start: float

    def margins(self, values: np.ndarray) -> np.ndarray:
        """Log-odds of each row of ``values``."""
        total = np.full(len(values), self.start)
        rows = np.arange(len(values))
        inner = self.feature.shape[1]
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf, strict=True):
            node = np.zeros(len(values), np.int64)
            while node.size and node[0] < inner:
                node = 2 * node + 1 + (values[rows, feature[node]] > limit[node])
            total += leaf[node - inner]
        return total


def fit_trees(values: np.ndarray, labels: np.ndarray, monotonic: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 48, damping: float = 5.0) -> Trees:
    """Fit trees to 0/1 labels.

    ``monotonic`` has +1 for features whose growth may never lower the score,
    -1 for those that may never raise it, and 0 for the rest.  A split that
    breaks this is not taken, and both sides then stay on their side of the
    middle of the two values.
    """
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in values.T]
    binned = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, values.T, strict=True)], 1)
    mean = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(mean / (1 - mean)))
    inner = 2**depth - 1
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), start)
    margin = np.full(len(labels), start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(labels), np.int64)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        for level in range(depth):
            first, many = 2**level - 1, 2**level
            best = np.full(many, 1e-6)
            middle = np.zeros(many)
            for f, cut in enumerate(cuts):
                if not len(cut):
                    continue
                width = len(cut) + 1
                key = (node - first) * width + binned[:, f]
                g = np.bincount(key, slope, many * width).reshape(many, width)
                h = np.bincount(key, bend, many * width).reshape(many, width)
                gl, hl = g.cumsum(1)[:, :-1], h.cumsum(1)[:, :-1]
                g, h = g.sum(1, keepdims=True), h.sum(1, keepdims=True)
                bound = low[first : first + many, None], high[first : first + many, None]
                left, right = (np.clip(a / (b + damping), *bound) for a, b in ((gl, hl), (g - gl, h - hl)))
                gain = gl * left - (hl + damping) * left**2 / 2 + (g - gl) * right - (h - hl + damping) * right**2 / 2 - g**2 / (h + damping) / 2
                gain[(monotonic[f] * (right - left) < 0) | (hl < 1) | (h - hl < 1)] = -np.inf
                at = gain.argmax(1)
                better = np.flatnonzero(gain[np.arange(many), at] > best)
                best[better] = gain[better, at[better]]
                middle[better] = (left + right)[better, at[better]] / 2
                model.feature[tree, first + better], model.limit[tree, first + better] = f, cut[at[better]]
            for i in range(first, first + many):
                way = monotonic[model.feature[tree, i]] if np.isfinite(model.limit[tree, i]) else 0
                for child, side in ((2 * i + 1, -1), (2 * i + 2, 1)):
                    low[child], high[child] = low[i], high[i]
                    if way * side > 0:
                        low[child] = max(low[i], middle[i - first])
                    elif way * side < 0:
                        high[child] = min(high[i], middle[i - first])
            node = 2 * node + 1 + (values[np.arange(len(node)), model.feature[tree][node]] > model.limit[tree][node])
        g, h = (np.bincount(node - inner, x, inner + 1) for x in (slope, bend))
        model.leaf[tree] = rate * np.clip(g / (h + damping), low[inner:], high[inner:])
        margin += model.leaf[tree][node - inner]
    return model
