"""Gradient boosting on a table of feature bins with class counts.

Rows that fall into the same bins are one cell, so the table's size is bounded by
the bins, however many rows it sums up, and many candidates can be fitted on it
side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHRINKAGE = 1.0


def boosted_margins(bins: np.ndarray, positive: np.ndarray, negative: np.ndarray, depth: int, rate: float, trees: int) -> Iterator[np.ndarray]:
    """The log-odds of every cell after each tree; ``bins`` is (cells, features), cells without counts are scored only."""
    width = int(bins.max()) + 1
    count = positive + negative
    share = np.clip(positive.sum() / max(count.sum(), 1), 1e-6, 1 - 1e-6)
    margin = np.full(len(bins), np.log(share / (1 - share)))
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, curve = positive - count * chance, count * chance * (1 - chance)
        node = np.zeros(len(bins), np.int64)
        for level in range(depth):
            nodes = 1 << level
            best = np.zeros(nodes)
            feature, cut = np.zeros(nodes, np.int64), np.full(nodes, width)
            for at in range(bins.shape[1]):
                place = node * width + bins[:, at]
                left = [np.bincount(place, values, nodes * width).reshape(nodes, width).cumsum(axis=1) for values in (slope, curve)]
                (g, h), (total_g, total_h) = left, (side[:, -1:] for side in left)
                gain = g**2 / (h + SHRINKAGE) + (total_g - g) ** 2 / (total_h - h + SHRINKAGE) - total_g**2 / (total_h + SHRINKAGE)
                found = gain.argmax(axis=1)
                value = gain[np.arange(nodes), found]
                better = value > best + 1e-12
                best[better], feature[better], cut[better] = value[better], at, found[better]
            node = 2 * node + (bins[np.arange(len(bins)), feature[node]] > cut[node])
        g, h = (np.bincount(node, values, 1 << depth) for values in (slope, curve))
        margin = margin + rate * (g / (h + SHRINKAGE))[node]
        yield margin


def counted_auc(margin: np.ndarray, positive: np.ndarray, negative: np.ndarray) -> float | None:
    """Area under the ROC curve of cells with class counts; equal margins count half. None if a class is missing."""
    if not positive.sum() or not negative.sum():
        return None
    _, group = np.unique(margin, return_inverse=True)
    p, n = np.bincount(group, positive), np.bincount(group, negative)
    return float((p * (n.cumsum() - n / 2)).sum() / (p.sum() * n.sum()))
