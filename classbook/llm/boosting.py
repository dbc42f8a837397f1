"""Gradient-boosted trees for a yes/no label, with monotonic constraints, flattened into node arrays.

Training runs on a bounded table of a few numeric features. Each tree is complete: node i has children 2i+1 and
2i+2, so scoring is `depth` vectorised steps for all rows and trees' leaves are summed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class Trees:
    """feature and threshold: (trees, inner nodes); leaf: (trees, leaves), log-odds; base: log-odds before any tree."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        inner = self.feature.shape[1]
        total, index = np.full(len(rows), self.base), np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), np.int64)
            while inner and node[:1].size and node[0] < inner:
                node = 2 * node + 1 + (rows[index, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return total


def fit_trees(rows: np.ndarray, labels: np.ndarray, monotone: np.ndarray, trees: int = 60, depth: int = 3,
              rate: float = 0.2, ridge: float = 1.0, least_rows: int = 5) -> Trees:
    """Fits trees to 0/1 labels.

    monotone holds -1, 0 or 1 for each feature: with 1 the score never falls as the feature rises, with -1 it never
    rises. Splits that would break this are refused, and both children keep to their side of the split's middle.
    With no rows or one kind of label only, the result has no trees and scores every row alike.
    """
    positive = (labels.sum() + 0.5) / (len(labels) + 1)
    base = float(np.log(positive / (1 - positive)))
    inner = 2 ** depth - 1
    if len(np.unique(labels)) < 2:
        return Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), base)
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, rows.T)], axis=1)
    scores, found = np.full(len(rows), base), []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-scores))
        slope, curve = labels - chance, chance * (1 - chance)
        feature, threshold, leaf = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(inner + 1)
        node, limits = np.zeros(len(rows), np.int64), {0: (-np.inf, np.inf)}
        for i in range(inner):
            inside, (low, high) = np.flatnonzero(node == i), limits[i]
            limits[2 * i + 1] = limits[2 * i + 2] = (low, high)
            split = _best_split(binned[inside], slope[inside], curve[inside], monotone, cuts, ridge, least_rows, low, high)
            if split:
                feature[i], cut, left, right = split
                threshold[i] = cuts[feature[i]][cut]
                sign, middle = monotone[feature[i]], (left + right) / 2
                if sign:
                    below, above = (low, middle), (middle, high)
                    limits[2 * i + 1], limits[2 * i + 2] = (below, above) if sign > 0 else (above, below)
            node[inside] = 2 * i + 1 + (rows[inside, feature[i]] > threshold[i])
        for i in range(inner + 1):
            inside = node == inner + i
            value = slope[inside].sum() / (curve[inside].sum() + ridge)
            leaf[i] = rate * np.clip(value, *limits[inner + i])
        scores += leaf[node - inner]
        found.append((feature, threshold, leaf))
    return Trees(*(np.stack(part) for part in zip(*found)), base)


def _best_split(binned, slope, curve, monotone, cuts, ridge, least_rows, low, high):
    """The split with the largest gain: feature, cut, and the two sides' values; None if none gains."""
    best, found = 1e-6, None
    total_slope, total_curve = slope.sum(), curve.sum()
    for k, column in enumerate(binned.T):
        size = len(cuts[k])
        if not size or len(column) < 2 * least_rows:
            continue
        left_slope = np.cumsum(np.bincount(column, slope, size + 1))[:size]
        left_curve = np.cumsum(np.bincount(column, curve, size + 1))[:size]
        left_rows = np.cumsum(np.bincount(column, minlength=size + 1))[:size]
        right_slope, right_curve = total_slope - left_slope, total_curve - left_curve
        left = np.clip(left_slope / (left_curve + ridge), low, high)
        right = np.clip(right_slope / (right_curve + ridge), low, high)
        gain = left_slope ** 2 / (left_curve + ridge) + right_slope ** 2 / (right_curve + ridge) - total_slope ** 2 / (total_curve + ridge)
        allowed = (left_rows >= least_rows) & (len(column) - left_rows >= least_rows) & (monotone[k] * (right - left) >= 0)
        gain = np.where(allowed, gain, 0)
        cut = int(gain.argmax())
        if gain[cut] > best:
            best, found = gain[cut], (k, cut, left[cut], right[cut])
    return found
