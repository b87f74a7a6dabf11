"""Gradient-boosted trees for a 0/1 label, with monotonic constraints, in numpy.

Trees grow on quantile bins of the features. The finished ensemble is a few
flat arrays (one entry per node), so scoring walks all rows down a tree at
once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """An ensemble as flat node arrays; leaves point to themselves."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        out = np.full(len(x), self.bias)
        rows = np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                node = np.where(x[rows, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
            out += self.value[node]
        return out

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(x)))


def fit_boosted_trees(
    x: np.ndarray, y: np.ndarray, monotone: np.ndarray, n_trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64, ridge: float = 2.0
) -> BoostedTrees:
    """Fit the log-odds of ``y`` by Newton boosting.

    ``monotone`` holds 1, -1 or 0 per feature: the prediction never falls,
    never rises, or is free as the feature grows. A constrained split must
    order its two values, and its midpoint bounds everything below, so the
    constraint holds for the whole tree and hence for the sum. Without rows of
    both labels the result is a constant.
    """
    bias = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    nodes: list[list[float]] = []
    roots = []
    if len(np.unique(y)) == 2:
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
        binned = np.stack([np.searchsorted(c, v, side="left") for c, v in zip(cuts, x.T, strict=True)], axis=1)
        total = np.full(len(y), bias)
        for _ in range(n_trees):
            p = 1 / (1 + np.exp(-total))
            roots.append(len(nodes))
            _grow(nodes, binned, cuts, y - p, p * (1 - p), np.arange(len(y)), monotone, depth, (-np.inf, np.inf), (rate, ridge, bins), total)
    table = np.array(nodes, float).reshape(-1, 5)
    return BoostedTrees(table[:, 0].astype(int), table[:, 1], table[:, 2].astype(int), table[:, 3].astype(int), table[:, 4], np.array(roots, int), depth, bias)


def _grow(nodes, binned, cuts, slope, weight, rows, monotone, depth, bounds, settings, total) -> int:
    """Add the node for ``rows`` and what lies below it; leaves also add their value to ``total``."""
    rate, ridge, bins = settings
    low, high = bounds
    at = len(nodes)
    value = float(np.clip(slope[rows].sum() / (weight[rows].sum() + ridge), low, high))
    nodes.append([0, np.inf, at, at, rate * value])
    best = _best_split(binned[rows], slope[rows], weight[rows], monotone, bounds, ridge, bins) if depth and len(rows) >= 20 else None
    if best is None:
        total[rows] += rate * value
        return at
    feature, cut, below, above = best
    goes_left = binned[rows, feature] <= cut
    middle = (below + above) / 2
    ranges = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle)), 0: (bounds, bounds)}[int(monotone[feature])]
    more = (monotone, depth - 1)
    left = _grow(nodes, binned, cuts, slope, weight, rows[goes_left], *more, ranges[0], settings, total)
    right = _grow(nodes, binned, cuts, slope, weight, rows[~goes_left], *more, ranges[1], settings, total)
    nodes[at] = [feature, cuts[feature][cut], left, right, 0.0]
    return at


def _best_split(binned, slope, weight, monotone, bounds, ridge, bins):
    """The feature, bin and two child values that gain most, or None if no split helps."""
    best, found = 1e-3, None
    for f in range(binned.shape[1]):
        g = np.cumsum(np.bincount(binned[:, f], slope, bins))
        h = np.cumsum(np.bincount(binned[:, f], weight, bins))
        n = np.cumsum(np.bincount(binned[:, f], minlength=bins))
        below = np.clip(g / (h + ridge), *bounds)
        above = np.clip((g[-1] - g) / (h[-1] - h + ridge), *bounds)
        whole = np.clip(g[-1] / (h[-1] + ridge), *bounds)
        gain = _worth(g, h, below, ridge) + _worth(g[-1] - g, h[-1] - h, above, ridge) - _worth(g[-1], h[-1], whole, ridge)
        gain[(n < 5) | (n[-1] - n < 5) | (monotone[f] * (above - below) < 0)] = 0
        k = int(np.argmax(gain))
        if gain[k] > best:
            best, found = gain[k], (f, k, float(below[k]), float(above[k]))
    return found


def _worth(g, h, value, ridge):
    """The drop in loss when rows with these gradient sums get ``value``."""
    return g * value - (h + ridge) * value**2 / 2
