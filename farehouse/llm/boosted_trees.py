"""Gradient-boosted trees with monotonic constraints, kept as flat numpy node arrays.

Training works on histograms of a bounded sample.  A feature constrained to -1 can only
lower the score as it grows (+1: only raise it): a split that would order its two leaves
the wrong way is refused, and the midpoint of the leaves bounds everything below them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 48


@dataclass(frozen=True)
class Forest:
    """All trees in one set of arrays; a leaf points to itself, so every row walks ``depth`` steps."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the positive class for each row of ``x``."""
        node = np.broadcast_to(self.roots, (len(x), len(self.roots))).copy()
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            go_left = x[rows, self.feature[node]] <= self.threshold[node]
            node = np.where(go_left, self.left[node], self.right[node])
        return 1 / (1 + np.exp(-self.base - self.value[node].sum(axis=1)))


def fit(x: np.ndarray, y: np.ndarray, monotone: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2,
        ridge: float = 1.0, least: float = 1.0) -> Forest:
    """Boost ``trees`` trees on the logistic loss.  ``monotone`` holds -1, 0 or 1 for each feature;
    ``least`` is the smallest sum of second derivatives in a leaf.  With one class only, the
    forest has no trees and scores every row with that class's smoothed share."""
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS)[1:-1])) for c in x.T] if len(x) else [np.zeros(0)] * x.shape[1]
    binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T, strict=True)], axis=1) if len(x) else x
    nodes: list[list[float]] = []  # feature, threshold, left, right, value
    roots: list[int] = []
    raw = np.full(len(y), base)
    for _ in range(trees if 0 < y.sum() < len(y) else 0):
        p = 1 / (1 + np.exp(-raw))
        grad, hess = p - y, p * (1 - p)
        roots.append(len(nodes))
        nodes.append([0, 0.0, 0, 0, 0.0])
        open_nodes = [(roots[-1], np.arange(len(y)), -np.inf, np.inf, 0)]
        while open_nodes:
            at, rows, low, high, level = open_nodes.pop()
            g, h = grad[rows].sum(), hess[rows].sum()
            value = float(np.clip(-g / (h + ridge), low, high))
            split = _best_split(binned[rows], grad[rows], hess[rows], edges, monotone, low, high, ridge, least) if level < depth else None
            if split is None:
                nodes[at] = [0, 0.0, at, at, rate * value]
                raw[rows] += rate * value
                continue
            f, b, left_value, right_value = split
            goes_left = binned[rows, f] <= b
            middle = (left_value + right_value) / 2
            bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}[int(monotone[f])]
            nodes[at] = [f, float(edges[f][b]), len(nodes), len(nodes) + 1, 0.0]
            for side, (lo, hi) in zip((goes_left, ~goes_left), bounds, strict=True):
                open_nodes.append((len(nodes), rows[side], lo, hi, level + 1))
                nodes.append([0, 0.0, 0, 0, 0.0])
    table = np.array(nodes, dtype=np.float64).reshape(-1, 5)
    index = table[:, [0, 2, 3]].astype(np.int32)
    return Forest(index[:, 0], table[:, 1], index[:, 1], index[:, 2], table[:, 4], np.array(roots, dtype=np.int32), depth, base)


def _best_split(binned, grad, hess, edges, monotone, low, high, ridge, least):
    """The split with the largest gain as (feature, bin, left value, right value), or None."""
    best, found = 1e-6, None
    total_g, total_h = grad.sum(), hess.sum()

    def gain(g, h, v):
        return -(g * v + 0.5 * (h + ridge) * v * v)

    whole = np.clip(-total_g / (total_h + ridge), low, high)
    for f, edge in enumerate(edges):
        if not len(edge):
            continue
        g = np.cumsum(np.bincount(binned[:, f], grad, len(edge) + 1))[:-1]
        h = np.cumsum(np.bincount(binned[:, f], hess, len(edge) + 1))[:-1]
        left = np.clip(-g / (h + ridge), low, high)
        right = np.clip(-(total_g - g) / (total_h - h + ridge), low, high)
        gains = gain(g, h, left) + gain(total_g - g, total_h - h, right) - gain(total_g, total_h, whole)
        allowed = (h >= least) & (total_h - h >= least) & (monotone[f] * (right - left) >= 0)
        gains = np.where(allowed, gains, -np.inf)
        b = int(np.argmax(gains))
        if gains[b] > best:
            best, found = gains[b], (f, b, float(left[b]), float(right[b]))
    return found
