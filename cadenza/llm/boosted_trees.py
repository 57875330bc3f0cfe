"""Gradient-boosted trees for two classes, with features that may only push one way."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """All trees' nodes in flat arrays; a leaf leads to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: list[int]
    base: float
    depth: int

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of features."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                node = np.where(x[rows, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, direction: list[int], trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64, ridge: float = 1.0, least: int = 10) -> Trees:
    """Trees that predict ``y`` (0 or 1) from ``x``.

    ``direction`` has +1 for a feature with which the probability may only rise,
    -1 if it may only fall, 0 if it is free. A split must respect it, and the
    leaves below a split stay on their side of the middle between its halves.
    """
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    codes = np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T)])
    mean = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(mean / (1 - mean)))
    nodes: list[list] = []  # feature, threshold, left, right, value
    margin = np.full(len(y), base)

    def grow(rows: np.ndarray, g: np.ndarray, h: np.ndarray, level: int, low: float, high: float) -> int:
        worth = lambda gs, hs, v: gs * v - (hs + ridge) * v * v / 2
        leaf = lambda gs, hs: np.clip(gs / (hs + ridge), low, high)
        own = leaf(g[rows].sum(), h[rows].sum())
        at = len(nodes)
        nodes.append([0, np.inf, at, at, rate * own])
        best = (worth(g[rows].sum(), h[rows].sum(), own) + 1e-3, None)
        for f in range(len(edges)) if level < depth and len(rows) >= 2 * least else []:
            size = len(edges[f]) + 1
            gs, hs, ns = (np.cumsum(np.bincount(codes[f, rows], w, size)) for w in (g[rows], h[rows], None))
            a, b = leaf(gs[:-1], hs[:-1]), leaf(gs[-1] - gs[:-1], hs[-1] - hs[:-1])
            gain = worth(gs[:-1], hs[:-1], a) + worth(gs[-1] - gs[:-1], hs[-1] - hs[:-1], b)
            gain[(ns[:-1] < least) | (ns[-1] - ns[:-1] < least) | (direction[f] * (b - a) < 0)] = -np.inf
            if len(gain) and gain.max() > best[0]:
                k = int(gain.argmax())
                best = gain[k], (f, k, (a[k] + b[k]) / 2)
        if best[1]:
            f, k, middle = best[1]
            sides = [(low, high), (low, high)]
            if direction[f]:
                sides = [(low, middle), (middle, high)][:: direction[f]]
            below = codes[f, rows] <= k
            left, right = (grow(part, g, h, level + 1, *side) for part, side in zip((rows[below], rows[~below]), sides))
            nodes[at] = [f, edges[f][k], left, right, 0.0]
        return at

    roots = []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        roots.append(grow(np.arange(len(y)), y - p, p * (1 - p), 0, -np.inf, np.inf))
        own = Trees(*map(np.array, zip(*nodes)), roots[-1:], 0.0, depth)
        margin += -np.log(1 / own.score(x) - 1)
    return Trees(*map(np.array, zip(*nodes)), roots, base, depth)
