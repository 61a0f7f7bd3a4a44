"""Gradient-boosted trees for a binary outcome, on numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Complete trees of equal depth; each inner node sends a row right where its feature exceeds the cut."""

    features: np.ndarray  # trees x inner nodes
    cuts: np.ndarray
    leaves: np.ndarray  # trees x leaves
    prior: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total, here = np.full(len(rows), self.prior), np.arange(len(rows))
        inner = self.features.shape[1]
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            at = np.zeros(len(rows), np.int64)
            while len(at) and at[0] < inner:
                at = 2 * at + 1 + (rows[here, features[at]] > cuts[at])
            total += leaves[at - inner]
        return total


def fit(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray, trees: int = 120, depth: int = 4, rate: float = 0.2, sample: float = 0.25) -> BoostedTrees:
    """Newton boosting of the logistic loss, with splits searched over quantile bins of each feature.

    Each tree sees a random ``sample`` of the rows.
    """
    n, d = rows.shape
    edges = np.stack([np.quantile(rows[:, j], np.linspace(0, 1, BINS + 1)[1:-1]) for j in range(d)])
    binned = np.stack([np.searchsorted(edges[j], rows[:, j], side="left") for j in range(d)], axis=1)
    share = np.clip(np.average(labels, weights=weights), 1e-3, 1 - 1e-3)
    prior = float(np.log(share / (1 - share)))
    total, inner = np.full(n, prior), 2**depth - 1
    features, cuts, leaves = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    random = np.random.default_rng(0)
    for t in range(trees):
        own = np.flatnonzero(random.random(n) < sample)
        p = 1 / (1 + np.exp(-total[own]))
        slope, curve = weights[own] * (labels[own] - p), weights[own] * p * (1 - p)
        at, bins = np.zeros(len(own), np.int64), binned[own]
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            cell = ((at - first)[:, None] * d + np.arange(d)) * BINS + bins
            g, h = (np.bincount(cell.ravel(), weights=np.repeat(x, d), minlength=width * d * BINS).reshape(width, d, BINS).cumsum(axis=2) for x in (slope, curve))
            whole_g, whole_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + 1) + (whole_g - g) ** 2 / (whole_h - h + 1) - whole_g**2 / (whole_h + 1)
            best = gain[:, :, :-1].reshape(width, -1).argmax(axis=1)
            feature, cut = best // (BINS - 1), best % (BINS - 1)
            features[t, first : first + width] = feature
            cuts[t, first : first + width] = edges[feature, cut]
            at = 2 * at + 1 + (bins[np.arange(len(own)), feature[at - first]] > cut[at - first])
        at -= inner
        leaves[t] = rate * np.bincount(at, weights=slope, minlength=inner + 1) / (np.bincount(at, weights=curve, minlength=inner + 1) + 1)
        total += BoostedTrees(features[t : t + 1], cuts[t : t + 1], leaves[t : t + 1], 0.0).log_odds(rows)
    return BoostedTrees(features, cuts, leaves, prior)
