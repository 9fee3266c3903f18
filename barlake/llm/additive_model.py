"""Generalised additive model with pairwise interactions, boosted in cycles.

Every feature is cut into bins.  In turn, each feature gets a shallow tree fitted to the
current errors, and the tree's steps are added to that feature's lookup table at a small
rate.  The strongest pairs of features then get two-dimensional tables in the same way.  A
score is the sum of one entry per table, so each feature's effect can be read off.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

BINS = 64
PAIR_BINS = 12
CYCLES = 200
PAIR_CYCLES = 60
PAIRS = 8
RATE = 0.1
SMOOTHING = 5.0


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _tree_steps(errors: np.ndarray, weights: np.ndarray, depth: int) -> np.ndarray:
    """Step values of a tree of ``depth`` levels over ordered bins."""
    total_e, total_w = errors.sum(), weights.sum()
    whole = np.full(len(errors), total_e / (total_w + SMOOTHING))
    if depth == 0 or len(errors) < 2:
        return whole
    e, w = np.cumsum(errors)[:-1], np.cumsum(weights)[:-1]
    gain = e**2 / (w + SMOOTHING) + (total_e - e) ** 2 / (total_w - w + SMOOTHING)
    at = int(gain.argmax()) + 1
    if gain[at - 1] <= total_e**2 / (total_w + SMOOTHING) + 1e-12:
        return whole
    return np.concatenate(
        [_tree_steps(errors[:at], weights[:at], depth - 1), _tree_steps(errors[at:], weights[at:], depth - 1)]
    )


def _quadrants(errors: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, float]:
    """Values of the best cut of a grid into four quadrants, and how much it explains."""
    e = np.pad(errors.cumsum(0).cumsum(1), ((1, 0), (1, 0)))
    w = np.pad(weights.cumsum(0).cumsum(1), ((1, 0), (1, 0)))

    def parts(s):
        a, right, below, whole = s[1:-1, 1:-1], s[1:-1, -1:], s[-1:, 1:-1], s[-1, -1]
        return np.stack([a, right - a, below - a, whole - right - below + a])

    pe, pw = parts(e), parts(w)
    gain = (pe**2 / (pw + SMOOTHING)).sum(axis=0)
    i, j = np.unravel_index(int(gain.argmax()), gain.shape)
    top_left, top_right, low_left, low_right = (pe / (pw + SMOOTHING))[:, i, j]
    values = np.full(errors.shape, low_right)
    values[: i + 1, : j + 1], values[: i + 1, j + 1 :], values[i + 1 :, : j + 1] = top_left, top_right, low_left
    return values, float(gain[i, j])


class AdditiveModel:
    """Lookup tables per feature and per pair of features, fitted to 0/1 labels."""

    def __init__(self, features: np.ndarray, labels: np.ndarray):
        n, count = features.shape
        # With a half of each label added, a sample of one label or none stays defined.
        share = (labels.sum() + 0.5) / (n + 1)
        self.intercept = float(np.log(share / (1 - share)))
        quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
        coarse = np.linspace(0, 1, PAIR_BINS + 1)[1:-1]
        self.edges = [np.unique(np.quantile(f, quantiles)) if n else np.empty(0) for f in features.T]
        self.coarse = [np.unique(np.quantile(f, coarse)) if n else np.empty(0) for f in features.T]
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        self.pairs: dict[tuple[int, int], np.ndarray] = {}
        if n:
            self._fit(features, labels)

    @staticmethod
    def _bins(features: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
        return [np.searchsorted(e, f, side="left") for e, f in zip(edges, features.T, strict=True)]

    def _fit(self, features: np.ndarray, labels: np.ndarray) -> None:
        bins, coarse = self._bins(features, self.edges), self._bins(features, self.coarse)
        total = np.full(len(labels), self.intercept)
        for _ in range(CYCLES):
            for at, table in zip(bins, self.tables, strict=True):
                p = sigmoid(total)
                errors = np.bincount(at, labels - p, len(table))
                steps = RATE * _tree_steps(errors, np.bincount(at, p * (1 - p), len(table)), 2)
                table += steps
                total += steps[at]

        def grid(i, j):
            shape = (len(self.coarse[i]) + 1, len(self.coarse[j]) + 1)
            at = coarse[i] * shape[1] + coarse[j]
            p = sigmoid(total)
            sums = [np.bincount(at, v, shape[0] * shape[1]).reshape(shape) for v in (labels - p, p * (1 - p))]
            return at, *_quadrants(*sums)

        usable = [i for i, e in enumerate(self.coarse) if len(e)]
        gains = {pair: grid(*pair)[2] for pair in combinations(usable, 2)}
        for pair in sorted(gains, key=gains.get, reverse=True)[:PAIRS]:
            self.pairs[pair] = np.zeros([len(self.coarse[i]) + 1 for i in pair])
        for _ in range(PAIR_CYCLES):
            for pair, table in self.pairs.items():
                at, steps, _ = grid(*pair)
                table += RATE * steps
                total += RATE * steps.ravel()[at]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        bins, coarse = self._bins(features, self.edges), self._bins(features, self.coarse)
        total = np.full(len(features), self.intercept)
        for at, table in zip(bins, self.tables, strict=True):
            total += table[at]
        for (i, j), table in self.pairs.items():
            total += table[coarse[i], coarse[j]]
        return sigmoid(total)
