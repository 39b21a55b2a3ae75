"""Small gradient-boosted trees for a binary label, fitted on a bounded sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from barcast.llm.hashed_text import sigmoid


@dataclass(frozen=True)
class BoostedTrees:
    """Trees of equal depth; inner node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    start: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        score = np.full(len(x), self.start)
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            at, rows = np.zeros(len(x), dtype=np.int64), np.arange(len(x))
            while len(x) and at[0] < len(features):
                at = 2 * at + 1 + (x[rows, features[at]] > cuts[at])
            score += leaves[at - len(features)]
        return sigmoid(score)


def fit_boosted_trees(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3, bins: int = 16) -> BoostedTrees:
    """Second-order boosting of the logistic loss over quantile cuts of each feature."""
    inner = (1 << depth) - 1
    start = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    score = np.full(len(y), start)
    cuts = [np.unique(np.quantile(x[:, k], np.linspace(0, 1, bins + 1)[:-1])) if len(x) else np.zeros(1) for k in range(x.shape[1])]
    above = np.concatenate([x[:, [k]] > c[None, :] for k, c in enumerate(cuts)], axis=1).astype(np.float64)
    feature_of, cut_of = np.repeat(np.arange(len(cuts)), [len(c) for c in cuts]), np.concatenate(cuts)
    all_features, all_cuts, all_leaves = [], [], []
    for _ in range(trees):
        p = sigmoid(score)
        gradient, hessian = p - y, p * (1 - p)
        features, split, at = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf), np.zeros(len(y), dtype=np.int64)
        for i in range(inner):
            own = np.flatnonzero(at == i)
            g, h = gradient[own], hessian[own]
            right_g, right_h = g @ above[own], h @ above[own]
            left_g, left_h = g.sum() - right_g, h.sum() - right_h
            gain = right_g**2 / (right_h + 1) + left_g**2 / (left_h + 1) - g.sum() ** 2 / (h.sum() + 1)
            best = int(np.argmax(gain))
            if len(own) and gain[best] > 1e-6:
                features[i], split[i] = feature_of[best], cut_of[best]
            at[own] = 2 * i + 1 + (x[own, features[i]] > split[i])
        leaf = at - inner
        leaves = -rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, hessian, inner + 1) + 1)
        score += leaves[leaf]
        all_features.append(features), all_cuts.append(split), all_leaves.append(leaves)
    return BoostedTrees(start, np.array(all_features), np.array(all_cuts), np.array(all_leaves))
