"""Gradient-boosted decision trees for binary classification, fitted on a bounded feature matrix.

Trees are grown level-wise from histograms of the gradient and Hessian of the logistic loss
(Friedman, 2001; Chen and Guestrin, 2016).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from factorloom.llm.arrays import sigmoid


@dataclass(frozen=True)
class BoostingConfig:
    """Ensemble hyperparameters. `l2` regularizes the values of leaves with few examples."""

    n_trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    n_bins: int = 32
    l2: float = 1.0


class Tree(NamedTuple):
    """A complete binary tree in heap order. A row goes right if its value exceeds the threshold."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        rows = np.arange(len(x))
        node = np.zeros(len(x), np.intp)
        for _ in range(len(self.features).bit_length()):
            node = 2 * node + 1 + (x[rows, self.features[node]] > self.cuts[node])
        return self.leaves[node - len(self.features)]


@dataclass(frozen=True)
class BoostedTrees:
    """A binary classifier whose log-odds are `prior` plus the sum of the tree predictions."""

    prior: float
    trees: tuple[Tree, ...]

    @classmethod
    def fit(
        cls, x: np.ndarray, y: np.ndarray, config: BoostingConfig = BoostingConfig()
    ) -> BoostedTrees:
        """Fit on features `x` and 0/1 labels `y`. A model fitted on no rows always predicts 0.5."""
        if not len(y):
            return cls(0.0, ())
        # Fix the summation order so that ties between splits are broken deterministically.
        order = np.lexsort([*x.T, y])
        x, y = x[order], y[order]
        prior = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        thresholds = np.array([_cuts(values, config.n_bins) for values in x.T])
        bins = np.array(
            [np.searchsorted(*pair) for pair in zip(thresholds, x.T, strict=True)]
        )
        margins, trees = np.full(len(y), prior), []
        for _ in range(config.n_trees):
            p = sigmoid(margins)
            trees.append(_grow_tree(bins, thresholds, p - y, p * (1 - p), config))
            margins += trees[-1].predict(x)
        return cls(prior, tuple(trees))

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return sigmoid(
            sum((tree.predict(x) for tree in self.trees), np.full(len(x), self.prior))
        )

    def score(self, features: Column) -> Column:
        """Apply `predict` to a column of equal-length double arrays, which must have no nulls."""

        @F.arrow_udf("double")
        def tree_score(rows: pa.Array) -> pa.Array:
            return pa.array(
                self.predict(rows.flatten().to_numpy().reshape(len(rows), -1))
            )

        return tree_score(features)


def _cuts(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return split thresholds midway between each quantile and the next distinct value.

    Low-cardinality features use their distinct values instead of quantiles.
    """
    distinct = np.append(np.unique(values), np.inf)
    if len(distinct) <= n_bins + 1:
        lower_idx = np.arange(n_bins).clip(max=len(distinct) - 2)
    else:
        quantiles = np.quantile(
            values, np.arange(1, n_bins + 1) / n_bins, method="lower"
        )
        lower_idx = np.searchsorted(distinct, quantiles)
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _grow_tree(
    bins: np.ndarray,
    thresholds: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    config: BoostingConfig,
) -> Tree:
    """Grow one tree. A node that no split improves uses the last threshold, sending rows left."""
    rows, node = np.arange(len(gradient)), np.zeros(len(gradient), np.intp)
    features, split_thresholds = [], []
    for level in range(config.depth):
        shape = (2**level, config.n_bins)
        hist_idx = node * config.n_bins + bins
        g, h = (
            np.stack(
                [np.bincount(i, w, np.prod(shape)).reshape(shape) for i in hist_idx], 1
            ).cumsum(2)
            for w in (gradient, hessian)
        )
        right_g = g[..., -1:] - g
        right_h = h[..., -1:] - h
        gain = g**2 / (h + config.l2) + right_g**2 / (right_h + config.l2)
        feature, split_bin = np.divmod(
            gain.reshape(2**level, -1).argmax(axis=1), config.n_bins
        )
        node = 2 * node + (bins[feature[node], rows] > split_bin[node])
        features.append(feature)
        split_thresholds.append(thresholds[feature, split_bin])
    g, h = (
        np.bincount(node, weights, 2**config.depth) for weights in (gradient, hessian)
    )
    leaves = -config.learning_rate * g / (h + config.l2)
    return Tree(np.concatenate(features), np.concatenate(split_thresholds), leaves)
