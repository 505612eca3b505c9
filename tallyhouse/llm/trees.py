"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass
from typing import Self

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. `min_weight` is the minimum sum of Hessians in a leaf."""

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    l2: float = 1.0
    min_weight: float = 0.1


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row. Node `i` has children `2i + 1` and `2i + 2`.

    Values above a node's threshold go right. Nodes that do not split have an infinite threshold.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        values: np.ndarray,
        labels: np.ndarray,
        params: BoostingParams = BoostingParams(),
    ) -> Self:
        """Minimise logistic loss with Newton steps. With no training data, always predict 0.5."""
        n_internal = 2**params.depth - 1
        n_trees = params.trees if len(labels) else 0
        model = cls(
            float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
            np.zeros((n_trees, n_internal), np.intp),
            np.full((n_trees, n_internal), np.inf),
            np.zeros((n_trees, n_internal + 1)),
        )
        if n_trees:
            model._grow(values, labels, params)
        return model

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Return each row's positive-class probability, vectorised over rows and trees."""
        n_trees, n_internal = self.features.shape
        tree_indices = np.arange(n_trees)
        row_indices = np.arange(len(values))[:, None]
        nodes = np.zeros((len(values), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            goes_right = (
                values[row_indices, self.features[tree_indices, nodes]]
                > self.thresholds[tree_indices, nodes]
            )
            nodes = 2 * nodes + 1 + goes_right
        return _sigmoid(
            self.prior + self.leaves[tree_indices, nodes - n_internal].sum(axis=1)
        )

    def _grow(
        self, values: np.ndarray, labels: np.ndarray, params: BoostingParams
    ) -> None:
        bin_edges = np.array(
            [_compute_bin_edges(column, params.bins) for column in values.T]
        )
        binned = np.column_stack(list(map(np.searchsorted, bin_edges, values.T)))
        row_indices = np.arange(len(labels))
        margins = np.full(len(labels), self.prior)
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            probabilities = _sigmoid(margins)
            residuals, hessians = labels - probabilities, probabilities * (
                1 - probabilities
            )
            nodes = np.zeros(len(labels), np.intp)
            for n_nodes in 2 ** np.arange(params.depth):
                feature, split_bin = _find_best_splits(
                    binned, nodes, n_nodes, residuals, hessians, params
                )
                level = slice(n_nodes - 1, 2 * n_nodes - 1)
                features[level], thresholds[level] = (
                    feature,
                    bin_edges[feature, split_bin],
                )
                nodes = 2 * nodes + (
                    binned[row_indices, feature[nodes]] > split_bin[nodes]
                )
            residual_sum, hessian_sum = (
                np.bincount(nodes, weights, len(leaves))
                for weights in (residuals, hessians)
            )
            leaves[:] = params.learning_rate * residual_sum / (hessian_sum + params.l2)
            margins += leaves[nodes]


def _compute_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper bin edges, midway between each quantile and the next distinct value.

    The last edge is infinite.
    """
    distinct = np.append(np.unique(column), np.inf)
    quantiles = np.quantile(column, np.arange(1, n_bins + 1) / n_bins, method="lower")
    return (
        quantiles + distinct[np.searchsorted(distinct, quantiles, side="right")]
    ) / 2


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best feature and split bin for each node in a tree level.

    Bins up to and including the split bin go left. If no split has positive gain, all bins go left.
    """
    shape = (n_nodes, binned.shape[1], params.bins)
    flat_indices = (
        (nodes[:, None] * shape[1] + np.arange(shape[1])) * shape[2] + binned
    ).ravel()
    left_residual, left_hessian = (
        np.bincount(flat_indices, np.repeat(weights, shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for weights in (residuals, hessians)
    )
    residual_sum = left_residual[..., -1:]
    hessian_sum = left_hessian[..., -1:]
    gains = (
        left_residual**2 / (left_hessian + params.l2)
        + (residual_sum - left_residual) ** 2 / (hessian_sum - left_hessian + params.l2)
        - residual_sum**2 / (hessian_sum + params.l2)
    )
    gains[np.minimum(left_hessian, hessian_sum - left_hessian) < params.min_weight] = 0
    gains = gains.reshape(n_nodes, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), params.bins)
    return feature, np.where(gains.max(axis=1) > 0, split_bin, params.bins - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
