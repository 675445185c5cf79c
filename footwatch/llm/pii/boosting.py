"""Gradient-boosted decision trees for binary classification, with probability calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row. Node ``n`` has children ``2n`` and ``2n + 1``."""

    columns: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.4,
    ) -> BoostedTrees:
        """Fit by Newton boosting on the logistic loss, using histogram-based split finding."""
        edges = np.stack([_bin_edges(column) for column in features.T])
        bins = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(edges, features.T)]
        )
        flat_bins = bins + np.arange(features.shape[1]) * _NUM_BINS
        num_leaves = 1 << depth
        row_indices = np.arange(len(features))
        model = cls(
            *(np.zeros((trees, num_leaves), dtype) for dtype in (int, float, float))
        )
        log_odds = np.zeros(len(features))
        for tree in range(trees):
            probabilities = sigmoid(log_odds)
            residuals = labels - probabilities
            hessians = probabilities * (1 - probabilities)
            nodes = np.zeros(len(features), int)
            for num_nodes in (1 << level for level in range(depth)):
                split_features, split_bins = _find_best_splits(
                    flat_bins, nodes, num_nodes, residuals, hessians
                )
                model.columns[tree, num_nodes : 2 * num_nodes] = split_features
                model.cuts[tree, num_nodes : 2 * num_nodes] = edges[
                    split_features, split_bins
                ]
                nodes = 2 * nodes + (
                    bins[row_indices, split_features[nodes]] > split_bins[nodes]
                )
            newton_steps = np.bincount(nodes, residuals, num_leaves) / (
                np.bincount(nodes, hessians, num_leaves) + 1
            )
            model.leaves[tree] = learning_rate * newton_steps
            log_odds += model.leaves[tree, nodes]
        return model

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return each row's raw score, the sum of its leaf values over all trees."""
        scores = np.zeros(len(features))
        row_indices = np.arange(len(features))
        num_leaves = self.leaves.shape[1]
        for split_features, thresholds, leaf_values in zip(
            self.columns, self.cuts, self.leaves
        ):
            nodes = np.ones(len(features), int)
            for _ in range(num_leaves.bit_length() - 1):
                nodes = 2 * nodes + (
                    features[row_indices, split_features[nodes]] > thresholds[nodes]
                )
            scores += leaf_values[nodes - num_leaves]
        return scores


def fit_platt_scaling(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that map held-out scores to calibrated log-odds."""
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    design_matrix = np.column_stack([scores, np.ones(len(scores))])
    coefficients = np.zeros(2)
    for _ in range(25):
        probabilities = sigmoid(design_matrix @ coefficients)
        hessian = design_matrix.T * (
            probabilities * (1 - probabilities)
        ) @ design_matrix + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, design_matrix.T @ (targets - probabilities)
        )
    return coefficients


def find_precision_threshold(
    target_precision: float, probabilities: np.ndarray, labels: np.ndarray
) -> float:
    """Return the lowest threshold in [0.5, 1] that meets ``target_precision`` on held-out data."""
    for threshold in np.linspace(0.5, 1, 101):
        selected_labels = labels[probabilities >= threshold]
        if selected_labels.sum() >= target_precision * len(selected_labels):
            break
    return float(threshold)


def _bin_edges(column: np.ndarray) -> np.ndarray:
    return np.quantile(
        np.unique(column), np.linspace(0, 1, _NUM_BINS), method="nearest"
    )


def _find_best_splits(
    flat_bins: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature index and last left-side bin of each node's highest-gain split."""
    shape = (num_nodes, flat_bins.shape[1], _NUM_BINS)
    histogram_indices = (flat_bins + nodes[:, None] * (shape[1] * _NUM_BINS)).ravel()
    cum_residual, cum_hessian = (
        np.bincount(histogram_indices, np.repeat(values, shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(2)
        for values in (residuals, hessians)
    )
    right_gains = (cum_residual[..., -1:] - cum_residual) ** 2 / (
        cum_hessian[..., -1:] - cum_hessian + 1
    )
    gains = cum_residual**2 / (cum_hessian + 1) + right_gains
    return np.divmod(gains.reshape(num_nodes, -1).argmax(axis=1), _NUM_BINS)
