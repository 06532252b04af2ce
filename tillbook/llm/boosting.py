"""Histogram-based gradient-boosted decision trees for binary classification, grown level-wise."""

from dataclasses import dataclass

import numpy as np

from tillbook.llm.calibration import sigmoid

_N_BINS = 64

# Added to each leaf's Hessian sum to shrink the values of leaves with few rows.
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class Tree:
    """A complete binary tree in heap order. Rows above a node's split threshold go right."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def __call__(self, matrix: np.ndarray) -> np.ndarray:
        rows = np.arange(len(matrix))
        node = np.zeros(len(matrix), int)
        for _ in range(len(self.limits).bit_length()):
            node = (
                2 * node + 1 + (matrix[rows, self.features[node]] > self.limits[node])
            )
        return self.leaves[node - len(self.limits)]


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose positive-class log-odds are `prior` plus the sum of tree outputs."""

    prior: float
    trees: tuple[Tree, ...]

    @classmethod
    def fit(
        cls,
        matrix: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 60,
        depth: int = 3,
        learning_rate: float = 0.2,
    ) -> "BoostedTrees":
        """Fit trees sequentially, each to a Newton step on the current ensemble's logistic loss."""
        prior = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
        if not len(labels):
            return cls(prior, ())
        edges = np.stack([_bin_edges(values) for values in matrix.T])
        bins = np.stack(
            [
                np.searchsorted(feature_edges, values)
                for feature_edges, values in zip(edges, matrix.T)
            ]
        )
        margins, trees = np.full(len(labels), prior), []
        for _ in range(n_trees):
            probs = sigmoid(margins)
            neg_gradients = learning_rate * (labels - probs)
            hessians = probs * (1 - probs)
            trees.append(_grow_tree(bins, edges, neg_gradients, hessians, depth))
            margins += trees[-1](matrix)
        return cls(prior, tuple(trees))

    def margins(self, matrix: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row."""
        return sum(
            (tree(matrix) for tree in self.trees), np.full(len(matrix), self.prior)
        )


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Pick bin edges evenly from the midpoints between distinct values. The last is infinity."""
    distinct = np.unique(values).astype(float)
    midpoints = np.append((distinct[:-1] + distinct[1:]) / 2, np.inf)
    return midpoints[np.linspace(0, len(midpoints) - 1, _N_BINS).round().astype(int)]


def _grow_tree(
    bins: np.ndarray,
    edges: np.ndarray,
    neg_gradients: np.ndarray,
    hessians: np.ndarray,
    depth: int,
) -> Tree:
    rows, node = np.arange(len(neg_gradients)), np.zeros(len(neg_gradients), int)
    features, thresholds = [], []
    for level in range(depth):
        grad_sum, hess_sum = (
            _cumulative_histogram(bins, node, 2**level, v)
            for v in (neg_gradients, hessians)
        )
        gains = grad_sum**2 / (hess_sum + _L2_REGULARIZATION)
        gains += (grad_sum[..., -1:] - grad_sum) ** 2 / (
            hess_sum[..., -1:] - hess_sum + _L2_REGULARIZATION
        )
        # Break ties by lowest feature index, with a tolerance for floating-point error.
        gains = gains.reshape(2**level, -1)
        is_best = gains >= gains.max(axis=1, keepdims=True) * (1 - 1e-9)
        feature, last_left_bin = np.divmod(is_best.argmax(axis=1), _N_BINS)
        features.append(feature)
        thresholds.append(edges[feature, last_left_bin])
        node = 2 * node + (bins[feature[node], rows] > last_left_bin[node])
    grad_sum, hess_sum = (
        np.bincount(node, v, 2**depth) for v in (neg_gradients, hessians)
    )
    return Tree(
        np.concatenate(features),
        np.concatenate(thresholds),
        grad_sum / (hess_sum + _L2_REGULARIZATION),
    )


def _cumulative_histogram(
    bins: np.ndarray, node: np.ndarray, n_nodes: int, values: np.ndarray
) -> np.ndarray:
    """Return cumulative sums of `values` over bins, indexed by node, feature and bin."""
    sums = [
        np.bincount(node * _N_BINS + feature_bins, values, n_nodes * _N_BINS)
        for feature_bins in bins
    ]
    return (
        np.stack(sums)
        .reshape(len(bins), n_nodes, _N_BINS)
        .swapaxes(0, 1)
        .cumsum(axis=-1)
    )
