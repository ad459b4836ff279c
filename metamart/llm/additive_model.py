"""A generalised additive model with pairwise interactions, trained by cyclic boosting of shallow trees.

Based on Lou, Caruana, Gehrke and Hooker, "Accurate intelligible models with pairwise interactions" (2013). Each tree
splits on one feature or one feature pair, so all the trees of a term sum to one lookup table over that term's bins.
"""

from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

# L2 regularisation added to each leaf's Hessian sum, which shrinks the update for leaves with few samples.
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. Main effects are fitted first, followed by the top ``pairs`` pairwise interactions."""

    rounds: int = 60
    learning_rate: float = 0.1
    bins: int = 64
    leaves: int = 3
    pairs: int = 8
    pair_rounds: int = 30
    pair_bins: int = 16


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds with one axis per feature, and the ascending bin edges of each axis."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, X: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        bin_indices = [
            np.searchsorted(edges, X[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, X: np.ndarray) -> np.ndarray:
        logits = np.full(len(X), self.intercept)
        for term in self.terms:
            logits += term.table.take(term.cells(X))
        return _sigmoid(logits)


def fit(
    X: np.ndarray, y: np.ndarray, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit a model to binary (0/1) labels using logistic loss. With no samples, the model always predicts 0.5."""
    intercept = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    if not len(X):
        return AdditiveModel(intercept, ())
    logits = np.full(len(X), intercept)
    features = range(X.shape[1])

    main_effects = [
        _empty_term({f: _bin_edges(X[:, f], params.bins)}) for f in features
    ]
    _boost(main_effects, X, y, logits, params.rounds, params)

    coarse_edges = [_bin_edges(X[:, f], params.pair_bins) for f in features]
    derivatives = _loss_derivatives(y, logits)
    interactions = [
        _empty_term({a: coarse_edges[a], b: coarse_edges[b]})
        for a, b in combinations(features, 2)
    ]
    interactions.sort(
        key=lambda term: -_fit_tree_2d(_histogram(term, term.cells(X), derivatives))[0]
    )
    del interactions[params.pairs :]
    _boost(interactions, X, y, logits, params.pair_rounds, params)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _boost(
    terms: list[Term],
    X: np.ndarray,
    y: np.ndarray,
    logits: np.ndarray,
    num_rounds: int,
    params: BoostingParams,
) -> None:
    """Fit one shallow tree per term per round, updating the term's table and the logits in place."""
    cells_by_term = [term.cells(X) for term in terms]
    for _ in range(num_rounds):
        for term, cells in zip(terms, cells_by_term):
            histogram = _histogram(term, cells, _loss_derivatives(y, logits))
            _, tree = (
                _fit_tree_1d(histogram, params.leaves)
                if term.table.ndim == 1
                else _fit_tree_2d(histogram)
            )
            update = params.learning_rate * tree
            term.table[...] += update
            logits += update.take(cells)


def _fit_tree_1d(histogram: np.ndarray, max_leaves: int) -> tuple[float, np.ndarray]:
    """Greedily grow a tree on per-bin ``(gradient, hessian)`` sums, and return its gain and per-bin values."""
    prefix_sums = np.concatenate([np.zeros((1, 2)), histogram.cumsum(axis=0)])
    splits = [0, len(histogram)]
    for _ in range(min(max_leaves, len(histogram)) - 1):
        gains = np.full(len(prefix_sums), -np.inf)
        for low, high in pairwise(splits):
            left = prefix_sums[low + 1 : high] - prefix_sums[low]
            parent = prefix_sums[high] - prefix_sums[low]
            gains[low + 1 : high] = _gain(left) + _gain(parent - left) - _gain(parent)
        splits = sorted([*splits, int(gains.argmax())])
    leaf_sums = np.diff(prefix_sums[splits], axis=0)
    return _gain(leaf_sums).sum(), np.repeat(
        leaf_sums[:, 0] / (leaf_sums[:, 1] + _L2_PENALTY), np.diff(splits)
    )


def _fit_tree_2d(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the gain and per-bin values of the best tree that splits on one axis, then each half on the other."""

    def split_rows_first(grid: np.ndarray) -> tuple[float, np.ndarray]:
        prefix_sums = grid.cumsum(axis=0).cumsum(axis=1)
        gains = sum(
            (_gain(half) + _gain(half[:, -1:] - half)).max(axis=1)
            for half in (prefix_sums, prefix_sums[-1] - prefix_sums)
        )
        split = int(gains.argmax()) + 1
        values = np.empty(grid.shape[:2])
        for half in (slice(split), slice(split, None)):
            values[half] = _fit_tree_1d(grid[half].sum(axis=0), 2)[1]
        return gains.max(), values

    (gain, values), (transposed_gain, transposed_values) = split_rows_first(
        histogram
    ), split_rows_first(histogram.swapaxes(0, 1))
    return (
        (gain, values)
        if gain >= transposed_gain
        else (transposed_gain, transposed_values.T)
    )


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[..., 0] ** 2 / (sums[..., 1] + _L2_PENALTY)


def _histogram(
    term: Term, cells: np.ndarray, derivatives: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    return np.stack(
        [
            np.bincount(cells, weights, term.table.size).reshape(term.table.shape)
            for weights in derivatives
        ],
        axis=-1,
    )


def _loss_derivatives(
    y: np.ndarray, logits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative gradient and the Hessian of each sample's logistic loss."""
    probabilities = _sigmoid(logits)
    return y - probabilities, probabilities * (1 - probabilities)


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return approximate quantile bin edges, each midway between two adjacent distinct values."""
    distinct = np.unique(values)
    indices = np.unique(
        np.searchsorted(
            distinct,
            np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower"),
        )
    )
    indices = indices[indices < len(distinct) - 1]
    return (distinct[indices] + distinct[indices + 1]) / 2


def _empty_term(edges_by_feature: dict[int, np.ndarray]) -> Term:
    return Term(
        tuple(edges_by_feature),
        tuple(edges_by_feature.values()),
        np.zeros([len(edges) + 1 for edges in edges_by_feature.values()]),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits.clip(-50, 50)))
