"""A logistic additive model with pairwise interactions, trained by cyclic boosting (Lou, Caruana et al., 2013).

Each term is a lookup table over the bins of one or two features. Boosting cycles through the terms and adds a small
update from a depth-two tree that splits only on that term's features, so each table is independently interpretable.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

FEATURE_BINS = 128
PAIR_BINS = 16
TREE_DEPTH = 2
# L2 regularisation added to each leaf's Hessian to shrink the values of leaves with few samples.
LEAF_PENALTY = 2.0


@dataclass
class Term:
    """Log-odds lookup table for every combination of bins of ``features``; ``cuts`` holds the upper bin edges."""

    features: tuple[int, ...]
    cuts: list[np.ndarray]
    table: np.ndarray

    def cells(self, matrix: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(edges, matrix[:, feature])
            for feature, edges in zip(self.features, self.cuts)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass
class AdditiveModel:
    """An intercept and lookup tables, totalling a few kilobytes regardless of training set size."""

    intercept: float
    terms: list[Term]

    def probability(self, matrix: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of the feature matrix."""
        margin = np.full(len(matrix), self.intercept)
        for term in self.terms:
            margin += term.table.ravel()[term.cells(matrix)]
        return _sigmoid(margin)


def fit_additive(
    matrix: np.ndarray,
    labels: np.ndarray,
    rounds: int = 40,
    pairs: int = 8,
    learning_rate: float = 0.04,
) -> AdditiveModel:
    """Fit one main effect per feature, then the top ``pairs`` interactions that best explain the residuals.

    If the training set is empty, the model always predicts 0.5.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return AdditiveModel(intercept, [])
    features = range(matrix.shape[1])
    main_edges, pair_edges = (
        [_compute_bin_edges(column, n_bins) for column in matrix.T]
        for n_bins in (FEATURE_BINS, PAIR_BINS)
    )
    main_effects = [_empty_term((feature,), main_edges) for feature in features]
    margin = _boost(
        main_effects,
        matrix,
        labels,
        np.full(len(labels), intercept),
        rounds,
        learning_rate,
    )

    def score_term(term: Term) -> float:
        gradient, hessian = _compute_histograms(
            term, term.cells(matrix), labels, margin
        )
        return float((gradient * _fit_tree(gradient, hessian, TREE_DEPTH)).sum())

    interactions = sorted(
        (_empty_term(pair, pair_edges) for pair in combinations(features, 2)),
        key=score_term,
        reverse=True,
    )
    _boost(interactions[:pairs], matrix, labels, margin, rounds, learning_rate)
    return AdditiveModel(intercept, main_effects + interactions[:pairs])


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return bin edges halfway between quantiles, so that a gap between two classes is split at its midpoint."""
    quantiles = np.unique(
        np.quantile(values, np.linspace(0, 1, n_bins), method="nearest")
    )
    return (quantiles[:-1] + quantiles[1:]) / 2


def _empty_term(features: tuple[int, ...], edges_by_feature: list[np.ndarray]) -> Term:
    bin_edges = [edges_by_feature[feature] for feature in features]
    return Term(features, bin_edges, np.zeros([len(edges) + 1 for edges in bin_edges]))


def _boost(
    terms: list[Term],
    matrix: np.ndarray,
    labels: np.ndarray,
    margin: np.ndarray,
    rounds: int,
    learning_rate: float,
) -> np.ndarray:
    """Add ``rounds`` trees to each term's table in place, and return the updated margin."""
    term_cells = [(term, term.cells(matrix)) for term in terms]
    for _ in range(rounds):
        for term, cells in term_cells:
            update = learning_rate * _fit_tree(
                *_compute_histograms(term, cells, labels, margin), TREE_DEPTH
            )
            term.table += update
            margin = margin + update.ravel()[cells]
    return margin


def _compute_histograms(
    term: Term, cells: np.ndarray, labels: np.ndarray, margin: np.ndarray
) -> list[np.ndarray]:
    """Sum the negative gradient and the Hessian of the log loss for each cell of the term's table."""
    probs = _sigmoid(margin)
    histograms = (
        np.bincount(cells, weights, term.table.size)
        for weights in (labels - probs, probs * (1 - probs))
    )
    return [histogram.reshape(term.table.shape) for histogram in histograms]


def _fit_tree(gradient: np.ndarray, hessian: np.ndarray, depth: int) -> np.ndarray:
    """Fit a tree over a table's cells and return the Newton step of each cell's leaf."""
    split = _find_best_split(gradient, hessian, look_ahead=depth > 1) if depth else None
    if split is None:
        return np.full(gradient.shape, gradient.sum() / (hessian.sum() + LEAF_PENALTY))
    axis, split_bin = split
    children = zip(
        np.split(gradient, [split_bin], axis), np.split(hessian, [split_bin], axis)
    )
    return np.concatenate([_fit_tree(*child, depth - 1) for child in children], axis)


def _find_best_split(
    gradient: np.ndarray, hessian: np.ndarray, look_ahead: bool
) -> tuple[int, int] | None:
    """Return the axis and bin index of the best split, or None if no split is possible.

    No single split has any gain on a pure interaction, so an interaction tree's root split is scored by quadrants.
    """
    axes = [axis for axis, n_bins in enumerate(gradient.shape) if n_bins > 1]
    if not axes:
        return None
    candidates = [axes] if look_ahead else [[axis] for axis in axes]
    gains = [
        _compute_split_gains(gradient, hessian, split_axes) for split_axes in candidates
    ]
    best = int(np.argmax([gain.max() for gain in gains]))
    return (
        candidates[best][0],
        int(np.unravel_index(gains[best].argmax(), gains[best].shape)[0]) + 1,
    )


def _compute_split_gains(
    gradient: np.ndarray, hessian: np.ndarray, axes: list[int]
) -> np.ndarray:
    """Compute the gain of splitting once along each of ``axes``, for every combination of split points."""
    other_axes = tuple(axis for axis in range(gradient.ndim) if axis not in axes)
    node_stats = [
        np.stack([gradient.sum(other_axes), hessian.sum(other_axes)], axis=-1)
    ]
    for axis in range(len(axes)):
        prefix_sums = (np.split(stats.cumsum(axis), [-1], axis) for stats in node_stats)
        node_stats = [
            child for left, total in prefix_sums for child in (left, total - left)
        ]
    return sum(
        stats[..., 0] ** 2 / (stats[..., 1] + LEAF_PENALTY) for stats in node_stats
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
