"""A generalised additive model with pairwise interactions for binary classification.

The log-odds are a sum of table lookups: one table per binned feature and one per selected feature pair. The
tables are learned by cyclic boosting, which updates each in turn with a shallow tree fitted to its residual
histogram (Lou et al., "Accurate Intelligible Models with Pairwise Interactions", 2013).
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

BINS = 64
# Interaction tables are coarser by this factor along each axis.
_PAIR_BIN_FACTOR = 4
_SPLITS_PER_PAIR_TREE = 3
# Added to each leaf's Hessian sum to shrink leaves with few rows towards zero.
_L2_REGULARIZATION = 1.0

Term = tuple[int, ...]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _get_term_shape(term: Term) -> tuple[int, ...]:
    return (BINS,) if len(term) == 1 else (BINS // _PAIR_BIN_FACTOR,) * 2


def _cells(bins: np.ndarray, term: Term) -> np.ndarray:
    """Return each row's index into the term's flattened lookup table."""
    return (
        bins[term[0]]
        if len(term) == 1
        else np.ravel_multi_index(
            bins[list(term)] // _PAIR_BIN_FACTOR, _get_term_shape(term)
        )
    )


@dataclass
class AdditiveModel:
    """A model with per-feature bin `edges` and log-odds lookup `tables` keyed by one or two feature indices."""

    edges: list[np.ndarray]
    intercept: float = 0.0
    tables: dict[Term, np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(self.edges, features.T, strict=True)
            ]
        )

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        contributions = (
            table.take(_cells(bins, term)) for term, table in self.tables.items()
        )
        return sum(contributions, np.full(bins.shape[1], self.intercept))

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of features."""
        return _sigmoid(self.log_odds(self.bins(features)))


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return bin edges near the quantiles, each at the midpoint of two adjacent distinct values."""
    distinct = np.unique(values)
    if len(distinct) < 2:
        return distinct[:0]
    upper_indices = np.searchsorted(
        distinct, np.quantile(values, np.arange(1, BINS) / BINS), "right"
    )
    upper_indices = np.unique(np.minimum(upper_indices, len(distinct) - 1))
    return (distinct[upper_indices - 1] + distinct[upper_indices]) / 2


def _build_histogram(
    cell_indices: np.ndarray, term: Term, labels: np.ndarray, probabilities: np.ndarray
) -> np.ndarray:
    """Return the per-cell residual and Hessian sums as two stacked tables."""
    stats = (labels - probabilities, probabilities * (1 - probabilities))
    shape = _get_term_shape(term)
    return np.array(
        [
            np.bincount(cell_indices, stat, np.prod(shape)).reshape(shape)
            for stat in stats
        ]
    )


def _compute_gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _L2_REGULARIZATION)


def _compute_split_gains(sums: np.ndarray) -> np.ndarray:
    """Return the gain from splitting after each bin along the last axis. The final bin's gain is zero."""
    left_sums = sums.cumsum(axis=-1)
    total = left_sums[..., -1:]
    return (
        _compute_gain(left_sums)
        + _compute_gain(total - left_sums)
        - _compute_gain(total)
    )


def _fit_feature_tree(histogram: np.ndarray, depth: int, min_gain: float) -> np.ndarray:
    """Fit a greedy tree over one feature's bins and return the Newton step for each bin."""
    gains = _compute_split_gains(histogram)
    if depth == 0 or gains.max() <= min_gain:
        residual, hessian = histogram.sum(axis=1)
        return np.full(len(gains), residual / (hessian + _L2_REGULARIZATION))
    children = np.split(histogram, [gains.argmax() + 1], axis=1)
    return np.concatenate(
        [_fit_feature_tree(child, depth - 1, min_gain) for child in children]
    )


def _split_rows_then_columns(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    prefix_sums = histogram.cumsum(axis=1)
    children = (prefix_sums, prefix_sums[:, -1:] - prefix_sums)
    gains = _compute_split_gains(histogram.sum(axis=2)) + sum(
        _compute_split_gains(child).max(axis=1) for child in children
    )
    split_row = gains.argmax()
    steps = (_fit_feature_tree(child[:, split_row], 1, 0) for child in children)
    return gains[split_row], np.where(
        np.arange(len(gains))[:, None] <= split_row, *steps
    )


def _fit_pair_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the gain and Newton steps of the best tree that splits on one feature, then on the other in each child.

    Root and child splits are searched jointly because a pure interaction yields no gain from the root split alone.
    """
    gain, steps = _split_rows_then_columns(histogram)
    transposed_gain, transposed_steps = _split_rows_then_columns(
        histogram.swapaxes(1, 2)
    )
    return (
        (gain, steps)
        if gain >= transposed_gain
        else (transposed_gain, transposed_steps.T)
    )


@dataclass(frozen=True)
class Booster:
    """Trains a model by cyclic boosting. Splits must gain more than `min_gain` to avoid overfitting to noise."""

    cycles: int = 60
    learning_rate: float = 0.1
    depth: int = 2
    min_gain: float = 6.0
    interactions: int = 8

    def fit(self, features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
        """Fit the main effects, then the interactions with the highest single-tree gain on the residuals."""
        prior = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        model = AdditiveModel(
            [_compute_bin_edges(column) for column in features.T], float(prior)
        )
        bins = model.bins(features)
        self._boost(model, bins, labels, [(feature,) for feature in range(len(bins))])
        probabilities = _sigmoid(model.log_odds(bins))

        def score_interaction(pair: Term) -> float:
            return _fit_pair_tree(
                _build_histogram(_cells(bins, pair), pair, labels, probabilities)
            )[0]

        pairs = sorted(
            combinations(range(len(bins)), 2), key=score_interaction, reverse=True
        )
        self._boost(model, bins, labels, pairs[: self.interactions])
        return model

    def _boost(
        self,
        model: AdditiveModel,
        bins: np.ndarray,
        labels: np.ndarray,
        terms: Sequence[Term],
    ) -> None:
        log_odds = model.log_odds(bins)
        cell_indices = {term: _cells(bins, term) for term in terms}
        model.tables.update({term: np.zeros(_get_term_shape(term)) for term in terms})
        for _ in range(self.cycles):
            for term in terms:
                steps = self.learning_rate * self._tree(
                    _build_histogram(
                        cell_indices[term], term, labels, _sigmoid(log_odds)
                    )
                )
                model.tables[term] += steps
                log_odds += steps.take(cell_indices[term])

    def _tree(self, histogram: np.ndarray) -> np.ndarray:
        if histogram.ndim == 2:
            return _fit_feature_tree(histogram, self.depth, self.min_gain)
        gain, steps = _fit_pair_tree(histogram)
        return steps * (gain > _SPLITS_PER_PAIR_TREE * self.min_gain)
