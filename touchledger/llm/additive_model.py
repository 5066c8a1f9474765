"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013), in NumPy.

The logit is an intercept plus one table lookup per *term*: a feature or a pair of features. Boosting cycles through
the terms, fitting a shallow tree on each term's bins and adding it to the term's table, scaled by the learning rate.
The model keeps the flexibility of trees, while each table can be inspected and plotted independently.
"""

from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

FEATURE_BINS, PAIR_BINS = 64, 16

# L2 regularisation added to a leaf's Hessian sum. Shrinks leaves with few rows or already confident predictions.
_SHRINKAGE = 2.0
# Early stopping: hold out one in N rows for validation, and stop after this many rounds without improvement.
_HELD_BACK_EVERY, _PATIENCE = 8, 10
_MIN_VALIDATION_ROWS = 20


@dataclass(frozen=True)
class Term:
    """A lookup table over one or two binned features. Bins include their upper edge."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], edges: list[np.ndarray]) -> "Term":
        """Create a zero-initialised term, given the bin edges of all features."""
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            features,
            term_edges,
            np.zeros([len(bin_edges) + 1 for bin_edges in term_edges]),
        )

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = (
            np.searchsorted(edges, values[:, feature])
            for feature, edges in zip(self.features, self.edges, strict=True)
        )
        return np.ravel_multi_index(tuple(bins), self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier made up of an intercept and additive terms."""

    intercept: float
    terms: tuple[Term, ...] = ()

    def logits(self, values: np.ndarray) -> np.ndarray:
        """Return the intercept plus all term contributions for each row of feature values."""
        logits = np.full(len(values), self.intercept)
        for term in self.terms:
            logits += term.table.take(term.cells(values))
        return logits

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return _sigmoid(self.logits(values))


def fit(
    values: np.ndarray, labels: np.ndarray, *, pairs: int, rounds: int, rate: float
) -> AdditiveModel:
    """Fit a main effect for every feature, then the ``pairs`` interactions that best explain the residuals.

    Rows should be shuffled. With fewer than two classes, the model only predicts the smoothed base rate.
    """
    model = AdditiveModel(
        float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    )
    if len(np.unique(labels)) < 2:
        return model
    features = range(values.shape[1])
    main_edges, pair_edges = (
        [_compute_bin_edges(values[:, i], max_bins) for i in features]
        for max_bins in (FEATURE_BINS, PAIR_BINS)
    )
    model = _boost(
        model,
        [Term.blank((i,), main_edges) for i in features],
        values,
        labels,
        rounds,
        rate,
    )

    probs = model.probabilities(values)
    residuals = labels - probs
    hessians = probs * (1 - probs)
    bins = [np.searchsorted(pair_edges[i], values[:, i]) for i in features]

    def score_pair(pair: tuple[int, int]) -> float:
        shape = tuple(len(pair_edges[i]) + 1 for i in pair)
        return _interaction_gain(
            _build_histogram(
                bins[pair[0]] * shape[1] + bins[pair[1]], residuals, hessians, shape
            )
        )

    top_pairs = sorted(combinations(features, 2), key=score_pair, reverse=True)[:pairs]
    return _boost(
        model,
        [Term.blank(pair, pair_edges) for pair in top_pairs],
        values,
        labels,
        rounds,
        rate,
    )


def _boost(
    model: AdditiveModel,
    terms: list[Term],
    values: np.ndarray,
    labels: np.ndarray,
    rounds: int,
    rate: float,
) -> AdditiveModel:
    """Boost ``terms`` and return the model extended with them, using the round with the lowest validation loss."""
    num_val = len(labels) // _HELD_BACK_EVERY
    train_idx, val_idx = (
        (slice(num_val, None), slice(num_val))
        if num_val >= _MIN_VALIDATION_ROWS
        else [slice(None)] * 2
    )
    logits, cells = model.logits(values), [term.cells(values) for term in terms]

    def compute_val_loss() -> float:
        return float(
            np.mean(
                np.logaddexp(0, logits[val_idx]) - labels[val_idx] * logits[val_idx]
            )
        )

    tables = [term.table for term in terms]
    best_loss, best_round, best_tables = compute_val_loss(), 0, list(tables)
    for round_num in range(1, rounds + 1):
        for term_idx, term_cells in enumerate(cells):
            probs = _sigmoid(logits[train_idx])
            shape = tables[term_idx].shape
            sums = _build_histogram(
                term_cells[train_idx],
                labels[train_idx] - probs,
                probs * (1 - probs),
                shape,
            )
            step = rate * (
                _fit_main_effect_tree(sums)
                if len(shape) == 1
                else _fit_interaction_tree(sums)
            )
            tables[term_idx] = tables[term_idx] + step
            logits += step.take(term_cells)
        if (val_loss := compute_val_loss()) < best_loss:
            best_loss, best_round, best_tables = val_loss, round_num, list(tables)
        elif round_num - best_round >= _PATIENCE:
            break
    fitted_terms = (
        Term(term.features, term.edges, table)
        for term, table in zip(terms, best_tables, strict=True)
    )
    return AdditiveModel(model.intercept, (*model.terms, *fitted_terms))


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Compute quantile bin edges at midpoints between distinct values, so that equal values share a bin."""
    distinct = np.unique(values).astype(np.float64)
    indices = np.searchsorted(
        distinct, np.quantile(values, np.arange(1, max_bins) / max_bins, method="lower")
    )
    indices = np.unique(np.minimum(indices, len(distinct) - 2))
    return (
        (distinct[indices] + distinct[indices + 1]) / 2
        if len(distinct) > 1
        else np.empty(0)
    )


def _build_histogram(
    cells: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the residuals (negative gradients) and Hessians per cell into an array of shape (2, *shape)."""
    return np.stack(
        [
            np.bincount(cells, weights, np.prod(shape)).reshape(shape)
            for weights in (residuals, hessians)
        ]
    )


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    """Return the regularised Newton step for a leaf."""
    return sums[0] / (sums[1] + _SHRINKAGE)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _leaf_value(sums)


def _split_gains(sums: np.ndarray) -> np.ndarray:
    """Return the total leaf gain for a split after each bin of the last axis. The last entry is the unsplit gain."""
    left_sums = sums.cumsum(axis=-1)
    return _gain(left_sums) + _gain(left_sums[..., -1:] - left_sums)


def _fit_main_effect_tree(sums: np.ndarray, leaves: int = 3) -> np.ndarray:
    """Grow a tree leaf-wise, always taking the highest-gain split, and return its value for each bin."""
    bounds = [0, sums.shape[1]]
    for _ in range(leaves - 1):
        gains = [_split_gains(sums[:, start:stop]) for start, stop in pairwise(bounds)]
        bounds = sorted(
            {
                *bounds,
                1
                + int(
                    np.concatenate(
                        [leaf_gains - leaf_gains[-1] for leaf_gains in gains]
                    ).argmax()
                ),
            }
        )
    return np.repeat(
        _leaf_value(np.add.reduceat(sums, bounds[:-1], axis=1)), np.diff(bounds)
    )


def _fit_interaction_tree(sums: np.ndarray) -> np.ndarray:
    """Return per-cell values of the best tree that splits on one feature, then splits each child on the other."""
    trees = []
    for histogram in (sums, sums.mT):
        left_sums = histogram.cumsum(axis=1)
        children = left_sums, left_sums[:, -1:] - left_sums
        gains = sum(_split_gains(child).max(axis=1) for child in children)
        best_split = int(gains.argmax())
        child_values = np.stack(
            [
                _fit_main_effect_tree(child[:, best_split], leaves=2)
                for child in children
            ]
        )
        trees.append(
            (
                gains[best_split],
                np.repeat(
                    child_values, [best_split + 1, len(gains) - best_split - 1], axis=0
                ),
            )
        )
    (first_gain, table), (second_gain, transposed) = trees
    return table if first_gain >= second_gain else transposed.T


def _interaction_gain(sums: np.ndarray) -> float:
    """Return the largest extra gain of a four-quadrant split over the same two splits applied separately."""
    left_sums = sums.cumsum(axis=1)
    quadrant_gains = _split_gains(left_sums) + _split_gains(
        left_sums[:, -1:] - left_sums
    )
    return float(
        (
            quadrant_gains
            - quadrant_gains[:, -1:]
            - quadrant_gains[-1:]
            + quadrant_gains[-1, -1]
        ).max()
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
