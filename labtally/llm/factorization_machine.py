"""A second-order factorization machine for binary classification.

Each feature has a linear weight and a low-dimensional vector of latent factors (Rendle,
"Factorization machines", 2010). Two co-occurring features contribute the inner product of their
factors, an interaction that a linear model cannot express.

A row may have thousands of features, few of them informative, so weights and factors are
regularized with a minimax concave penalty (Zhang, "Nearly unbiased variable selection under minimax
concave penalty", 2010). The penalty dominates gradient noise near zero and stops shrinking large
parameters. All factors are initialized randomly, so an interaction can be learned even when neither
feature has a marginal effect.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import cycle

import numpy as np

from labtally.llm.arrays import chunk_slices, segment_sums

# Slope of the penalty at zero, in standard errors of a pure-noise gradient.
_SLOPE = 4.5

# Magnitudes above which the penalty stops shrinking a parameter, and maximum step sizes.
_FREE_WEIGHT, _FREE_FACTORS = 2.5, 0.5
_WEIGHT_STEP, _FACTOR_STEP = 0.1, 0.01

# Factors are initialized randomly, then aligned with the data under an increasing penalty slope.
_RANDOM_FACTORS, _FIRST_FACTORS = 0.001, 0.05
_SEARCH_SLOPES = (1, 1.5, 2, 2.5, 3, 3.5)

_ENTRIES_PER_BATCH = 2**16


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix: flat ``features`` and ``values`` arrays, split into rows by ``offsets``."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def __getitem__(self, rows: slice) -> SparseRows:
        offsets = self.offsets[rows.start : rows.stop + 1]
        entries = slice(offsets[0], offsets[-1])
        return SparseRows(
            self.features[entries], self.values[entries], offsets - offsets[0]
        )

    def narrowed(self, feature_mask: np.ndarray) -> SparseRows:
        """Select the features in ``feature_mask`` and reindex them contiguously."""
        entry_mask = feature_mask[self.features]
        new_ids = np.cumsum(feature_mask, dtype=np.int32) - 1
        offsets = np.append(0, np.cumsum(entry_mask, dtype=np.int32))[self.offsets]
        return SparseRows(
            new_ids[self.features[entry_mask]], self.values[entry_mask], offsets
        )

    def of_unit_length(self) -> SparseRows:
        norms = np.sqrt(segment_sums(self.values**2, self.offsets), dtype=np.float32)
        return SparseRows(self.features, self.values / self.spread(norms), self.offsets)

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value once per entry in that row."""
        return np.repeat(row_values, np.diff(self.offsets), axis=0)


@dataclass
class FactorizationMachine:
    """A model with a ``bias``, plus one entry of ``weights`` and row of ``factors`` per feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the probabilities and, per entry, the summed factors of the rest of its row."""
        scaled = self.factors.take(rows.features, axis=0) * rows.values[:, None]
        other_sums = rows.spread(segment_sums(scaled, rows.offsets)) - scaled
        effects = (
            self.weights[rows.features] * rows.values
            + np.einsum("ij,ij->i", scaled, other_sums) / 2
        )
        return (
            1 + np.tanh((self.bias + segment_sums(effects, rows.offsets)) / 2)
        ) / 2, other_sums

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        rank: int,
        n_steps: int,
    ) -> tuple[FactorizationMachine, np.ndarray]:
        """Minimize the penalized log loss by proximal gradient descent. Training is deterministic.

        Features whose weight and factors are all zero have no effect and are pruned. Returns the
        model over the remaining features, and their original indices.
        """
        prior = (labels.sum() + 1) / (len(labels) + 2)
        variance = prior * (1 - prior)
        factors = np.random.default_rng(0).normal(
            0, _RANDOM_FACTORS, (n_features, rank)
        )
        model = cls(_log_odds(prior), np.zeros(n_features), factors)
        model._seek_pairs(rows, labels, variance)
        model.weights = _univariate_weights(rows, labels, n_features, prior)

        feature_ids = np.arange(n_features)
        for _ in range(n_steps):
            is_active = (model.weights != 0) | model.factors.any(axis=1)
            if not is_active.all():
                model = cls(
                    model.bias, model.weights[is_active], model.factors[is_active]
                )
                rows = rows.narrowed(is_active)
                feature_ids = feature_ids[is_active]
            mean_error, weight_grads, factor_grads = model._gradients(
                rows, labels, variance
            )
            model = cls(
                model.bias - mean_error / variance / 2,
                _proximal_step(
                    model.weights[:, None], weight_grads, _WEIGHT_STEP, _FREE_WEIGHT
                )[:, 0],
                _proximal_step(
                    model.factors, factor_grads, _FACTOR_STEP, _FREE_FACTORS
                ),
            )
        return model, feature_ids

    def _seek_pairs(
        self, rows: SparseRows, labels: np.ndarray, variance: float
    ) -> None:
        """Align the factors with informative interactions by power iteration on the gradient.

        Iterations alternate between the two halves of the data so that noise is not reinforced.
        Rows are L2-normalized so that a few large ones do not dominate.
        """
        halves = cycle(
            [slice(0, len(labels) // 2), slice(len(labels) // 2, len(labels))]
        )
        for slope, half in zip(_SEARCH_SLOPES, halves):
            *_, gradients = self._gradients(
                rows[half].of_unit_length(), labels[half], variance
            )
            direction = _group_soft_threshold(-gradients, slope)
            self.factors = direction * (
                _FIRST_FACTORS / _lengths(direction).max(initial=1)
            )

    def _gradients(
        self, rows: SparseRows, labels: np.ndarray, variance: float
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the mean error, the weight gradients and the factor gradients.

        Each gradient is divided by the standard error it would have if the errors were pure noise.
        """
        n_features, rank = self.factors.shape
        mean_error = 0.0
        totals = np.zeros((3 + rank, n_features))
        for batch_slice in chunk_slices(rows.offsets, _ENTRIES_PER_BATCH):
            batch = rows[batch_slice]
            predicted, other_sums = self._forward(batch)
            errors = predicted - labels[batch_slice]
            grads, squares = (
                batch.spread(errors) * batch.values,
                batch.values.astype(float) ** 2,
            )
            columns = [
                squares,
                squares * np.einsum("ij,ij->i", other_sums, other_sums),
                grads,
            ]
            for total, column in zip(
                totals, [*columns, *(grads * sums for sums in other_sums.T)]
            ):
                np.add.at(total, batch.features, column)
            mean_error += errors.sum() / len(labels)
        std_errors = np.sqrt(variance * totals[:2]) + 1e-12
        return (
            mean_error,
            (totals[2:3] / std_errors[0]).T,
            (totals[3:] / std_errors[1]).T,
        )


def _proximal_step(
    params: np.ndarray, gradients: np.ndarray, max_step: float, cutoff: float
) -> np.ndarray:
    """Take a gradient step on each row of parameters, then apply the penalty's shrinkage."""
    rates = max_step / np.maximum(_lengths(gradients), _SLOPE)
    updated = params - rates * gradients
    return _group_soft_threshold(
        updated, rates * _SLOPE * np.maximum(1 - _lengths(updated) / cutoff, 0)
    )


def _group_soft_threshold(
    rows: np.ndarray, threshold: float | np.ndarray
) -> np.ndarray:
    norms = _lengths(rows)
    return rows * np.divide(
        norms - threshold, norms, out=np.zeros_like(norms), where=norms > threshold
    )


def _univariate_weights(
    rows: SparseRows, labels: np.ndarray, n_features: int, prior: float
) -> np.ndarray:
    """Estimate each feature's weight independently, or zero if it does not clear the penalty.

    This initialization credits a rare but highly predictive feature even if it only ever co-occurs
    with more frequent ones.
    """
    counts = np.bincount(rows.features, minlength=n_features)
    positives = np.bincount(rows.features[rows.spread(labels)], minlength=n_features)
    logits = _log_odds((positives + prior) / (counts + 1))
    is_significant = (
        positives - prior * counts > _SLOPE * np.sqrt(counts * prior * (1 - prior)) + 1
    )
    return np.where(is_significant & (logits > 0), logits - _log_odds(prior), 0.0)


def _lengths(rows: np.ndarray) -> np.ndarray:
    return np.linalg.norm(rows, axis=1, keepdims=True)


def _log_odds(probability: float | np.ndarray) -> float | np.ndarray:
    return np.log(probability / (1 - probability))
