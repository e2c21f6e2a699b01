"""A logistic factorization machine over binary features.

Based on Rendle, "Factorization Machines" (2010). Each feature has a weight and a latent vector,
and each pair of nonzero features adds the dot product of their vectors to the logit.
"""

from dataclasses import dataclass

import numpy as np

from tillroll.llm.batches import lengths_to_offsets, slice_by_size

_BATCH_ROWS = 256
_SLICE_CELLS = 2**21
_MIN_STEPS = 600
_STEPS_PER_PRUNING = 25
_MAX_REINITIALIZATIONS = 3
_WEIGHT_RATE, _FACTOR_RATE = 0.3, 0.03
_MOMENTUM, _MEMORY = 0.9, 0.99


@dataclass(frozen=True)
class SparseRows:
    """A binary CSR matrix: row `i` has ones in columns `features[bounds[i]:bounds[i + 1]]`."""

    features: np.ndarray
    bounds: np.ndarray
    width: int

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Select rows by index. At least one row is required."""
        row_features = [
            self.features[self.bounds[row] : self.bounds[row + 1]] for row in rows
        ]
        offsets = lengths_to_offsets([len(features) for features in row_features])
        return SparseRows(
            np.concatenate(row_features, dtype=np.intp), offsets, self.width
        )

    def row_sums(self, feature_values: np.ndarray) -> np.ndarray:
        """Sum per-feature values over each row's features, i.e. `feature_values @ X.T`."""
        sums = np.zeros((len(feature_values), len(self.bounds) - 1))
        nonempty_rows = np.flatnonzero(np.diff(self.bounds))
        for out, values in zip(sums, feature_values):
            out[nonempty_rows] = np.add.reduceat(
                values.take(self.features), self.bounds[nonempty_rows]
            )
        return sums

    def feature_sums(self, row_values: np.ndarray) -> np.ndarray:
        """Sum per-row values over the rows containing each feature, i.e. `row_values @ X`."""
        sums = np.zeros((len(row_values), self.width), np.float32)
        row_lengths = np.diff(self.bounds)
        for rows in slice_by_size(row_lengths, _SLICE_CELLS):
            features = self.features[self.bounds[rows.start] : self.bounds[rows.stop]]
            for out, values in zip(sums, row_values):
                np.add.at(
                    out,
                    features,
                    values[rows].astype(np.float32).repeat(row_lengths[rows]),
                )
        return sums


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters: a single `bias`, plus a `weights` entry and a `factors` row per feature."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probability(self, examples: SparseRows | np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of a binary feature matrix."""
        if isinstance(examples, np.ndarray):
            offsets = lengths_to_offsets(np.count_nonzero(examples, axis=1))
            examples = SparseRows(examples.nonzero()[1], offsets, examples.shape[1])
        interactions, _ = _pairwise_interactions(
            examples, np.ascontiguousarray(self.factors.T)
        )
        return _logistic(
            self.bias + examples.row_sums(self.weights[None])[0] + interactions
        )


def fit_factorization_machine(
    examples: SparseRows,
    labels: np.ndarray,
    rank: int,
    epochs: int,
    weight_penalties: np.ndarray,
    factor_penalties: np.ndarray,
) -> FactorizationMachine:
    """Fit a weight and a latent vector per feature using Adam. Training is deterministic.

    Each step ends by soft-thresholding every weight, and every vector as a group, by its penalty.
    This leaves most of them at exactly zero, which avoids overitting to noise in a few examples.
    Zero vectors are pruned from the active set. At `_MAX_REINITIALIZATIONS` points in training,
    those whose full-batch gradient norm exceeds their penalty are reactivated.
    """
    rng = np.random.default_rng(0)
    n_examples = len(labels)
    n_features = examples.width
    prior = (labels.sum() + 0.5) / (n_examples + 2)
    model = FactorizationMachine(
        np.array([np.log(prior / (1 - prior))], np.float32),
        np.zeros(n_features, np.float32),
        np.zeros((n_features, rank), np.float32),
    )
    if not n_features or not 0 < labels.sum() < n_examples:
        return model
    bias = _ProximalAdam(model.bias[None], _WEIGHT_RATE, np.zeros(1))
    weights = _ProximalAdam(
        model.weights[None], _WEIGHT_RATE, weight_penalties / n_examples
    )
    initial_factors = 0.1 * rng.standard_normal((rank, n_features), np.float32)
    factors = _ProximalAdam(
        initial_factors, _FACTOR_RATE, factor_penalties / n_examples
    )
    # The active feature set, and each feature's column in `factors` (-1 if pruned).
    active = factor_columns = np.arange(n_features)

    def forward(
        rows: np.ndarray,
    ) -> tuple[SparseRows, SparseRows, np.ndarray, np.ndarray]:
        batch = examples.take(rows)
        columns = factor_columns.take(batch.features)
        active_entries = np.flatnonzero(columns >= 0)
        active_batch = SparseRows(
            columns[active_entries],
            np.searchsorted(active_entries, batch.bounds),
            len(active),
        )
        interactions, factor_sums = _pairwise_interactions(active_batch, factors.values)
        probabilities = _logistic(
            model.bias + batch.row_sums(weights.values)[0] + interactions
        )
        return batch, active_batch, probabilities - labels[rows], factor_sums

    def gradient_exceeds_penalty() -> np.ndarray:
        gradient = np.zeros((rank, n_features), np.float32)
        for rows in np.array_split(
            np.arange(n_examples), n_examples // (4 * _BATCH_ROWS) + 1
        ):
            batch, _, errors, factor_sums = forward(rows)
            gradient += batch.feature_sums(errors * factor_sums)
        return np.linalg.norm(gradient, axis=0) > factor_penalties

    n_steps = max(_MIN_STEPS, epochs * n_examples // _BATCH_ROWS)
    reactivation_steps = {
        n_steps * (n + 1) // (_MAX_REINITIALIZATIONS + 1)
        for n in range(_MAX_REINITIALIZATIONS)
    }
    for step in range(n_steps):
        if step % _STEPS_PER_PRUNING == 0 or step in reactivation_steps:
            is_active = (
                gradient_exceeds_penalty()
                if step in reactivation_steps
                else np.zeros(n_features, bool)
            )
            is_active[active[factors.is_moving()]] = True
            active = np.flatnonzero(is_active)
            factors.select(
                factor_columns[active], factor_penalties[active] / n_examples
            )
            factor_columns = np.where(is_active, np.cumsum(is_active) - 1, -1)
        rows = rng.choice(n_examples, min(_BATCH_ROWS, n_examples), replace=False)
        batch, active_batch, errors, factor_sums = forward(rows)
        errors = errors[None] / len(rows)
        weight_gradient = batch.feature_sums(errors)
        factor_gradient = (
            active_batch.feature_sums(errors * factor_sums)
            - weight_gradient[:, active] * factors.values
        )
        gradients = (errors.sum(keepdims=True), weight_gradient, factor_gradient)
        for optimizer, gradient in zip((bias, weights, factors), gradients):
            optimizer.step(gradient, step / n_steps)
    model.factors[active] = factors.values.T
    return model


def _pairwise_interactions(
    examples: SparseRows, factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's interaction term and latent vector sum. Vectors are stored as columns."""
    factor_sums = examples.row_sums(factors)
    self_interactions = examples.row_sums(
        np.square(factors).sum(axis=0, keepdims=True)
    )[0]
    return (np.square(factor_sums).sum(axis=0) - self_interactions) / 2, factor_sums


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class _ProximalAdam:
    """In-place Adam optimizer with a step size and group-lasso penalty per matrix column."""

    def __init__(self, values: np.ndarray, rate: float, penalties: np.ndarray):
        self.values = values
        self._rate = rate
        self._penalties = penalties.astype(np.float32)
        self._mean = np.zeros_like(values)
        self._square = np.zeros_like(self._penalties)
        self._steps = 0

    def is_moving(self) -> np.ndarray:
        """Return a mask of columns that are nonzero or whose momentum exceeds their penalty."""
        return self.values.any(axis=0) | (
            np.linalg.norm(self._mean, axis=0) > self._penalties
        )

    def select(self, columns: np.ndarray, penalties: np.ndarray) -> None:
        """Keep only the given columns. An index of -1 adds a zero-initialized column."""
        self.values = np.pad(self.values, ((0, 0), (0, 1))).take(columns, axis=1)
        self._mean = np.pad(self._mean, ((0, 0), (0, 1))).take(columns, axis=1)
        self._square = np.pad(self._square, (0, 1))[columns]
        self._penalties = penalties.astype(np.float32)

    def step(self, gradient: np.ndarray, progress: float) -> None:
        self._steps += 1
        # The epsilon keeps the momentum of rare features from becoming subnormal, which is slow.
        self._mean += 1e-18
        self._mean *= _MOMENTUM
        self._mean += (1 - _MOMENTUM) * gradient
        self._square *= _MEMORY
        self._square += (1 - _MEMORY) * np.einsum("ij,ij->j", gradient, gradient)
        denominator = (
            np.sqrt(self._square / (1 - _MEMORY**self._steps)) + self._penalties + 1e-8
        )
        step_size = np.divide(self._rate * (1 - progress), denominator, out=denominator)
        self.values -= step_size * self._mean
        # Zero vectors have no gradient, so warm up the penalty to give the vectors time to grow.
        shrinkage = step_size * self._penalties * min(1, 4 * progress)
        norm = np.sqrt(np.einsum("ij,ij->j", self.values, self.values)) + 1e-12
        self.values *= (norm - np.minimum(shrinkage, norm, out=shrinkage)) / norm
