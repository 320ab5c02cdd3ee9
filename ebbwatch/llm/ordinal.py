"""Cumulative-link (proportional odds) regression on sparse binary features.

All grades share one weight per feature. With `score` the sum of an example's weights, the grade
exceeds the k-th lowest with probability `sigmoid(score - thresholds[k])`. The thresholds are
increasing, so these tail probabilities never cross.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from ebbwatch.llm.arrays import Ragged

_MIN_EXAMPLES_PER_FEATURE = 3
_MIN_STANDARD_ERRORS = 2
_SMOOTHING_EXAMPLES = 4
_EXAMPLES_PER_BLOCK = 1000
_HISTORY = 10
_MAX_ITERATIONS = 150
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: sorted observed `grades`, thresholds between them, and feature weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, features: Ragged, grades: np.ndarray, n_features: int, penalty: float
    ) -> "OrdinalModel":
        """Maximise the log likelihood minus `penalty` times a weighted L1 norm of the weights.

        This is the adaptive lasso (Zou, 2006): features with a larger marginal effect on the odds
        are penalised less, so the few informative ones, such as a rare slur, keep their weight.
        """
        levels, ranks = np.unique(grades, return_inverse=True)
        weights = np.zeros(n_features)
        if len(levels) < 2:
            return cls(levels, np.empty(0), weights)

        frequency = np.zeros(n_features, np.int32)
        for example in range(len(features)):
            frequency[features[example]] += 1
        effects = _marginal_effects(features, ranks, frequency)
        selected = effects > 0
        loss = _NegativeLogLikelihood(
            list(_iter_design_blocks(features, selected)), ranks, frequency[selected]
        )
        thresholds, weights[selected] = loss.unpack(
            _minimise_owlqn(
                loss, loss.start, loss.penalties(penalty / effects[selected])
            )
        )
        return cls(levels, thresholds, weights)

    def probabilities(self, features: Ragged) -> np.ndarray:
        """Return predicted probabilities, with one row per example and one column per grade."""
        scores = features.sums(self.weights[features.values])
        return np.diff(_sigmoid(self.thresholds - scores[:, None]), prepend=0, append=1)


def _marginal_effects(
    features: Ragged, ranks: np.ndarray, frequency: np.ndarray
) -> np.ndarray:
    """Return each feature's largest absolute marginal log odds ratio across thresholds.

    The effect is 0 for features that are too rare or not significantly associated with the grade.
    """
    effects = np.zeros(len(frequency))
    cumulative_counts = np.zeros_like(frequency)
    eligible = np.flatnonzero(
        (frequency >= _MIN_EXAMPLES_PER_FEATURE) & (frequency < len(ranks))
    )
    n_with = frequency[eligible]
    n_without = len(ranks) - frequency[eligible]

    def log_odds(n_low: np.ndarray, n: np.ndarray, prior: float) -> np.ndarray:
        probability = (n_low + _SMOOTHING_EXAMPLES * prior) / (n + _SMOOTHING_EXAMPLES)
        return np.log(probability / (1 - probability))

    for rank, n_low in enumerate(np.cumsum(np.bincount(ranks))[:-1]):
        for example in np.flatnonzero(ranks == rank):
            cumulative_counts[features[example]] += 1
        n_low_with, prior = cumulative_counts[eligible], n_low / len(ranks)
        std_error = np.sqrt(prior * (1 - prior) * n_with * n_without / len(ranks))
        is_significant = (
            abs(n_low_with - prior * n_with) >= _MIN_STANDARD_ERRORS * std_error
        )
        log_ratio = log_odds(n_low_with, n_with, prior) - log_odds(
            n_low - n_low_with, n_without, prior
        )
        effects[eligible] = np.maximum(
            effects[eligible], abs(log_ratio) * is_significant
        )
    return effects


def _iter_design_blocks(features: Ragged, selected: np.ndarray) -> Iterator[Ragged]:
    """Yield the selected features, reindexed, in row blocks to keep temporary arrays small."""
    new_indices = np.cumsum(selected, dtype=np.int32) - 1
    for start in range(0, len(features), _EXAMPLES_PER_BLOCK):
        block = features.take(
            np.arange(start, min(start + _EXAMPLES_PER_BLOCK, len(features)))
        )
        mask = selected[block.values]
        yield Ragged.of_lengths(new_indices[block.values[mask]], block.sums(mask))


class _NegativeLogLikelihood:
    """The negative log likelihood and its gradient, as a function of unconstrained parameters.

    The parameters are the first threshold, the log gaps between consecutive thresholds, and the
    weights of the centred and scaled features. This makes the problem far better conditioned.
    """

    def __init__(self, design: list[Ragged], ranks: np.ndarray, frequency: np.ndarray):
        self._design = design
        self._ranks = ranks
        self._n_thresholds = ranks.max()
        self._mean = frequency / len(ranks)
        self._scale = (frequency * (1 - self._mean) + 1) ** -0.5
        cumulative_probs = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
        logits = np.log(cumulative_probs / (1 - cumulative_probs))
        self._unit = len(ranks) ** -0.5
        threshold_params = np.append(logits[0], np.log(np.diff(logits))) / self._unit
        self.start = np.append(threshold_params, np.zeros(len(frequency)))

    def penalties(self, weight_penalties: np.ndarray) -> np.ndarray:
        """Convert per-weight penalties to equivalent per-parameter penalties."""
        return np.append(np.zeros(self._n_thresholds), weight_penalties * self._scale)

    def unpack(self, parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the thresholds and weights on the original feature scale."""
        weights = parameters[self._n_thresholds :] * self._scale
        first_threshold = parameters[0] * self._unit + weights @ self._mean
        return np.cumsum(np.append(first_threshold, self._gaps(parameters))), weights

    def __call__(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        design, ranks = self._design, self._ranks
        thresholds, weights = self.unpack(parameters)
        scores = np.concatenate(
            [block.sums(weights.take(block.values)) for block in design]
        )
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        upper = bounds[ranks + 1] - scores
        lower = bounds[ranks] - scores
        gaps = np.concatenate([[np.inf], self._gaps(parameters), [np.inf]])[ranks]
        # Write sigmoid(upper) - sigmoid(lower) as three factors to avoid catastrophic cancellation.
        losses = (
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(-np.expm1(-gaps))
        )

        gap_term = np.exp(-gaps) / -np.expm1(-gaps)
        grad_upper = -_sigmoid(-upper) - gap_term
        grad_lower = _sigmoid(lower) + gap_term
        grad_thresholds = (
            np.bincount(ranks, grad_upper)[:-1] + np.bincount(ranks, grad_lower)[1:]
        )
        grad_increments = np.cumsum(grad_thresholds[::-1])[::-1]
        grad_scores = np.split(
            -grad_upper - grad_lower, np.cumsum([len(block) for block in design])
        )
        grad_weights = grad_increments[0] * self._mean
        for block, grad_block in zip(design, grad_scores):
            grad_weights += np.bincount(
                block.values, np.repeat(grad_block, block.lengths), len(weights)
            )
        grad_threshold_params = (
            grad_increments * np.append(1, self._gaps(parameters)) * self._unit
        )
        return losses.sum(), np.append(
            grad_threshold_params, grad_weights * self._scale
        )

    def _gaps(self, parameters: np.ndarray) -> np.ndarray:
        return np.exp(np.clip(parameters[1 : self._n_thresholds] * self._unit, -30, 30))


def _minimise_owlqn(
    loss: _NegativeLogLikelihood, point: np.ndarray, penalty: np.ndarray
) -> np.ndarray:
    """Minimise `loss + penalty @ abs(point)` by orthant-wise limited-memory quasi-Newton steps."""
    value, gradient = loss(point)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(_MAX_ITERATIONS):
        grad_at_zero = np.sign(gradient) * np.maximum(abs(gradient) - penalty, 0)
        pseudo_gradient = np.where(
            point == 0, grad_at_zero, gradient + penalty * np.sign(point)
        )
        orthant = np.sign(np.where(point == 0, -pseudo_gradient, point))
        step = -_apply_inverse_hessian(pseudo_gradient, history)
        for _ in range(30):
            trial = np.where(
                (penalty > 0) & (np.sign(point + step) != orthant), 0, point + step
            )
            trial_value, trial_gradient = loss(trial)
            trial_value += penalty @ abs(trial)
            if trial_value < value:
                break
            step /= 2
        if not value - trial_value > _TOLERANCE * value:
            break
        delta_x = trial - point
        delta_grad = trial_gradient - gradient
        if delta_x @ delta_grad > 0:
            history = [*history, (delta_x, delta_grad * (delta_x != 0))][-_HISTORY:]
        point = trial
        value = trial_value
        gradient = trial_gradient
    return point


def _apply_inverse_hessian(
    vector: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion over the history of parameter and gradient deltas."""
    vector, alphas = vector.copy(), []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ vector / (delta_x @ delta_grad))
        vector -= alphas[-1] * delta_grad
    for delta_x, delta_grad in history[-1:]:
        vector *= delta_x @ delta_grad / (delta_grad @ delta_grad)
    for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
        vector += (alpha - delta_grad @ vector / (delta_x @ delta_grad)) * delta_x
    return vector


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
