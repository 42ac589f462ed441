"""Positive-unlabelled (PU) learning of a linear classifier in NumPy.

Unlabelled data contains positives at the class prior ``p``, so the negative risk is estimated as
the risk of classifying unlabelled examples as negative, minus ``p`` times the risk of classifying
positives as negative. A model that overfits the positives drives this estimate below zero, so the
non-negative estimator clamps it at zero. See Kiryo, Niu, du Plessis and Sugiyama,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator", NeurIPS 2017.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from botsieve.llm.training import AdamOptimiser


@dataclass(frozen=True)
class FitConfig:
    """Training hyperparameters.

    The elastic net penalty on a weight ``w`` is ``lasso * w + ridge * w * w / 2``, in units of the
    loss from one false negative.
    """

    lasso: float = 0.06
    ridge: float = 0.002
    steps: int = 300
    learning_rate: float = 0.1


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def log_odds(prob: float) -> float:
    """Compute the inverse of :func:`sigmoid`, smoothed to stay finite at 0 and 1."""
    return float(np.log((prob + 1e-9) / (1 - prob + 1e-9)))


def non_negative_risk(
    logits: np.ndarray, is_labelled: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk under sigmoid loss and its gradient for each logit.

    While the negative risk is below zero it is clamped, so unlabelled examples get no gradient.
    """
    positive_weights = prior * is_labelled / is_labelled.sum()
    negative_weights = ~is_labelled / (~is_labelled).sum() - positive_weights
    probs = sigmoid(logits)
    positive_risk = positive_weights @ (1 - probs)
    negative_risk = negative_weights @ probs
    prob_grads = negative_weights * (negative_risk >= 0) - positive_weights
    return positive_risk + max(negative_risk, 0), prob_grads * probs * (1 - probs)


def fit_linear(
    features: SparseMatrix,
    is_labelled: np.ndarray,
    prior: float,
    config: FitConfig,
    initial_params: tuple[np.ndarray, float] | None = None,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias by minimising the regularised PU risk."""
    weights, bias = initial_params or (np.zeros(features.shape[1]), log_odds(prior))
    weights, bias = weights.copy(), np.array([bias])
    optimiser = AdamOptimiser([weights, bias])
    penalty_scale = prior / is_labelled.sum()
    for step in range(config.steps):
        _, logit_grads = non_negative_risk(
            features.times(weights) + bias, is_labelled, prior
        )
        penalty_grads = penalty_scale * (config.lasso + config.ridge * weights)
        gradients = [
            features.transposed_times(logit_grads) + penalty_grads,
            logit_grads.sum(),
        ]
        optimiser.step(gradients, config.learning_rate * (1 - step / config.steps))
        np.maximum(weights, 0, out=weights)
    return weights, bias.item()
