"""Positive-unlabelled (PU) logistic regression with the non-negative risk estimator.

Unlabelled data are a mixture of positives, with class prior `prior`, and negatives. The loss on the
negatives is therefore the unlabelled loss minus the positives' contribution. A flexible model can
push this estimate below zero by overfitting the labelled positives; clamping it at zero prevents
that (Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).
"""

from typing import NamedTuple

import numpy as np

_FIRST_RATE, _LAST_RATE = 1.0, 1 / 128
# Halve the learning rate when a stage of this many steps lowers the loss by less than this fraction.
_STAGE_STEPS, _LEAST_GAIN = 25, 1e-3
_MOMENTUM, _SCALE_MEMORY = 0.8, 0.99


class SparseExamples(NamedTuple):
    """A sparse matrix with one row per example; the last weight of a model is its intercept."""

    size: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the log odds of each example."""
        return (
            np.bincount(self.rows, weights[self.features] * self.values, self.size)
            + weights[-1]
        )

    def mean_gradient(self, margin_grads: np.ndarray, num_weights: int) -> np.ndarray:
        """Return the weight gradient of the mean loss, given the loss gradient at each margin."""
        sums = np.bincount(
            self.features, margin_grads[self.rows] * self.values, num_weights - 1
        )
        return np.append(sums, margin_grads.sum()) / self.size


class RiskEstimate(NamedTuple):
    """The positive and negative terms of the estimated risk, with their gradients."""

    positive: float
    negative: float
    positive_gradient: np.ndarray
    negative_gradient: np.ndarray

    @property
    def total(self) -> float:
        """The total risk, with the negative-class term clamped at zero."""
        return self.positive + max(self.negative, 0.0)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return (1 + np.tanh(margins / 2)) / 2


def estimate_risk(
    weights: np.ndarray,
    positives: SparseExamples,
    unlabelled: SparseExamples,
    prior: float,
) -> RiskEstimate:
    """Estimate the logistic loss on each class, weighted by its class prior."""
    positive_margins = positives.margins(weights)
    unlabelled_margins = unlabelled.margins(weights)
    num_weights = len(weights)
    correction_gradient = prior * positives.mean_gradient(
        sigmoid(positive_margins), num_weights
    )
    return RiskEstimate(
        prior * np.logaddexp(0, -positive_margins).mean(),
        np.logaddexp(0, unlabelled_margins).mean()
        - prior * np.logaddexp(0, positive_margins).mean(),
        -prior * positives.mean_gradient(sigmoid(-positive_margins), num_weights),
        unlabelled.mean_gradient(sigmoid(unlabelled_margins), num_weights)
        - correction_gradient,
    )


class TrainingResult(NamedTuple):
    """The trained weights, their risk, and whether training converged."""

    weights: np.ndarray
    risk: float
    converged: bool


def train_pu_classifier(
    positives: SparseExamples,
    unlabelled: SparseExamples,
    prior: float,
    penalties: np.ndarray,
    max_steps: int,
) -> TrainingResult:
    """Train with Adam, halving the learning rate on each plateau until it is below the minimum.

    While the negative-class risk is below zero, steps perform gradient ascent on that term instead.
    Feature weights are constrained to be non-negative, and each has its own L1 penalty.
    """
    weights = np.append(np.zeros(len(penalties)), np.log(prior / (1 - prior)))
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    learning_rate = _FIRST_RATE
    loss = 0.0
    prev_loss = np.inf
    for step in range(1, max_steps + 1):
        risk = estimate_risk(weights, positives, unlabelled, prior)
        loss += risk.total + penalties @ weights[:-1]
        risk_gradient = risk.positive_gradient + risk.negative_gradient
        gradient = np.append(penalties, 0) + (
            risk_gradient if risk.negative >= 0 else -risk.negative_gradient
        )
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SCALE_MEMORY) * (gradient**2 - second_moment)
        gradient_rms = np.sqrt(second_moment / (1 - _SCALE_MEMORY**step))
        weights -= learning_rate * first_moment / (gradient_rms + 1e-12)
        weights[:-1] = np.maximum(weights[:-1], 0)
        if step % _STAGE_STEPS == 0:
            learning_rate /= 1 if loss < (1 - _LEAST_GAIN) * prev_loss else 2
            loss, prev_loss = 0.0, loss
            if learning_rate < _LAST_RATE:
                break
    final_risk = estimate_risk(weights, positives, unlabelled, prior).total
    return TrainingResult(weights, final_risk, converged=learning_rate < _LAST_RATE)
