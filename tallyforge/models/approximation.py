"""Quadratic approximation of the logistic log-likelihood, and the initial state for every fit."""

import math
from dataclasses import dataclass

import numpy as np

from tallyforge.models.design import Levels
from tallyforge.models.fit import (
    RegressionFit,
    Terms,
    to_correlation_matrix,
    find_independent_columns,
)
from tallyforge.operators.blocks import Arrays, Blocks
from tallyforge.operators.moments import compute_moments

# Limits the size of the first step when the classes are imbalanced.
_MIN_INITIAL_WEIGHT = 0.1


@dataclass(frozen=True)
class QuadraticApproximation:
    """Second-order expansion of the log-likelihood around `point`, in standardised coordinates.

    Submodels can be fitted from it without a pass over the data (Lawless and Singhal, 1978).
    These fits are accurate for models that differ from `point` only by terms with small effects.
    """

    terms: Terms
    rows: int
    to_raw_scale: np.ndarray
    point: np.ndarray
    deviance: float
    slope: np.ndarray
    curvature: np.ndarray

    def optimum(self, terms: Terms) -> np.ndarray:
        """Return the optimal coefficients using only the intercept and `terms`."""
        indices = self._at(terms)
        coefs = np.zeros_like(self.point)
        coefs[indices] = self.point[indices]
        gradient = self.slope - self.curvature @ (coefs - self.point)
        coefs[indices] += np.linalg.solve(self._damped(indices), gradient[indices])
        return coefs

    def gain(self, terms: Terms) -> float:
        """Return the reduction in deviance at the optimum for `terms`."""
        step = self.optimum(terms) - self.point
        return float(step @ (2 * self.slope - self.curvature @ step))

    def aic(self, terms: Terms) -> float:
        """Return the AIC at the optimum for `terms`."""
        return self.deviance - self.gain(terms) + 2 * (len(terms) + 1)

    def covariance(self, terms: Terms) -> np.ndarray:
        """Return the coefficient covariance at the optimum for `terms`, with 0 for other terms."""
        submatrix_index = np.ix_(*[self._at(terms)] * 2)
        covariance = np.zeros_like(self.curvature)
        covariance[submatrix_index] = np.linalg.pinv(
            self.curvature[submatrix_index], hermitian=True
        )
        return covariance

    def fit(self, terms: Terms | None = None) -> RegressionFit:
        """Fit a model with the given terms, or with all terms by default."""
        terms = self.terms if terms is None else terms
        indices = self._at(terms)
        covariance = self.covariance(terms)[np.ix_(indices, indices)]
        precision = np.linalg.pinv(covariance[1:, 1:], hermitian=True)
        to_raw_scale = self.to_raw_scale[np.ix_(indices, indices)]
        return RegressionFit(
            terms=terms,
            estimates=to_raw_scale @ self.optimum(terms)[indices],
            variances=np.vecdot(to_raw_scale @ covariance, to_raw_scale),
            inflation=covariance.diagonal()[1:] * precision.diagonal(),
            aic=self.aic(terms),
            rows=self.rows,
            degrees_of_freedom=math.inf,
            converged=True,
        )

    def best_neighbour(self, terms: Terms) -> RegressionFit:
        """Return the lowest-AIC fit that adds or drops one term. Ties go to the first term."""
        indices = self._at(terms)
        coefs = self.optimum(terms)
        inverse = np.linalg.inv(self._damped(indices))
        cross_curvature = self.curvature[:, indices]
        gradient = self.slope - self.curvature @ (coefs - self.point)
        residual_curvature = self.curvature.diagonal() - np.vecdot(
            cross_curvature @ inverse, cross_curvature
        )
        aic_deltas = 2 - gradient**2 / residual_curvature.clip(1e-100)
        aic_deltas[indices] = coefs[indices] ** 2 / inverse.diagonal() - 2
        return self.fit(
            toggle_term(self.terms, terms, self.terms[aic_deltas[1:].argmin()])
        )

    def _at(self, terms: Terms) -> list[int]:
        positions = {
            term: position for position, term in enumerate(self.terms, start=1)
        }
        return [0, *(positions[term] for term in terms)]

    def _damped(self, indices: list[int]) -> np.ndarray:
        """Return a Hessian submatrix, damped so that steps stay finite when it is singular."""
        damping = 1e-13 * self.curvature.trace() + 1e-100
        return self.curvature[np.ix_(indices, indices)] + damping * np.eye(len(indices))


@dataclass(frozen=True)
class Outset:
    """Initial regression state from a single pass: retained columns, scaling and penalties."""

    kept: list[int]
    means: np.ndarray
    deviations: np.ndarray
    penalties: np.ndarray  # for the intercept and the standardised coefficients
    approximation: QuadraticApproximation  # around the intercept-only model

    @classmethod
    def of(
        cls, blocks: Blocks, numeric_terms: Terms, levels: Levels, penalty: float
    ) -> "Outset":
        """Compute the initial state from blocks of numeric terms, listed levels and the target."""
        terms = (*numeric_terms, *levels.terms)
        moments = compute_moments(blocks, len(terms) + 1)
        correlations, scales = to_correlation_matrix(moments.products)
        num_checked = len(terms) if levels.has_baselines else len(numeric_terms)
        retained = [
            *find_independent_columns(correlations[:num_checked, :num_checked]),
            *range(num_checked, len(terms)),
        ]

        num_rows = int(moments.count[0, 0])
        means = moments.mean.diagonal()[retained]
        stddevs = scales[retained] / math.sqrt(max(num_rows, 1))
        to_raw_scale = np.diag([1.0, *(1 / stddevs)])
        to_raw_scale[0, 1:] = -means / stddevs
        penalty_scales = np.where(np.array(retained) < len(numeric_terms), 1.0, stddevs)
        penalties = np.append(0.0, penalty / penalty_scales**2)

        num_positives = moments.mean[-1, -1] * num_rows
        base_rate = (num_positives + 0.5) / (num_rows + 1)
        curvature = np.eye(len(retained) + 1)
        curvature[1:, 1:] = correlations[np.ix_(retained, retained)]
        curvature *= num_rows * max(base_rate * (1 - base_rate), _MIN_INITIAL_WEIGHT)
        approximation = QuadraticApproximation(
            tuple(terms[i] for i in retained),
            num_rows,
            to_raw_scale,
            point=np.array(
                [math.log(base_rate / (1 - base_rate))] + [0.0] * len(retained)
            ),
            deviance=-2
            * (
                num_positives * math.log(base_rate)
                + (num_rows - num_positives) * math.log1p(-base_rate)
            ),
            slope=np.array(
                [
                    num_positives - base_rate * num_rows,
                    *(moments.products[retained, -1] / stddevs),
                ]
            ),
            curvature=curvature + np.diag(penalties),
        )
        return cls(retained, means, stddevs, penalties, approximation)

    def standardised(self, values: np.ndarray) -> Arrays:
        """Split a block into a standardised design matrix (intercept column first) and targets."""
        design = np.ones((len(values), len(self.kept) + 1))
        design[:, 1:] = (values[:, self.kept] - self.means) / self.deviations
        return design, values[:, -1]


def toggle_term(candidates: Terms, terms: Terms, toggled_term: str) -> Terms:
    """Return `terms` with `toggled_term` added or removed, in the order of `candidates`."""
    selected = set(terms) ^ {toggled_term}
    return tuple(term for term in candidates if term in selected)
