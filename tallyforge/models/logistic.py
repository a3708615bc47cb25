"""Maximum-likelihood logistic regression by Newton's method, fitting many models per pass.

Term selection compares dozens of models at every step. Fitting them sequentially would scan the
data hundreds of times per step, so each pass evaluates all of them together. Each model is
warm-started at the optimum predicted by the Hessian of the previous fit.
"""

import math
import warnings
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import exp, lit

from tallyforge.models.approximation import QuadraticApproximation, Outset, toggle_term
from tallyforge.models.design import Levels, SparseDesign, build_encoded_blocks
from tallyforge.models.fit import ConvergenceWarning, RegressionFit, Terms
from tallyforge.models.wide_logistic import WideLogisticRegression
from tallyforge.operators.blocks import Arrays, Blocks
from tallyforge.sources.workspace import release

# Newton's method has converged when the expected deviance reduction per row is below the tolerance.
# AIC comparisons can use a looser one: subtracting that reduction leaves a much smaller error.
_ESTIMATE_TOLERANCE = 1e-16
_AIC_TOLERANCE = 1e-8

# Keep a candidate while this multiple of its expected deviance reduction could make it the best.
_SAFETY_FACTOR = 10.0


def probability(log_odds: Column) -> Column:
    """Convert log-odds to a probability with the logistic function."""
    return 1 / (1 + exp(-log_odds))


@dataclass(frozen=True)
class FitConfig:
    """Regularisation and iteration settings for a logistic fit.

    The ridge `penalty` times the sum of squared standardised numeric coefficients and level effects
    is added to the deviance. This keeps estimates finite when a rare level contains only one class;
    p-values and AIC are then based on the penalised likelihood. A fit that has not converged after
    `max_passes`, for example due to perfect separation, is flagged and emits a warning.
    """

    penalty: float = 0.0
    max_passes: int = 30

    def coefficients(self, spark: SparkSession, fit: RegressionFit) -> DataFrame:
        """Return the coefficient summary table with `penalty` and `converged` columns added."""
        metadata_cols = {"penalty": lit(self.penalty), "converged": lit(fit.converged)}
        return fit.coefficients(spark).withColumns(metadata_cols)


@contextmanager
def logistic_regression(
    df: DataFrame,
    terms: Mapping[str, Column],
    outcome: Column,
    levels: Levels = Levels(),
    fitting: FitConfig = FitConfig(),
) -> Iterator["LogisticRegression | WideLogisticRegression"]:
    """Yield a logistic regression of a 0/1 `outcome` on any subset of `terms` and `levels`.

    Rows with missing values are excluded. The rest stay cached, with one field per category, until
    the context exits. Wide categories are included in every fit.
    """
    numeric_cols = [*terms.values(), outcome]
    encoded = build_encoded_blocks(df, numeric_cols, levels)
    if levels.wide:
        initial_state = Outset.of(
            encoded.map(levels.spelt_out), tuple(terms), levels, fitting.penalty
        )
        design = SparseDesign.of(df, numeric_cols, levels)
        yield WideLogisticRegression(
            design, initial_state, fitting.penalty, fitting.max_passes
        )
        release(design.rows)
    else:
        with encoded.cached() as cached:
            blocks = cached.map(levels.spelt_out)
            initial_state = Outset.of(blocks, tuple(terms), levels, fitting.penalty)
            yield LogisticRegression(blocks, initial_state, fitting.max_passes)


@dataclass(eq=False)
class _CandidateFit:
    """Optimisation state for one candidate set of terms."""

    terms: Terms
    reached: QuadraticApproximation  # approximation around the best point so far
    target: np.ndarray  # next point to evaluate
    gain: float = math.inf  # expected deviance reduction at `target`
    own_curvature: bool = False

    @property
    def aic(self) -> float:
        return self.reached.deviance + 2 * (len(self.terms) + 1)

    def accepts(self, deviance: float) -> bool:
        """Check that a step does not increase the deviance. A warm start may add up to 50%."""
        tolerance = 0.5 if self.gain == math.inf else 1e-12
        return deviance <= self.reached.deviance * (1 + tolerance)


class LogisticRegression:
    """See `logistic_regression`. `nearby` is the quadratic approximation around the latest fit."""

    def __init__(self, blocks: Blocks, initial_state: Outset, max_passes: int):
        self._blocks = blocks.map(initial_state.standardised)
        self._max_passes = max_passes
        self._penalties = initial_state.penalties
        self.terms = initial_state.approximation.terms
        self.nearby = self._baseline = initial_state.approximation

    def fit(self, terms: Terms | None = None) -> RegressionFit:
        """Fit the model with the given terms, or with all terms by default."""
        return self._race([self.terms if terms is None else terms], _ESTIMATE_TOLERANCE)

    def best_neighbour(self, terms: Terms) -> RegressionFit:
        """Return the lowest-AIC fit that adds or drops one term. Ties go to the first."""
        return self._race(
            [toggle_term(self.terms, terms, term) for term in self.terms],
            _AIC_TOLERANCE,
        )

    def _race(self, term_sets: Sequence[Terms], tolerance: float) -> RegressionFit:
        """Fit all term sets together, pruning uncompetitive ones, and return the lowest-AIC fit."""
        candidates = [
            _CandidateFit(terms, self._baseline, self.nearby.optimum(terms))
            for terms in term_sets
        ]
        # Hessians are expensive, so all candidates initially share that of the most promising one.
        needs_hessian = [min(candidates, key=lambda c: self.nearby.aic(c.terms))]
        passes = 0
        converged = not self.nearby.rows
        threshold = tolerance * self.nearby.rows
        while not converged and passes < self._max_passes:
            self._advance(candidates, [candidates.index(c) for c in needs_hessian])
            best_aic = min(c.aic for c in candidates)
            candidates = needs_hessian = [
                c for c in candidates if c.aic - _SAFETY_FACTOR * c.gain <= best_aic
            ]
            converged = all(c.own_curvature and c.gain <= threshold for c in candidates)
            passes += 1
        if not converged:
            warnings.warn(
                f"A logistic fit is unfinished after {passes} passes",
                ConvergenceWarning,
            )
        best = min(candidates, key=lambda c: c.reached.aic(c.terms))
        self.nearby = best.reached
        return replace(best.reached.fit(best.terms), converged=converged)

    def _advance(
        self, candidates: list[_CandidateFit], hessian_indices: list[int]
    ) -> None:
        """Evaluate all candidates in one pass, then set each one's next Newton step or halve it."""
        points = np.column_stack([c.target for c in candidates])
        deviances, scores, hessians = self._blocks.reduce(
            lambda x, y: _likelihood_sums(x, y, points, hessian_indices)
        )
        deviances = deviances + self._penalties @ points**2
        scores = scores - self._penalties[:, None] * points
        hessians = dict(zip(hessian_indices, hessians + np.diag(self._penalties)))

        for i, candidate in enumerate(candidates):
            if not candidate.accepts(deviances[i]):
                candidate.target = (candidate.target + candidate.reached.point) / 2
                continue
            candidate.reached = replace(
                candidate.reached,
                point=candidate.target,
                deviance=float(deviances[i]),
                slope=scores[:, i],
                curvature=hessians.get(i, hessians[hessian_indices[0]]),
            )
            candidate.own_curvature = i in hessians
            candidate.target = candidate.reached.optimum(candidate.terms)
            candidate.gain = max(candidate.reached.gain(candidate.terms), 0.0)


def _likelihood_sums(
    x: np.ndarray, y: np.ndarray, points: np.ndarray, hessian_indices: list[int]
) -> Arrays:
    """Return each point's deviance and score, and the information matrices at `hessian_indices`."""
    log_odds = x @ points
    odds = np.exp(-np.abs(log_odds))  # odds of the less likely class
    probs = np.where(log_odds >= 0, 1.0, odds) / (1 + odds)
    deviances = 2 * (
        np.log1p(odds) + (np.maximum(log_odds, 0) - y[:, None] * log_odds)
    ).sum(axis=0)
    weighted = (
        x * (np.sqrt(odds[:, i]) / (1 + odds[:, i]))[:, None] for i in hessian_indices
    )
    return deviances, x.T @ (y[:, None] - probs), np.stack([w.T @ w for w in weighted])
