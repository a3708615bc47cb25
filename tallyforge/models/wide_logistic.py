"""Logistic regression with high-cardinality categories, whose effects are stored in a DataFrame.

Each Newton step is a weighted least-squares fit, so these categories can be absorbed as fixed
effects. That leaves the gradient and Hessian of the other terms with the effects profiled out, so
only those few terms form a matrix. Each pass joins the effects to the rows and aggregates by level.
"""

import warnings
from dataclasses import replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    element_at,
    exp,
    expr,
    greatest,
    least,
    lit,
    log1p,
    when,
)

from tallyforge.background import background
from tallyforge.functions.sql import weighted_sum
from tallyforge.models.approximation import QuadraticApproximation, Outset
from tallyforge.models.design import SparseDesign
from tallyforge.models.fit import ConvergenceWarning, RegressionFit, Terms
from tallyforge.models.projections import (
    AbsorbedEffects,
    SolverConfig,
    absorb_fixed_effects,
    effect_variance,
)
from tallyforge.operators.blocks import Arrays, Blocks
from tallyforge.sources.workspace import materialize_compact, release

# Convergence threshold on the next step's expected improvement per row. That step is still applied.
_MIN_IMPROVEMENT = 1e-12
# A loose tolerance is enough, as each step continues from where the previous one ended.
_STEP_SOLVER_CONFIG = SolverConfig(tolerance=1e-3)
# Rare levels can produce extreme steps, so clip each level's own step to this size in log odds.
_MAX_STEP_SIZE = 2.0


class _SolverState(NamedTuple):
    """A solver iterate and its absorbed effects. `objective` is its penalised deviance."""

    nearby: QuadraticApproximation
    absorbed: AbsorbedEffects | None = None
    objective: float = np.inf

    def gain(self, terms: Terms) -> float:
        """Return the expected decrease in the objective from a full Newton step."""
        return self.absorbed.explained[-1, -1] + self.nearby.gain(terms)

    def effects_at(self, point: np.ndarray, step_size: float = 1.0) -> DataFrame | None:
        """Return the effects after a step scaled by `step_size`, with coefficients at `point`."""
        if self.absorbed is None:
            return None
        level_step = step_size * element_at("fits", -1)
        clipped_step = greatest(
            least(level_step, lit(_MAX_STEP_SIZE)), lit(-_MAX_STEP_SIZE)
        )
        coef_deltas = self.nearby.to_raw_scale @ (point - self.nearby.point)
        effect = (
            col("effect")
            + clipped_step
            - weighted_sum("fits", [*coef_deltas.tolist(), 0.0])
        )
        return self.absorbed.levels.withColumn("effect", effect)


class WideLogisticRegression:
    """See `logistic_regression`. `nearby` is the quadratic approximation around the latest fit.

    The AIC counts each absorbed level by its effective degrees of freedom under the penalty.
    """

    def __init__(
        self,
        design: SparseDesign,
        initial_state: Outset,
        penalty: float,
        max_passes: int,
    ):
        self._design, self._outset = design, initial_state
        self._penalty = penalty
        self._max_passes = max_passes
        self._columns = ["1D", *(design.columns[i] for i in initial_state.kept)]
        self._values = expr(f"array({', '.join(self._columns)})")
        self._latest = _SolverState(initial_state.approximation)
        self.terms = initial_state.approximation.terms

    @property
    def nearby(self) -> QuadraticApproximation:
        return self._latest.nearby

    def fit(self, terms: Terms | None = None) -> RegressionFit:
        """Fit the given terms (all by default), halving any step that increases the objective."""
        terms = self.terms if terms is None else terms
        current = self._latest._replace(objective=np.inf)
        step_size = 1.0
        converged = False
        for _ in range(self._max_passes):
            point = (
                1 - step_size
            ) * current.nearby.point + step_size * current.nearby.optimum(terms)
            candidate = self._evaluate(point, current.effects_at(point, step_size))
            if candidate.objective > current.objective * (1 + 1e-12):
                release(candidate.absorbed.levels)
                step_size /= 2
                continue
            # Do not release the starting state's effects, as they belong to an earlier fit.
            if current.absorbed is not self._latest.absorbed:
                release(current.absorbed.levels)
            current, step_size = candidate, 1.0
            if converged := bool(
                current.gain(terms) <= _MIN_IMPROVEMENT * current.nearby.rows
            ):
                break
        if not converged:
            message = f"A logistic fit is unfinished after {self._max_passes} passes"
            warnings.warn(message, ConvergenceWarning)
        self._latest, converged = current, converged and current.absorbed.converged
        return replace(
            self.nearby.fit(terms), converged=converged, effects=self._effects(terms)
        )

    def best_neighbour(self, terms: Terms) -> RegressionFit:
        """Refit after adding or dropping the one term that gives the lowest approximate AIC."""
        return self.fit(self.nearby.best_neighbour(terms).terms)

    def _effects(self, terms: Terms) -> DataFrame:
        to_raw_scale = self.nearby.to_raw_scale
        variance = effect_variance(
            to_raw_scale @ self.nearby.covariance(terms) @ to_raw_scale.T
        )
        return self._design.named(
            self._latest.effects_at(self.nearby.optimum(terms)), variance
        )

    def _evaluate(self, point: np.ndarray, effects: DataFrame | None) -> _SolverState:
        """Run one pass to expand the likelihood to second order around `point` and `effects`."""
        initial = self._outset.approximation
        penalties = self._outset.penalties
        weighted_df = materialize_compact(
            self._weighted(initial.to_raw_scale @ point, effects)
        )
        weighted_exprs = [
            *(f"weight * {column}" for column in self._columns),
            "residual",
        ]
        sum_squares = initial.rows * np.hstack(
            [1, self._outset.means**2 + self._outset.deviations**2, 1]
        )
        dense_df = weighted_df.select(
            self._values.alias("values"), "weight", "residual", "deviance"
        )
        with background(weighted_df.sparkSession) as submit:
            sums_future = submit(Blocks.of(dense_df).reduce, _likelihood_sums)
            keys = self._design.keys
            absorbed = absorb_fixed_effects(
                weighted_df,
                keys,
                weighted_exprs,
                sum_squares,
                self._penalty,
                _STEP_SOLVER_CONFIG,
            )
        release(weighted_df)

        deviance, gradient, hessian = sums_future.result()
        deviance += penalties @ point**2
        gradient = initial.to_raw_scale.T @ (gradient - absorbed.explained[:-1, -1])
        hessian = initial.to_raw_scale.T @ (hessian - absorbed.explained[:-1, :-1])
        approximation = replace(
            initial,
            point=point,
            deviance=deviance - absorbed.explained[-1, -1] + 2 * absorbed.degrees,
            slope=gradient - penalties * point,
            curvature=hessian @ initial.to_raw_scale + np.diag(penalties),
        )
        return _SolverState(
            approximation, absorbed, deviance + self._penalty * absorbed.squared_effects
        )

    def _weighted(
        self, coefficients: np.ndarray, effects: DataFrame | None
    ) -> DataFrame:
        """Return the design rows with `residual`, `weight` and `deviance` for the given model."""
        total_effect = sum(col(f"{key}_effect") for key in self._design.keys)
        log_odds = col("log_odds")
        outcome = col(self._design.columns[-1])
        odds = exp(-F.abs(log_odds))  # odds of the less likely class
        derived_columns = {
            "residual": outcome - when(log_odds >= 0, 1.0).otherwise(odds) / (1 + odds),
            "weight": odds / (1 + odds) ** 2,
            "deviance": 2
            * (log1p(odds) + ((log_odds > 0).cast("int") - outcome) * log_odds),
        }
        df = self._design.with_effects(effects)
        logit = weighted_sum(self._values, coefficients.tolist()) + total_effect
        return (
            df.withColumn("log_odds", logit)
            .withColumns(derived_columns)
            .drop("log_odds")
        )


def _likelihood_sums(
    x: np.ndarray, weights: np.ndarray, residuals: np.ndarray, deviances: np.ndarray
) -> Arrays:
    return deviances.sum(), x.T @ residuals, x.T * weights @ x
