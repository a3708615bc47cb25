"""Single-pass least-squares regression.

The means and cross products of the terms and the target are sufficient to fit any subset of terms,
so selecting among thousands of models takes no more scans of the data than fitting one.

Wide (high-cardinality) categories are never one-hot encoded. They are first absorbed as fixed
effects, leaving residual cross products. Their effects are then derived from the slopes and
returned as a DataFrame.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from itertools import compress
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, nanvl

from tallyforge.functions.sql import double_literal, weighted_sum
from tallyforge.models.design import Levels, SparseDesign, build_encoded_blocks
from tallyforge.models.fit import (
    COLLINEARITY_TOLERANCE,
    RegressionFit,
    Terms,
    to_correlation_matrix,
    find_independent_columns,
)
from tallyforge.models.projections import (
    SolverConfig,
    absorb_fixed_effects,
    effect_variance,
)
from tallyforge.operators.moments import compute_moments
from tallyforge.sources.workspace import release

# An unexplained fraction of target variance below this is rounding error, so the fit is exact.
_PERFECT_FIT_TOLERANCE = 1e-14


@dataclass(frozen=True)
class LinearFit(RegressionFit):
    r_squared: float

    @property
    def adjusted_r_squared(self) -> float:
        if self.degrees_of_freedom <= 0:
            return math.nan
        return 1 - (1 - self.r_squared) * (self.rows - 1) / self.degrees_of_freedom

    def quality(self) -> dict[str, Column]:
        """Return R squared and adjusted R squared as literal columns, null where undefined."""
        metrics = {
            "r_squared": self.r_squared,
            "adjusted_r_squared": self.adjusted_r_squared,
        }
        return {name: nanvl(lit(value), lit(None)) for name, value in metrics.items()}


class _StandardisedSolution(NamedTuple):
    """A least-squares solution with every variable scaled to mean 0 and a sum of squares of 1."""

    used: np.ndarray  # boolean mask of the candidate terms included in the fit
    inverse: np.ndarray
    slopes: np.ndarray
    residuals: (
        np.ndarray
    )  # residual cross products of all variables after regressing on the terms


class LinearRegression:
    """Least-squares regression of `target` on any subset of `terms` and `levels`.

    Rows with missing values are excluded. Wide categories are included in every fit, with effects
    that average 0 over the rows. Their degrees of freedom assume that the rows connect all levels,
    which can only overestimate the standard errors.
    """

    def __init__(
        self,
        df: DataFrame,
        terms: Mapping[str, Column],
        target: Column,
        levels: Levels = Levels(),
        precision: SolverConfig = SolverConfig(),
    ):
        names = (*terms, *levels.terms)
        numeric_cols = [*terms.values(), target]
        blocks = build_encoded_blocks(df, numeric_cols, levels).map(levels.spelt_out)
        moments = compute_moments(blocks, len(names) + 1)
        self.rows = int(moments.count[0, 0])
        self._means = moments.mean.diagonal()
        self._positions = {name: position for position, name in enumerate(names)}
        self._within, self._scales = to_correlation_matrix(moments.products)
        self._varies = self._within.diagonal() > 0

        self._design = None
        self._absorbed = None
        self._wide_degrees = 0
        if levels.wide and self.rows:
            all_levels = replace(levels, wide=dict.fromkeys(levels.wide))
            self._absorb(SparseDesign.of(df, numeric_cols, all_levels), precision)
        self._usable = self._solve(np.ones(len(names), bool)).used
        self.terms = tuple(compress(names, self._usable))
        self.redundant = tuple(compress(names, ~self._usable))

    def fit(self, terms: Terms | None = None) -> LinearFit:
        """Fit the model with the given terms (all by default), dropping collinear ones."""
        return self._summary(
            self._solve(self._usable if terms is None else self._mask(terms))
        )

    def best_neighbour(self, terms: Terms) -> LinearFit:
        """Return the lowest-AIC fit that adds or drops one term. Ties go to the first."""
        current = self._solve(self._mask(terms))

        # Including a term reduces the residual sum of squares by numerator**2 / denominator.
        numerator = current.residuals[:-1, -1].copy()
        denominator = current.residuals.diagonal()[:-1].copy()
        numerator[current.used], denominator[current.used] = (
            current.slopes,
            current.inverse.diagonal(),
        )
        sign = np.where(current.used, 1, -1)
        rss_delta = numerator**2 / denominator.clip(1e-100)

        aics = self._aic(
            current.residuals[-1, -1] + sign * rss_delta, current.used.sum() - sign
        )
        best_index = np.where(self._usable, aics, np.inf).argmin()
        return self._summary(
            self._solve(current.used ^ (np.arange(len(aics)) == best_index))
        )

    def inflation(self, term: str) -> float | None:
        """Return a numeric term's VIF against all other candidates, or None if it is collinear."""
        position = self._positions[term]
        solution = self._solve(np.arange(len(self._positions)) != position)
        unexplained = solution.residuals[position, position]
        return (
            max(1 / unexplained, 1.0) if unexplained >= COLLINEARITY_TOLERANCE else None
        )

    def _mask(self, terms: Terms) -> np.ndarray:
        mask = np.zeros(len(self._positions), bool)
        mask[[self._positions[term] for term in terms]] = True
        return mask

    def _absorb(self, design: SparseDesign, precision: SolverConfig) -> None:
        factors = self._varies / self._scales
        standardised_exprs = [
            f"({column} - {double_literal(mean)}) * {double_literal(factor)}"
            for column, mean, factor in zip(design.columns, self._means, factors)
        ]
        weighted_df = design.with_effects().withColumn("weight", lit(1.0))
        absorbed = absorb_fixed_effects(
            weighted_df,
            design.keys,
            standardised_exprs,
            np.ones(len(standardised_exprs)),
            precision=precision,
        )
        release(design.rows)
        self._design, self._absorbed = design, absorbed
        self._within = self._within - absorbed.explained
        self._wide_degrees = round(absorbed.degrees) - len(design.keys)

    def _solve(self, mask: np.ndarray) -> _StandardisedSolution:
        """Fit the terms in `mask`, dropping any collinear with wide categories or earlier terms."""
        columns = np.flatnonzero(mask)
        columns = columns[
            find_independent_columns(self._within[np.ix_(columns, columns)])
        ]
        gram_matrix = self._within[np.ix_(columns, columns)]
        coefficients = np.linalg.solve(gram_matrix, self._within[columns])
        return _StandardisedSolution(
            used=np.isin(np.arange(len(mask)), columns),
            inverse=np.linalg.inv(gram_matrix),
            slopes=coefficients[:, -1],
            residuals=self._within - self._within[:, columns] @ coefficients,
        )

    def _summary(self, solution: _StandardisedSolution) -> LinearFit:
        scales = self._scales[:-1][solution.used]
        target_scale = self._scales[-1]
        scaled_means = self._means[:-1][solution.used] / scales
        intercept = (
            self._means[-1] / target_scale - scaled_means @ solution.slopes
            if self.rows
            else math.nan
        )
        intercept_factor = (
            1 / max(self.rows, 1) + scaled_means @ solution.inverse @ scaled_means
        )
        variance_factors = np.append(
            intercept_factor, solution.inverse.diagonal() / scales**2
        )

        unexplained = (
            solution.residuals[-1, -1]
            if solution.residuals[-1, -1] >= _PERFECT_FIT_TOLERANCE
            else 0.0
        )
        dof = self.rows - int(solution.used.sum()) - self._wide_degrees - 1
        residual_variance = unexplained * target_scale**2 / dof if dof > 0 else math.nan
        return LinearFit(
            terms=tuple(compress(self._positions, solution.used.tolist())),
            estimates=target_scale * np.append(intercept, solution.slopes / scales),
            variances=variance_factors * residual_variance,
            inflation=solution.inverse.diagonal(),
            aic=float(self._aic(unexplained, solution.used.sum())),
            rows=self.rows,
            degrees_of_freedom=dof,
            converged=self._absorbed is None or self._absorbed.converged,
            effects=self._absorbed and self._effects(solution, residual_variance),
            r_squared=float(1 - unexplained) if self._varies[-1] else math.nan,
        )

    def _effects(
        self, solution: _StandardisedSolution, residual_variance: float
    ) -> DataFrame:
        """Compute each level's fixed effect from the target minus the terms' contribution."""
        weights = np.append(np.zeros(len(solution.used)), 1.0)
        weights[:-1][solution.used] = -solution.slopes
        effect = weighted_sum("fits", (self._scales[-1] * weights).tolist())
        covariance = np.zeros((len(solution.used), len(solution.used)))
        covariance[np.ix_(solution.used, solution.used)] = solution.inverse
        variance = nanvl(
            residual_variance * (effect_variance(covariance) - 1 / self.rows), lit(None)
        )
        return self._design.named(
            self._absorbed.levels.withColumn("effect", effect), variance
        )

    def _aic(
        self, unexplained: np.ndarray | float, terms: np.ndarray | int
    ) -> np.ndarray:
        variance = (
            np.maximum(unexplained, _PERFECT_FIT_TOLERANCE)
            * self._scales[-1] ** 2
            / max(self.rows, 1)
        )
        aic = self.rows * np.log(variance) + 2 * (terms + self._wide_degrees + 1)
        return np.where(unexplained >= _PERFECT_FIT_TOLERANCE, aic, -np.inf)
