"""Regression fit results and utilities shared by linear and logistic regression."""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyforge.functions.statistics import MIN_P_VALUE
from tallyforge.models.distributions import two_sided_p_value
from tallyforge.sources.tables import small_table

# A term is collinear if other terms leave less than this fraction of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-10

Terms = tuple[str, ...]


@dataclass(frozen=True)
class RegressionFit:
    """A fitted regression with an intercept, which comes first in `estimates` and `variances`."""

    terms: Terms
    estimates: np.ndarray
    variances: np.ndarray
    inflation: np.ndarray  # variance inflation factor (VIF) of each term
    aic: float
    rows: int
    degrees_of_freedom: (
        float  # for the test statistics; infinite if they are normally distributed
    )
    converged: (
        bool  # False if the solver hit its iteration limit before reaching the optimum
    )
    # Wide category effects: `column_name`, `level`, `training_rows`, `effect` and `std_error`.
    effects: DataFrame | None = field(default=None, kw_only=True)

    @property
    def std_errors(self) -> np.ndarray:
        return np.sqrt(np.abs(self.variances))

    @property
    def statistics(self) -> np.ndarray:
        """The t or z statistics: each estimate divided by its standard error."""
        return self.estimates / np.where(self.std_errors > 0, self.std_errors, np.nan)

    @property
    def p_values(self) -> np.ndarray:
        return np.array([self.p_value(statistic) for statistic in self.statistics])

    def p_value(self, statistic: float) -> float:
        """Return the two-sided p-value for a test statistic."""
        return np.maximum(
            two_sided_p_value(statistic, self.degrees_of_freedom), MIN_P_VALUE
        )

    def linear_predictor(self, columns: Mapping[str, Column]) -> Column:
        """Return the intercept plus the sum of each term's column times its coefficient."""
        intercept, *slopes = self.estimates.tolist()
        return sum(
            (columns[t] * slope for t, slope in zip(self.terms, slopes)), lit(intercept)
        )

    def coefficients(
        self, spark: SparkSession, terms: Iterable[str] | None = None
    ) -> DataFrame:
        """Return the coefficient summary table. Any `terms` not in the fit get null statistics."""
        stats = zip(
            self.estimates,
            self.std_errors,
            self.statistics,
            self.p_values,
            [None, *self.inflation],
        )
        term_stats = dict(zip(["intercept", *self.terms], stats))
        names = ["intercept", *(self.terms if terms is None else terms)]
        stat_col = "t_value" if math.isfinite(self.degrees_of_freedom) else "z_value"
        return small_table(
            spark,
            (
                (term, *term_stats.get(term, [None] * 5), self.aic, self.rows)
                for term in names
            ),
            f"term string, estimate double, std_error double, {stat_col} double, p_value double,"
            " vif double, aic double, row_count bigint",
        )


class Regression(Protocol):
    """A regression problem that can be fitted with any subset of its candidate terms."""

    terms: (
        Terms  # candidate terms in order, excluding those collinear with earlier ones
    )

    def fit(self, terms: Terms | None = None) -> RegressionFit:
        """Fit the model with the given terms, or with all terms by default."""

    def best_neighbour(self, terms: Terms) -> RegressionFit:
        """Return the lowest-AIC fit that adds or drops one term. Ties go to the first."""


class ConvergenceWarning(RuntimeWarning):
    """An iterative fit hit its iteration limit and was returned without converging."""


def to_correlation_matrix(cross_products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the matrix scaled to a unit diagonal and its scale factors. Zero rows stay zero."""
    scales = np.sqrt(cross_products.diagonal())
    scales = np.where(scales > 0, scales, 1.0)
    return cross_products / np.outer(scales, scales), scales


def find_independent_columns(correlations: np.ndarray) -> list[int]:
    """Return the indices of columns that are neither constant nor collinear with earlier ones."""
    residual, indices = correlations.copy(), []
    for i in range(len(residual)):
        if residual[i, i] >= COLLINEARITY_TOLERANCE:
            indices.append(i)
            residual -= np.outer(residual[i], residual[i]) / residual[i, i]
    return indices


def argmax_with_tolerance(values: Sequence[float]) -> int:
    """Return the index of the maximum. Ties within rounding error go to the first."""
    values = np.nan_to_num(values, nan=-np.inf, posinf=np.inf, neginf=-np.inf)
    return int(np.isclose(values, values.max(), rtol=1e-10, atol=0).argmax())
