"""Stationarity tests: augmented Dickey-Fuller (ADF) and KPSS."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    expr,
    lit,
    sequence,
    size,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

from tallyforge.functions.statistics import interpolate
from tallyforge.series.correlation import autocovariances, with_deviations
from tallyforge.series.periods import time_ordered_window

# Critical values of the Dickey-Fuller statistic with constant and trend (Fuller, 1976), keyed by
# sample size and aligned with DICKEY_FULLER_PROBABILITIES.
DICKEY_FULLER_PROBABILITIES = (0.01, 0.025, 0.05, 0.10, 0.90, 0.95, 0.975, 0.99)
DICKEY_FULLER_CRITICAL = {
    25: (-4.38, -3.95, -3.60, -3.24, -1.14, -0.80, -0.50, -0.15),
    50: (-4.15, -3.80, -3.50, -3.18, -1.19, -0.87, -0.58, -0.24),
    100: (-4.04, -3.73, -3.45, -3.15, -1.22, -0.90, -0.62, -0.28),
    250: (-3.99, -3.69, -3.43, -3.13, -1.23, -0.92, -0.64, -0.31),
    500: (-3.98, -3.68, -3.42, -3.13, -1.24, -0.93, -0.65, -0.32),
}

# (critical value, p-value) pairs for the KPSS test of level stationarity
# (Kwiatkowski, Phillips, Schmidt and Shin, 1992).
KPSS_CRITICAL = ((0.347, 0.10), (0.463, 0.05), (0.574, 0.025), (0.739, 0.01))

# A regressor is collinear if its residual variance is below this fraction of its mean square.
_COLLINEARITY_TOLERANCE = 1e-12


def adf_test(
    df: DataFrame, keys: Sequence[str], value_col: str, length: int
) -> DataFrame:
    """Compute the ADF `statistic` and `p_value` for each series of roughly `length` periods.

    Regresses the first difference on a constant, time, the lagged level and lagged differences,
    with a lag order of about the cube root of `length`. A small p-value is evidence against a unit
    root. Both results are null if the regression is rank-deficient or fits exactly.
    """
    num_lags = int(math.cbrt(length - 1))
    lagged = [
        F.lag(value_col, lag).over(time_ordered_window(keys))
        for lag in range(num_lags + 2)
    ]
    lagged_diffs = {
        f"change_{lag}": lagged[lag] - lagged[lag + 1] for lag in range(1, num_lags + 1)
    }
    variables = {"time": col("t").cast("double"), **lagged_diffs}
    variables |= {"level": lagged[1], "change": lagged[0] - lagged[1]}

    def scaled_covariance_sql(a: str, b: str) -> str:
        a, b = sorted((a, b))
        return f"try_divide(covar_pop({a}, {b}), sqrt(avg({a} * {a}) * avg({b} * {b})))"

    matrix_rows = (
        f"array({', '.join(scaled_covariance_sql(a, b) for b in variables)})"
        for a in variables
    )
    moments = (
        df.select(*keys, *(column.alias(name) for name, column in variables.items()))
        .dropna(subset=list(variables))
        .groupBy(*keys)
        .agg(
            count("*").alias("periods"),
            expr(f"array({', '.join(matrix_rows)})").alias("moments"),
        )
    )

    # Partial out the other regressors, leaving the covariance matrix of level and first difference.
    partial_cov = aggregate(
        sequence(lit(0), lit(num_lags)),
        col("moments").cast("array<array<double>>"),
        lambda matrix, _: _partial_out_first_variable(matrix),
    )
    level_var = col("rest")[0][0]
    cov = col("rest")[0][1]
    diff_var = col("rest")[1][1]
    residual_var = diff_var - cov * cov / when(
        level_var > _COLLINEARITY_TOLERANCE, level_var
    )
    dof = col("periods") - len(variables)
    statistic = when(
        residual_var > _COLLINEARITY_TOLERANCE,
        cov * sqrt(dof / (level_var * residual_var)),
    )

    sample_sizes = list(DICKEY_FULLER_CRITICAL)
    quantiles = zip(*DICKEY_FULLER_CRITICAL.values())
    critical_values = [
        float(np.interp(length - 1, sample_sizes, values)) for values in quantiles
    ]
    p_value = interpolate(
        col("statistic"), list(zip(critical_values, DICKEY_FULLER_PROBABILITIES))
    )
    results = moments.withColumn("rest", partial_cov).select(
        *keys, statistic.alias("statistic")
    )
    return results.withColumn("p_value", p_value)


def kpss_test(
    df: DataFrame, keys: Sequence[str], value_col: str, length: int
) -> DataFrame:
    """Compute the KPSS `statistic` and `p_value` for each series of roughly `length` periods.

    A small p-value is evidence against level stationarity. Both are null for a constant series.
    """
    num_lags = int(4 * (length / 100) ** 0.25)
    centred = with_deviations(df.dropna(subset=[value_col]), keys, value_col)
    partial_sums = centred.withColumn(
        "drift", F.sum("deviation").over(time_ordered_window(keys))
    )
    summary = autocovariances(
        partial_sums, keys, num_lags, F.sum(col("drift") ** 2).alias("drift")
    )

    autocovariance = col("autocovariance")
    bartlett_terms = (
        2 * (1 - lag / (num_lags + 1)) * autocovariance[lag]
        for lag in range(1, num_lags + 1)
    )
    statistic = try_divide(
        "drift", col("length") ** 2 * sum(bartlett_terms, autocovariance[0])
    )
    results = summary.select(*keys, statistic.alias("statistic"))
    return results.withColumn("p_value", interpolate(col("statistic"), KPSS_CRITICAL))


def _partial_out_first_variable(matrix: Column) -> Column:
    """Return residual covariances after regressing on the first variable (nulls if collinear)."""
    pivot_row = matrix[0]
    pivot = when(pivot_row[0] > _COLLINEARITY_TOLERANCE, pivot_row[0])

    def drop_first(array: Column) -> Column:
        return F.slice(array, 2, size(matrix))

    return transform(
        drop_first(matrix),
        lambda row: drop_first(
            zip_with(row, pivot_row, lambda a, b: a - row[0] * b / pivot)
        ),
    )
