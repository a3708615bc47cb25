"""Autocorrelation, partial autocorrelation and the Ljung-Box test for white noise."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    col,
    count,
    element_at,
    expr,
    get,
    greatest,
    isnotnull,
    lit,
    posexplode,
    reverse,
    stddev_samp,
    struct,
    try_divide,
    when,
    zip_with,
)

from tallyforge.functions.statistics import MIN_P_VALUE, chi_squared_tail
from tallyforge.series.periods import time_ordered_window, series_window

# Relative tolerance below which deviations are rounding noise and a series counts as constant.
_NOISE_TOLERANCE = 1e-12


def series_varies(value: Column, keys: Sequence[str], abs_tol: float = 0.0) -> Column:
    """Check whether any value in the row's series differs from its mean by the tolerance or more."""
    min_value, mean, max_value = (
        agg_fn(value).over(series_window(keys)) for agg_fn in (F.min, avg, F.max)
    )
    tolerance = greatest(_NOISE_TOLERANCE * F.abs(mean), lit(abs_tol))
    return greatest(max_value - mean, mean - min_value) >= tolerance


def with_deviations(
    series: DataFrame, keys: Sequence[str], value: str, abs_tol: float = 0.0
) -> DataFrame:
    """Add `deviation` from the series mean, or 0 if the series is constant within tolerance."""
    deviation = col(value) - avg(value).over(series_window(keys))
    has_variation = series_varies(col(value), keys, abs_tol)
    return series.withColumn("deviation", deviation * has_variation.cast("int"))


def autocovariances(
    centred: DataFrame, keys: Sequence[str], max_lag: int, *extra_aggs: Column
) -> DataFrame:
    """Return one row per series with its `length` and `autocovariance` at lags 0 to `max_lag`.

    Expects the output of `with_deviations`. Every lag is normalised by the series length.
    `extra_aggs` are computed in the same pass.
    """
    lags = range(max_lag + 1)
    lagged = array(
        *(F.lag("deviation", lag, 0.0).over(time_ordered_window(keys)) for lag in lags)
    )
    autocov_sql = ", ".join(
        f"sum(deviation * earlier[{lag}]) / count(deviation)" for lag in lags
    )
    return (
        centred.withColumn("earlier", lagged)
        .groupBy(*keys)
        .agg(
            count("deviation").alias("length"),
            expr(f"array({autocov_sql})").alias("autocovariance"),
            *extra_aggs,
        )
    )


def yule_walker(autocovariance: Column, max_order: int) -> Column:
    """Fit AR models of order 0 to `max_order` using the Durbin-Levinson recursion.

    Each model is a struct of `weights`, starting at lag 1, and the innovation `variance`. Weights
    are null for a constant series.
    """

    def append_next_order(models: Column, order: Column) -> Column:
        weights = models[order - 1]["weights"]
        variance = models[order - 1]["variance"]
        predicted = dot(reverse(weights), F.slice(autocovariance, 2, order - 1))
        pacf = try_divide(autocovariance[order] - predicted, variance)
        updated_weights = zip_with(weights, reverse(weights), lambda a, b: a - pacf * b)
        model = _model(
            array_append(updated_weights, pacf), variance * (1 - pacf * pacf)
        )
        return array_append(models, model)

    white_noise = _model(array().cast("array<double>"), autocovariance[0])
    models = array(white_noise).cast(
        "array<struct<weights: array<double>, variance: double>>"
    )
    return aggregate(
        lit(list(range(1, max_order + 1))).cast("array<int>"), models, append_next_order
    )


def dot(a: Column, b: Column) -> Column:
    """Compute the dot product of two equal-length arrays."""
    return aggregate(
        zip_with(a, b, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def autocorrelations(
    series: DataFrame, keys: Sequence[str], value: str, max_lag: int
) -> DataFrame:
    """Compute `acf` and `pacf` per series at lags 1 to `max_lag`, or null for a constant series."""
    summary = autocovariances(with_deviations(series, keys, value), keys, max_lag)
    models = yule_walker(col("autocovariance"), max_lag)
    acf = try_divide(get("autocovariance", "lag_no"), get("autocovariance", 0))
    pacf = element_at("autoregression.weights", -1)
    return (
        summary.select("*", posexplode(models).alias("lag_no", "autoregression"))
        .filter("lag_no > 0")
        .select(*keys, "lag_no", acf.alias("acf"), pacf.alias("pacf"))
    )


def ljung_box(
    series: DataFrame,
    keys: Sequence[str],
    value: str,
    max_lag: int,
    abs_tol: float = 0.0,
) -> DataFrame:
    """Compute `acf` and the cumulative Ljung-Box `q_statistic` and `p_value` per series and lag.

    Lags start at 1. A small p-value indicates that the series is not white noise. All three
    columns are null for a series that is constant within tolerance.
    """
    summary = autocovariances(
        with_deviations(series, keys, value, abs_tol), keys, max_lag
    )
    length, lag = col("length"), col("lag_no")
    per_lag = summary.select(
        "*", posexplode("autocovariance").alias("lag_no", "covariance")
    )
    acf = try_divide("covariance", get("autocovariance", 0))
    running_sum = F.sum(acf * acf / (length - lag)).over(
        series_window(keys).orderBy(lag)
    )
    p_value = chi_squared_tail(col("q_statistic"), lag)
    return (
        per_lag.filter(lag.between(1, length - 1))
        .select(
            *keys,
            lag,
            acf.alias("acf"),
            (length * (length + 2) * running_sum).alias("q_statistic"),
        )
        .withColumn(
            "p_value",
            when(isnotnull("q_statistic"), greatest(p_value, lit(MIN_P_VALUE))),
        )
    )


def with_standardised(series: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Add `standardised`, the z-score based on the series' mean and sample standard deviation."""
    stddev = stddev_samp("deviation").over(series_window(keys))
    centred = with_deviations(series, keys, value)
    return centred.select(
        *series.columns, try_divide("deviation", stddev).alias("standardised")
    )


def _model(weights: Column, variance: Column) -> Column:
    return struct(weights.alias("weights"), variance.alias("variance"))
