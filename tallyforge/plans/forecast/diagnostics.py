"""Autocorrelation and stationarity diagnostics for training series and model residuals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyforge.operators.reshape import union_all
from tallyforge.plans.forecast.models import (
    SERIES_KEYS,
    to_time_series,
    series_auto_arima,
    series_decomposition,
)
from tallyforge.plans.forecast.monthly import TRAINING_MONTHS, read_monthly
from tallyforge.series.correlation import autocorrelations, ljung_box, with_standardised
from tallyforge.series.stationarity import adf_test, kpss_test
from tallyforge.sources.reports import publish_report
from tallyforge.sources.workspace import materialize

CORRELOGRAM_LAGS = 16
WHITE_NOISE_LAGS = 10
# If all residuals are below this tolerance, the fit is exact and there is nothing to test.
RESIDUAL_TOLERANCE = 1e-6

MODEL_SERIES_KEYS = (*SERIES_KEYS, "model")


def training_residuals(forecasts: DataFrame) -> DataFrame:
    """Compute each model's `residual` for the training months that have a prediction."""
    predictions = _filter_training_months(forecasts).unpivot(
        [*SERIES_KEYS, "t", "actual"],
        ["decomposition", "automatic"],
        "model",
        "predicted",
    )
    return predictions.selectExpr(
        *MODEL_SERIES_KEYS, "t", "actual - predicted AS residual"
    ).dropna()


def residual_autocorrelations(residuals: DataFrame) -> DataFrame:
    """Compute the correlogram of each model's training residuals."""
    return autocorrelations(residuals, MODEL_SERIES_KEYS, "residual", CORRELOGRAM_LAGS)


def _run_adf_test(residuals: DataFrame, keys: Sequence[str]) -> DataFrame:
    return adf_test(residuals, keys, "residual", TRAINING_MONTHS)


def _run_kpss_test(residuals: DataFrame, keys: Sequence[str]) -> DataFrame:
    return kpss_test(residuals, keys, "residual", TRAINING_MONTHS)


def _run_ljung_box_test(residuals: DataFrame, keys: Sequence[str]) -> DataFrame:
    results_by_lag = ljung_box(
        residuals, keys, "residual", WHITE_NOISE_LAGS, RESIDUAL_TOLERANCE
    )
    max_lag_results = results_by_lag.filter(col("lag_no") == WHITE_NOISE_LAGS)
    return max_lag_results.selectExpr(*keys, "q_statistic AS statistic", "p_value")


# Residuals should be white noise: a low ADF p-value and high KPSS and Ljung-Box p-values.
RESIDUAL_TESTS = {
    "adf": _run_adf_test,
    "kpss": _run_kpss_test,
    "ljung_box": _run_ljung_box_test,
}


def series_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation and partial autocorrelation of each training series."""
    return autocorrelations(
        _read_training_series(spark, data_dir), SERIES_KEYS, "actual", CORRELOGRAM_LAGS
    )


def series_adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the augmented Dickey-Fuller (ADF) unit root test on each training series."""
    return adf_test(
        _read_training_series(spark, data_dir), SERIES_KEYS, "actual", TRAINING_MONTHS
    )


def series_kpss_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the KPSS test for level stationarity on each training series."""
    return kpss_test(
        _read_training_series(spark, data_dir), SERIES_KEYS, "actual", TRAINING_MONTHS
    )


def series_residual_diagnostics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the Ljung-Box white noise test on the seasonal trend residuals at each lag.

    Publishes the standardised residuals per series and month.
    """
    residuals = _filter_training_months(series_decomposition(spark, data_dir)).select(
        *SERIES_KEYS, "t", "residual"
    )
    with publish_report(spark, "series_residual_diagnostics", output_dir) as report:
        saved_residuals = report.write(
            "residuals", with_standardised(residuals, SERIES_KEYS, "residual")
        )
    return ljung_box(
        saved_residuals, SERIES_KEYS, "residual", WHITE_NOISE_LAGS, RESIDUAL_TOLERANCE
    )


def series_arima_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run residual diagnostics on the ARIMA fits of each series and its trend residuals."""
    keys = [*SERIES_KEYS, "component"]
    raw_residuals = series_auto_arima(spark, data_dir).selectExpr(
        *keys, "t", "actual - fitted AS residual"
    )
    residuals = materialize(raw_residuals.dropna())
    return union_all(
        test_fn(residuals, keys).select(
            *keys, lit(name).alias("test"), "statistic", "p_value"
        )
        for name, test_fn in RESIDUAL_TESTS.items()
    )


def _filter_training_months(series: DataFrame) -> DataFrame:
    return series.filter(col("t") <= TRAINING_MONTHS)


def _read_training_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return _filter_training_months(to_time_series(read_monthly(spark, data_dir)))
