"""Sales and quantity forecasts per segment, with hold-out evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    col,
    count,
    isnotnull,
    lit,
    row_number,
    when,
)

from tallyforge.plans.forecast.monthly import HORIZON, TRAINING_MONTHS, read_monthly
from tallyforge.series.accuracy import build_error_metrics
from tallyforge.series.arima import auto_arima
from tallyforge.series.autoregression import with_autoregression
from tallyforge.series.periods import (
    filter_by_min_length,
    pad_or_truncate,
    collect_in_time_order,
    series_window,
)
from tallyforge.series.trend import SeasonalTrend, decompose
from tallyforge.sources.workspace import materialize

SERIES_KEYS = ["market_segment", "measure"]
# Ordered by increasing complexity, so ties in accuracy go to the simpler model.
MODELS = ["decomposition", "autoregression", "arima"]


def to_time_series(monthly: DataFrame) -> DataFrame:
    """Unpivot sales and quantity into `actual` series for segments with a full training period."""
    return filter_by_min_length(
        monthly, ["market_segment"], TRAINING_MONTHS
    ).selectExpr(
        "market_segment",
        "t",
        "stack(2, 'sales_amount', sales_amount, 'quantity', double(quantity)) AS (measure, actual)",
    )


def decompose_series(series: DataFrame) -> DataFrame:
    """Decompose each series over the training and hold-out months."""
    return decompose(
        series, SERIES_KEYS, "actual", SeasonalTrend(TRAINING_MONTHS), HORIZON
    )


def build_forecasts(series: DataFrame) -> DataFrame:
    """Return actuals with `decomposition` and `automatic` (AR) predictions per series and month."""
    trends = decompose_series(series).drop("smoothed", "residual")
    predictions = with_autoregression(trends, SERIES_KEYS, "actual", TRAINING_MONTHS)
    return predictions.selectExpr(
        *SERIES_KEYS, "t", "actual", "trend AS decomposition", "predicted AS automatic"
    )


def holdout_accuracy(forecasts: DataFrame) -> DataFrame:
    """Return decomposition errors and the best model by MAPE for each series with hold-out data."""
    actual = col("actual")
    metrics = build_error_metrics(actual, col("decomposition"))
    metrics["automatic_mape"] = build_error_metrics(actual, col("automatic"))["mape"]
    best_model = when(col("automatic_mape") < col("mape"), "automatic")
    return (
        forecasts.filter((col("t") > TRAINING_MONTHS) & actual.isNotNull())
        .groupBy(*SERIES_KEYS)
        .agg(
            count("*").cast("int").alias("holdout_months"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .withColumn("best_model", best_model.otherwise("decomposition"))
    )


def series_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' smoothed values, seasonal trend (extended six months) and residuals."""
    return decompose_series(to_time_series(read_monthly(spark, data_dir)))


def series_ar_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a six-month autoregressive forecast for each series alongside the actual values."""
    series = to_time_series(read_monthly(spark, data_dir))
    padded_series = pad_or_truncate(
        series, SERIES_KEYS, "actual", TRAINING_MONTHS + HORIZON
    )
    return (
        with_autoregression(padded_series, SERIES_KEYS, "actual", TRAINING_MONTHS)
        .filter(col("t") > TRAINING_MONTHS)
        .selectExpr(
            *SERIES_KEYS,
            "t",
            "differences",
            "ar_order",
            "predicted AS forecast",
            "actual",
        )
    )


def series_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seasonal trend's hold-out errors and compare them with autoregression."""
    return holdout_accuracy(
        build_forecasts(to_time_series(read_monthly(spark, data_dir)))
    )


def series_auto_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ARIMA to each series and its trend residuals, using likelihood-based model selection.

    Returns one row per series, `component` ('series' or 'trend_residual') and month. Training
    months have a one-step-ahead `fitted` value and hold-out months have a `forecast`.
    """
    components = materialize(
        series_decomposition(spark, data_dir).selectExpr(
            *SERIES_KEYS,
            "t",
            "stack(2, 'series', actual, 'trend_residual', residual) AS (component, actual)",
        )
    )
    keys = [*SERIES_KEYS, "component"]
    models = auto_arima(components, keys, "actual", TRAINING_MONTHS, HORIZON)
    is_training = col("t") <= TRAINING_MONTHS
    predicted = col("predicted")
    prediction_columns = {
        "fitted": when(is_training, predicted),
        "forecast": when(~is_training, predicted),
    }
    return (
        models.join(components, [*keys, "t"])
        .withColumns(prediction_columns)
        .drop("predicted")
    )


def series_model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trend, autoregression and ARIMA forecasts with hold-out errors for each series.

    `is_best` flags the model with the lowest mean absolute percentage error (MAPE) per series.
    """
    eligible_monthly = filter_by_min_length(
        read_monthly(spark, data_dir), ["market_segment"], TRAINING_MONTHS + 1
    )
    series = materialize(to_time_series(eligible_monthly))
    arima = auto_arima(series, SERIES_KEYS, "actual", TRAINING_MONTHS, HORIZON)
    holdout_forecasts = (
        build_forecasts(series)
        .withColumnRenamed("automatic", "autoregression")
        .join(
            arima.selectExpr(*SERIES_KEYS, "t", "predicted AS arima"),
            [*SERIES_KEYS, "t"],
        )
        .filter(col("t") > TRAINING_MONTHS)
    )
    metrics = build_error_metrics(col("actual"), col("forecast"))
    sort_keys = asc_nulls_last("mape"), array_position(lit(MODELS), col("model_name"))
    is_best = (
        row_number().over(series_window(SERIES_KEYS).orderBy(*sort_keys)) == 1
    ) & isnotnull("mape")
    return (
        holdout_forecasts.unpivot(
            [*SERIES_KEYS, "t", "actual"], MODELS, "model_name", "forecast"
        )
        .groupBy(*SERIES_KEYS, "model_name")
        .agg(
            count("actual").cast("int").alias("holdout_months"),
            collect_in_time_order("forecast").alias("forecasts"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .withColumn("is_best", is_best)
    )
