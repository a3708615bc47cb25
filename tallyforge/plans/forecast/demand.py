"""Demand forecasting with model selection per product and market."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    sequence,
    size,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from tallyforge.plans.forecast.monthly import HORIZON
from tallyforge.plans.forecast.outlook import align_to_common_calendar
from tallyforge.series.arima import MAX_ORDER, MODEL_COLUMNS, auto_arima
from tallyforge.series.periods import collect_in_time_order
from tallyforge.series.trend import TREND_TERMS, SeasonalTrend, decompose
from tallyforge.sources.reports import publish_report
from tallyforge.sources.tables import read_table
from tallyforge.sources.workspace import materialize

SERIES_KEYS = ["prod_id", "market"]
# A shorter history would leave too few training months after the hold-out split.
MIN_MONTHS = 24


def product_forecast_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_order: int = MAX_ORDER,
) -> DataFrame:
    """Forecast each series with seasonal trend or ARIMA, selected by six-month hold-out MAE.

    The best model is refitted on the full history. The ARIMA search covers all orders with
    p + q <= `max_order`. Publishes `arima_orders` for both fits and the monthly `forecasts`.
    Returns the errors, best model and forecasts for each series.
    """
    monthly, start_month, num_months = align_to_common_calendar(
        read_table(spark, data_dir, "store_orders"), SERIES_KEYS, "quantity"
    )
    if num_months < MIN_MONTHS:
        monthly, num_months = monthly.limit(0), MIN_MONTHS
    series = materialize(_fill_missing_months(monthly, num_months))

    def forecast_trend(df: DataFrame, training_months: int) -> DataFrame:
        fitted = decompose(
            df, SERIES_KEYS, "quantity", SeasonalTrend(training_months), HORIZON
        )
        return fitted.filter(col("t") > training_months)

    def forecast_arima(df: DataFrame, training_months: int) -> DataFrame:
        fitted = auto_arima(
            df, SERIES_KEYS, "quantity", training_months, HORIZON, max_order
        )
        return materialize(
            fitted.filter(col("t") > training_months).withColumn(
                "months", lit(training_months)
            )
        )

    arima_holdout = forecast_arima(series, num_months - HORIZON)
    comparison = materialize(
        _compare_models(
            forecast_trend(series, num_months - HORIZON).join(
                arima_holdout, [*SERIES_KEYS, "t"]
            )
        )
    )

    def filter_by_best_model(model: str) -> DataFrame:
        return series.join(
            comparison.filter(col("best_model") == model), SERIES_KEYS, "semi"
        )

    arima_refit = forecast_arima(filter_by_best_model("arima"), num_months)
    predictions = forecast_trend(
        filter_by_best_model("decomposition"), num_months
    ).selectExpr(*SERIES_KEYS, "t", "trend AS forecast")
    predictions = predictions.union(arima_refit.select(*SERIES_KEYS, "t", "predicted"))
    with publish_report(spark, "product_forecast_selection", output_dir) as report:
        arima_orders = arima_holdout.union(arima_refit).select(
            *SERIES_KEYS, "months", *MODEL_COLUMNS
        )
        report.add("arima_orders", arima_orders.distinct)
        month_start = add_months(start_month, col("t") - 1)
        forecasts = report.write(
            "forecasts", predictions.withColumn("month_start", month_start)
        )
        forecast_arrays = forecasts.groupBy(*SERIES_KEYS).agg(
            collect_in_time_order("forecast").alias("forecasts")
        )
        return report.write("selection", comparison.join(forecast_arrays, SERIES_KEYS))


def _fill_missing_months(monthly: DataFrame, num_months: int) -> DataFrame:
    """Zero-fill missing months, dropping series with orders in fewer than `TREND_TERMS` months."""
    quantity_by_month = map_from_entries(collect_list(struct("t", "quantity"))).alias(
        "sold"
    )
    eligible_series = (
        monthly.groupBy(*SERIES_KEYS)
        .agg(quantity_by_month)
        .filter(size("sold") >= TREND_TERMS)
    )
    dense_series = eligible_series.withColumn(
        "t", explode(sequence(lit(1), lit(num_months)))
    )
    quantity = zeroifnull(try_element_at("sold", "t")).cast("double").alias("quantity")
    return dense_series.select(*SERIES_KEYS, "t", quantity)


def _compare_models(holdout_forecasts: DataFrame) -> DataFrame:
    def mean_absolute_error(forecast_col: str) -> Column:
        return avg(F.abs(col("quantity") - col(forecast_col)))

    errors = holdout_forecasts.groupBy(*SERIES_KEYS).agg(
        mean_absolute_error("trend").alias("decomposition_mae"),
        mean_absolute_error("predicted").alias("arima_mae"),
        collect_in_time_order("predicted").alias("arima_holdout"),
    )
    best_model = when(col("arima_mae") < col("decomposition_mae"), "arima")
    return errors.withColumn("best_model", best_model.otherwise("decomposition"))
