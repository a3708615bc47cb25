"""End-to-end segment forecasting job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from tallyforge.operators.profiling import profile_nulls_and_duplicates
from tallyforge.plans.forecast import diagnostics
from tallyforge.plans.forecast.models import (
    SERIES_KEYS,
    to_time_series,
    build_forecasts,
    holdout_accuracy,
)
from tallyforge.plans.forecast.monthly import rank_by_profit_consistency, read_monthly
from tallyforge.sources.reports import Report, publish_report
from tallyforge.sources.tables import read_table

NUM_FORECAST_SEGMENTS = 2


def segment_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast sales and quantity for the two most consistently profitable segments.

    Fits a seasonal trend and an autoregressive model. Publishes data quality checks, monthly
    totals, the segment ranking, and residual diagnostics and hold-out accuracy for both models.
    Returns actual and predicted values by month.
    """
    orders = read_table(spark, data_dir, "store_orders")
    with publish_report(spark, "segment_forecast", output_dir) as report:
        report.start(_check_input, report, orders)
        monthly = report.write("monthly", read_monthly(spark, data_dir))
        segments = report.write("segments", rank_by_profit_consistency(monthly))

        top_segments = segments.filter(col("consistency_rank") <= NUM_FORECAST_SEGMENTS)
        # Safe to broadcast: ranks are unique, so there are at most NUM_FORECAST_SEGMENTS rows.
        selected_monthly = monthly.join(
            broadcast(top_segments), "market_segment", "semi"
        )
        dated_forecasts = build_forecasts(to_time_series(selected_monthly)).join(
            selected_monthly, ["market_segment", "t"], "left"
        )
        forecasts = report.write(
            "forecasts",
            dated_forecasts.select(
                *SERIES_KEYS, "t", "month_start", "actual", "decomposition", "automatic"
            ),
        )

        residuals = diagnostics.training_residuals(forecasts)
        for name, test_fn in diagnostics.RESIDUAL_TESTS.items():
            report.add(
                f"residual_{name}", test_fn, residuals, diagnostics.MODEL_SERIES_KEYS
            )
        report.add(
            "residual_autocorrelations",
            diagnostics.residual_autocorrelations,
            residuals,
        )
        report.add("holdout_accuracy", holdout_accuracy, forecasts)
    return forecasts


def _check_input(report: Report, orders: DataFrame) -> None:
    null_counts, duplicates = profile_nulls_and_duplicates(orders, "row_id")
    report.write("missing_values", null_counts)
    report.write("repeated_rows", duplicates)
