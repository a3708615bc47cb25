"""Fit a seasonal trend to the full monthly order history and forecast future months."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    explode,
    lit,
    months_between,
    sequence,
)

from tallyforge.plans.forecast.monthly import HORIZON, prepare_order_lines, sum_by_month
from tallyforge.series.trend import TREND_TERMS, SeasonalTrend
from tallyforge.sources.tables import read_table
from tallyforge.sources.workspace import materialize


def align_to_common_calendar(
    orders: DataFrame, keys: list[str], value_col: str
) -> tuple[DataFrame, Column, int]:
    """Aggregate orders by month and index all series from the earliest month overall.

    Returns the monthly totals with a 1-based month index `t`, the start month and the maximum `t`.
    """
    order_lines = prepare_order_lines(orders, *keys, value_col).distinct()
    monthly = materialize(sum_by_month(order_lines, keys, [value_col]))
    min_month = F.min("month_start")
    max_month = F.max("month_start")
    date_range = monthly.agg(
        min_month.cast("string"), months_between(max_month, min_month).cast("int") + 1
    )
    first_month, month_count = date_range.first()
    start_month = lit(first_month).cast("date")
    indexed = monthly.withColumn(
        "t", months_between("month_start", start_month).cast("int") + 1
    )
    return indexed, start_month, month_count or 0


def forecast_monthly_totals(
    orders: DataFrame, keys: list[str], value_col: str
) -> DataFrame:
    """Forecast monthly totals of `value_col`, returning one row per series and future month.

    All series share one calendar, and months without orders count as zero. Series with fewer active
    months than trend terms are excluded. Order lines are deduplicated before aggregation.
    """
    indexed, start_month, month_count = align_to_common_calendar(
        orders, keys, value_col
    )
    trend = SeasonalTrend(max(month_count, TREND_TERMS))
    fits = (
        trend.with_weights(indexed)
        .groupBy(*keys)
        .agg(
            count("*").cast("int").alias("active_months"),
            array(*trend.coefficients(value_col)).alias("coefficients"),
        )
        .filter(col("active_months") >= TREND_TERMS)
    )
    t = trend.length + col("months_ahead")
    return fits.withColumn(
        "months_ahead", explode(sequence(lit(1), lit(HORIZON)))
    ).select(
        *keys,
        "months_ahead",
        add_months(start_month, t - 1).alias("month_start"),
        "active_months",
        trend.value_at(col("coefficients"), t).alias("forecast"),
    )


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast units sold by product and market for the next six months."""
    return forecast_monthly_totals(
        read_table(spark, data_dir, "store_orders"), ["prod_id", "market"], "quantity"
    )


def segment_sales_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast sales by segment and market for the next six months."""
    orders = read_table(spark, data_dir, "store_orders")
    return forecast_monthly_totals(orders, ["segment", "market"], "sales_amount")
