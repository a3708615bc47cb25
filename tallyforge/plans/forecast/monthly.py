"""Aggregate order lines into monthly time series per market segment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    date_format,
    desc,
    stddev_samp,
    trunc,
    try_divide,
    when,
)

from tallyforge.functions.dates import parse_day_first_date
from tallyforge.operators.ordering import with_row_number
from tallyforge.series.periods import with_period_index
from tallyforge.sources.tables import read_table

# Models are trained on a segment's first 42 months and evaluated on the next six.
TRAINING_MONTHS = 42
HORIZON = 6

AMOUNT_COLUMNS = ("sales_amount", "quantity", "profit")

# Treat a mean monthly profit within this tolerance as zero to allow for rounding error.
_ZERO_PROFIT_TOLERANCE = 1e-9


def prepare_order_lines(orders: DataFrame, *columns: str) -> DataFrame:
    """Select `row_id`, `month_start` and `columns` from order lines with no nulls in `columns`.

    Rows are not deduplicated. A missing or invalid order date gives a null month. These rows are
    cheaper to drop after aggregation, since filtering here would parse every date twice.
    """
    month_start = trunc(parse_day_first_date(col("order_date")), "month").alias(
        "month_start"
    )
    complete_lines = orders.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in columns)
    )
    return complete_lines.select("row_id", month_start, *columns)


def sum_by_month(
    lines: DataFrame, group_keys: Sequence[Column | str], amount_columns: Sequence[str]
) -> DataFrame:
    """Count lines and sum amounts per group and month, excluding null months.

    Expects the output of `prepare_order_lines`.
    """
    totals = lines.groupBy(*group_keys, "month_start").agg(
        count("month_start").alias("line_count"),
        *(F.sum(name).alias(name) for name in amount_columns),
    )
    return totals.filter("line_count > 0")


def prepare_segment_lines(orders: DataFrame) -> DataFrame:
    """Return the order lines with a non-null segment, market and amounts."""
    return prepare_order_lines(orders, "segment", "market", *AMOUNT_COLUMNS)


def monthly_sums(lines: DataFrame) -> DataFrame:
    """Count lines and sum amounts from `prepare_segment_lines` per market segment and month."""
    market_segment = concat_ws("_", "segment", "market").alias("market_segment")
    return sum_by_month(lines, [market_segment], AMOUNT_COLUMNS)


def read_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals of deduplicated order lines, with a period index `t` per segment."""
    lines = prepare_segment_lines(
        read_table(spark, data_dir, "store_orders")
    ).distinct()
    return with_period_index(monthly_sums(lines), ["market_segment"], "month_start")


def rank_by_profit_consistency(monthly: DataFrame) -> DataFrame:
    """Compute segment totals and the coefficient of variation (CV) of monthly training profit.

    Segments with a full training period and a positive mean profit are ranked by ascending CV.
    """
    training_profit = when(col("t") <= TRAINING_MONTHS, col("profit"))
    mean_profit = avg(training_profit)
    is_cv_defined = (count("*") >= TRAINING_MONTHS) & (
        F.abs(mean_profit) > _ZERO_PROFIT_TOLERANCE
    )
    segments = monthly.groupBy("market_segment").agg(
        count("*").cast("int").alias("month_count"),
        F.sum("sales_amount").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("profit").alias("total_profit"),
        when(
            is_cv_defined, try_divide(stddev_samp(training_profit), mean_profit)
        ).alias("profit_cv"),
        (is_cv_defined & (mean_profit > 0)).alias("eligible"),
    )
    sort_keys = [desc("eligible"), F.round("profit_cv", 12), "market_segment"]
    rank = when(col("eligible"), col("position").cast("int"))
    ranked = with_row_number(segments, sort_keys, "position").withColumn(
        "consistency_rank", rank
    )
    return ranked.drop("eligible", "position")


def segment_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales, quantity and profit per segment, labelled by train/hold-out phase."""
    t = col("t")
    phase = when(t <= TRAINING_MONTHS, "train").when(
        t <= TRAINING_MONTHS + HORIZON, "holdout"
    )
    return read_monthly(spark, data_dir).select(
        "market_segment",
        "month_start",
        date_format("month_start", "yy-MM").alias("month_key"),
        t,
        *AMOUNT_COLUMNS,
        phase.otherwise("later").alias("phase"),
    )


def segment_profit_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market segment totals, ranked by monthly profit consistency."""
    return rank_by_profit_consistency(read_monthly(spark, data_dir))
