"""Streaming aggregation of orders by market segment and month."""

from pyspark.sql import DataFrame, SparkSession

from tallyforge.plans.forecast.monthly import monthly_sums, prepare_segment_lines
from tallyforge.sources.tables import stream_table
from tallyforge.streaming.totals import RunningTotals, get_stream_folder

GROUP_KEYS = ("market_segment", "month_start")


def build_monthly_totals(orders: DataFrame, stream_dir: str) -> RunningTotals:
    """Build running line counts and sums by segment and month. Late rows update their order month."""
    return RunningTotals(
        prepare_segment_lines(orders), monthly_sums, GROUP_KEYS, stream_dir
    )


def segment_monthly_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available orders and return the monthly totals.

    Later calls with the same `output_dir` process only new files.
    """
    orders = stream_table(spark, data_dir, "store_orders")
    totals = build_monthly_totals(
        orders, get_stream_folder(spark, "segment_monthly_stream", output_dir)
    )
    totals.start().awaitTermination()
    return totals.read()
