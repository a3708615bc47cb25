"""Streaming hourly counts of fulfilled and unfulfilled ride requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tallyforge.functions.dates import parse_day_first_time, truncate_to_hour
from tallyforge.plans.taxi.requests import outcomes
from tallyforge.sources.tables import stream_table
from tallyforge.streaming.totals import RunningTotals, append_stream, get_stream_folder

GROUP_KEYS = ("hour_start", "pickup_point")


def build_hourly_gap(requests: DataFrame, stream_dir: str) -> RunningTotals:
    """Build running counts of all, fulfilled and unfulfilled requests by hour and pickup point."""
    requested_at = parse_day_first_time(col("request_timestamp")).alias("requested_at")
    parsed_df = requests.select(
        "request_id", requested_at, "pickup_point", "request_status"
    )
    return RunningTotals(parsed_df, _count_outcomes, GROUP_KEYS, stream_dir)


def quarantine_unparseable_requests(
    requests: DataFrame, stream_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append requests with unparseable timestamps to the `unreadable` Parquet table."""
    invalid_df = requests.filter(
        parse_day_first_time(col("request_timestamp")).isNull()
    )
    return append_stream(invalid_df, f"{stream_dir}/unreadable", every)


def taxi_gap_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available requests and return the hourly counts.

    Later calls with the same `output_dir` process only new files.
    """
    stream_dir = get_stream_folder(spark, "taxi_gap_stream", output_dir)
    requests = stream_table(spark, data_dir, "taxi_requests")
    totals = build_hourly_gap(requests, stream_dir)
    for query in (
        totals.start(),
        quarantine_unparseable_requests(requests, stream_dir),
    ):
        query.awaitTermination()
    return totals.read()


def _count_outcomes(requests: DataFrame) -> DataFrame:
    hourly_df = requests.dropna(subset="requested_at").withColumns(
        {"hour_start": truncate_to_hour(col("requested_at")), "count": lit(1)}
    )
    return outcomes(hourly_df, *GROUP_KEYS).selectExpr(
        *GROUP_KEYS, "requests", "completed AS met", "gap"
    )
