"""Standardise taxi request timestamps and aggregate requests by outcome."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofmonth, desc, try_divide

from tallyforge.functions.bins import bin_label
from tallyforge.functions.dates import parse_day_first_time
from tallyforge.functions.statistics import sum_or_zero
from tallyforge.operators.ordering import with_rank
from tallyforge.operators.reshape import crosstab_aggregates
from tallyforge.sources.tables import read_table

# Time slot labels and their bin edges in hours. Upper bounds are inclusive.
SLOT_NAMES = (
    "small_hours",
    "early_morning",
    "morning",
    "afternoon",
    "evening",
    "late_evening",
)
SLOT_EDGES = (0, 4, 8, 12, 17, 20, 23)

# Maps outcome columns to request statuses. `cancelled` and `no_cars` count as unmet demand.
OUTCOMES = {
    "completed": "Trip Completed",
    "cancelled": "Cancelled",
    "no_cars": "No Cars Available",
}


def time_slot(hour: Column) -> Column:
    """Map an hour of the day to its time slot label."""
    return bin_label(hour, SLOT_EDGES, SLOT_NAMES)


def clean_requests(requests: DataFrame) -> DataFrame:
    """Parse request and drop-off timestamps and derive the day, hour and time slot of each."""
    parsed = requests.select(
        "request_id",
        "pickup_point",
        "request_status",
        parse_day_first_time(F.col("request_timestamp")).alias("requested_at"),
        parse_day_first_time(F.col("drop_timestamp")).alias("dropped_at"),
    )
    time_cols = {"request": "requested_at", "drop": "dropped_at"}
    return (
        parsed.withColumns(
            {f"{event}_day": dayofmonth(col) for event, col in time_cols.items()}
        )
        .withColumns({f"{event}_hour": F.hour(col) for event, col in time_cols.items()})
        .withColumns(
            {f"{event}_slot": time_slot(F.col(f"{event}_hour")) for event in time_cols}
        )
    )


def count_requests(cleaned: DataFrame) -> DataFrame:
    """Count requests by hour, pickup point and status as the base aggregate for all summaries."""
    return cleaned.groupBy("request_hour", "pickup_point", "request_status").count()


def outcomes(counts: DataFrame, *by: Column | str) -> DataFrame:
    """Sum `counts` per group into total requests, outcome counts and unmet requests (`gap`)."""
    totals = counts.groupBy(*by).agg(
        sum_or_zero("count").alias("requests"),
        *crosstab_aggregates("request_status", OUTCOMES, F.col("count")),
    )
    return totals.withColumn("gap", F.col("cancelled") + F.col("no_cars"))


def hourly_status(counts: DataFrame) -> DataFrame:
    """Return outcome counts and the share of unmet requests for all 24 hours of the day."""
    hours = counts.sparkSession.range(24, numPartitions=1).selectExpr("int(id) AS hour")
    # Plain equality would push a null filter down to the scan and parse each timestamp twice.
    hourly_counts = hours.join(
        counts, F.col("hour").eqNullSafe(F.col("request_hour")), "left"
    )
    return outcomes(hourly_counts, F.col("hour").alias("request_hour")).select(
        "request_hour",
        *OUTCOMES,
        (F.col("requests") - F.col("completed") - F.col("gap")).alias("other_status"),
        try_divide("gap", "requests").alias("unmet_share"),
    )


def status_by_pickup(counts: DataFrame, *by: Column) -> DataFrame:
    """Sum request counts by status, pickup point and any extra grouping columns in `by`."""
    return counts.groupBy(*by, "request_status", "pickup_point").agg(
        F.sum("count").alias("requests")
    )


def supply_gap(counts: DataFrame) -> DataFrame:
    """Aggregate outcomes by time slot and pickup point, ranked by unmet requests."""
    ranked = with_rank(
        outcomes(counts, _request_time_slot(), "pickup_point"),
        [desc("gap")],
        "gap_rank",
    )
    return ranked.withColumn("gap_rank", F.col("gap_rank").cast("int"))


def _request_time_slot() -> Column:
    return time_slot(F.col("request_hour")).alias("time_slot")


def taxi_requests_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the taxi requests and standardise their mixed timestamp formats."""
    return clean_requests(read_table(spark, data_dir, "taxi_requests"))


def taxi_hourly_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request outcomes by hour of the day."""
    return hourly_status(count_requests(taxi_requests_clean(spark, data_dir)))


def taxi_status_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by time slot, status and pickup point for per-slot stacked bar charts."""
    return status_by_pickup(
        count_requests(taxi_requests_clean(spark, data_dir)), _request_time_slot()
    )
