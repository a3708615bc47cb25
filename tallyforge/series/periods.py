"""Period indexing, filtering and padding for multiple time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lead,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)


def series_window(keys: Sequence[str]) -> WindowSpec:
    """Return an unordered window partitioned by the series keys."""
    return Window.partitionBy(*keys)


def time_ordered_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by the series keys and ordered by period."""
    return series_window(keys).orderBy("t")


def collect_in_time_order(value_col: str) -> Column:
    """Aggregate the values of a series into an array in chronological order."""
    return sort_array(collect_list(struct("t", value_col)))[value_col]


def with_period_index(df: DataFrame, keys: Sequence[str], period_col: str) -> DataFrame:
    """Add `t`, a 1-based index within each series. Missing periods leave no gaps in the index."""
    return df.withColumn(
        "t", row_number().over(series_window(keys).orderBy(period_col))
    )


def filter_by_min_length(
    df: DataFrame, keys: Sequence[str], min_periods: int
) -> DataFrame:
    """Keep only series with at least `min_periods` periods."""
    with_length = df.withColumn("_length", F.max("t").over(series_window(keys)))
    return with_length.filter(col("_length") >= min_periods).drop("_length")


def pad_or_truncate(
    df: DataFrame, keys: Sequence[str], value_col: str, length: int
) -> DataFrame:
    """Truncate or null-pad every series to `length` periods."""
    t = col("t")
    truncated = df.filter(t <= length)
    pad_until = coalesce(lead("t").over(time_ordered_window(keys)) - 1, lit(length))
    padded = truncated.withColumn("_until", pad_until).withColumn(
        "_t", explode(sequence(t, "_until"))
    )
    return padded.select(
        *keys,
        col("_t").alias("t"),
        when(col("_t") == t, col(value_col)).alias(value_col)
    )
