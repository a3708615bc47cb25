"""Exact quantiles and box plots for groups of any size.

Spark's built-in exact percentile collects all distinct values of a group in one task. This module
instead counts rows per distinct value and ranks the values in sorted range partitions, so every
order statistic becomes a regular aggregate over the ranked values.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_divide, when

from tallyforge.functions.bins import bin_index
from tallyforge.operators.joins import null_safe_group_join
from tallyforge.operators.ordering import with_running_sums

# Tukey's rule: outliers lie more than this many interquartile ranges beyond the hinges.
IQR_MULTIPLIER = 1.5


def rank_distinct_values(
    df: DataFrame,
    by: Sequence[str],
    value_col: str = "value",
    groups: DataFrame | None = None,
    weight: Column | int = 1,
) -> DataFrame:
    """Return one row per group and distinct value, as input for this module's aggregates.

    Columns: `by`, value, copies (row count), last_rank (cumulative count within the group) and
    value_count (the group's non-null count). Nulls are included but not ranked. Any `groups` given
    are included even if they have no rows. Pass the count column as `weight` for aggregated input.
    """
    counts = df.groupBy(*by, col(value_col).cast("double").alias("value")).agg(
        F.sum(lit(weight)).alias("copies")
    )
    if groups is not None:
        counts = counts.unionByName(
            groups.withColumn("copies", lit(0)), allowMissingColumns=True
        )
    non_null_count = when(col("value").isNotNull(), col("copies")).otherwise(0)
    cumulative = with_running_sums(
        counts.withColumn("ranks", non_null_count), ["value"], ["ranks"], by
    )
    renames = {"running_ranks": "last_rank", "total_ranks": "value_count"}
    return cumulative.drop("ranks").withColumnsRenamed(renames)


def quantile(p: float | Fraction) -> Column:
    """Aggregate ranked values to the quantile interpolated at position 1 + (n - 1)p."""
    fraction = Fraction(str(p))
    return _value_at_rank(
        f"(value_count - 1) * {fraction.numerator}", fraction.denominator
    )


def _value_at_rank(numerator_sql: str, denominator: int) -> Column:
    """Interpolate the value at zero-based rank `numerator_sql / denominator`.

    The rank is a ratio of integers, so an integral rank returns its value with no rounding error.
    """
    rank = f"({numerator_sql}) div {denominator} + 1"
    lower = expr(f"min(if(last_rank >= {rank}, value, NULL))")
    upper = expr(f"min(if(last_rank >= least({rank} + 1, value_count), value, NULL))")
    remainder = expr(f"max(({numerator_sql}) % {denominator})")
    return lower + (upper - lower) * remainder / denominator


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float | Fraction],
    weight: Column | int = 1,
) -> list[float | None]:
    """Return the exact quantiles of a column, or all None if it has no non-null values."""
    return list(
        rank_distinct_values(df, (), column, weight=weight)
        .agg(*map(quantile, probabilities))
        .first()
    )


def summarise_distribution(ranked: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the counts, min, max, quartiles and mean for each group of ranked values."""
    non_null_count = F.max("value_count")
    return ranked.groupBy(*by).agg(
        non_null_count.alias("present_values"),
        (F.sum("copies") - non_null_count).alias("null_values"),
        F.min("value").alias("minimum"),
        quantile(0.25).alias("q1"),
        quantile(0.5).alias("q2"),
        quantile(0.75).alias("q3"),
        F.max("value").alias("maximum"),
        try_divide(F.sum(col("value") * col("copies")), non_null_count).alias(
            "mean_value"
        ),
    )


def box_stats(df: DataFrame, by: Sequence[str], value_col: str = "value") -> DataFrame:
    """Compute Tukey's hinges, median, fences, whiskers and outlier count per group with values.

    The hinges are the medians of the lower and upper halves; a middle value belongs to both.
    """
    ranked = rank_distinct_values(df.filter(col(value_col).isNotNull()), by, value_col)
    hinge_offset_sql = "(value_count - 1) div 2"
    stats = ranked.groupBy(*by).agg(
        _value_at_rank(hinge_offset_sql, 2).alias("lower_hinge"),
        quantile(0.5).alias("median_value"),
        _value_at_rank(f"2 * (value_count - 1) - {hinge_offset_sql}", 2).alias(
            "upper_hinge"
        ),
    )
    margin = IQR_MULTIPLIER * (col("upper_hinge") - col("lower_hinge"))
    stats = stats.withColumns(
        {
            "lower_fence": col("lower_hinge") - margin,
            "upper_fence": col("upper_hinge") + margin,
        }
    )
    within_fences = col("value").between(col("lower_fence"), col("upper_fence"))
    return (
        null_safe_group_join(ranked, stats, by)
        .groupBy(*stats.columns)
        .agg(
            F.sum("copies").alias("value_count"),
            F.min(when(within_fences, col("value"))).alias("lower_whisker"),
            F.max(when(within_fences, col("value"))).alias("upper_whisker"),
            F.sum(when(within_fences, 0).otherwise(col("copies"))).alias("outliers"),
        )
    )


def find_outliers(df: DataFrame, column: str) -> DataFrame:
    """Return rows outside a column's Tukey fences, with their `side`, fences and outlier share."""
    stats = box_stats(df.withColumn("_all", lit(0)), ["_all"], column).first()
    lower_fence, upper_fence, outlier_share = (
        (stats.lower_fence, stats.upper_fence, stats.outliers / stats.value_count)
        if stats
        else (0.0,) * 3
    )
    return df.filter(~col(column).between(lower_fence, upper_fence)).withColumns(
        {
            "side": when(col(column) < lower_fence, "low").otherwise("high"),
            "lower_fence": lit(lower_fence),
            "upper_fence": lit(upper_fence),
            "outlier_share": lit(outlier_share),
        }
    )


def bucketize(column: str, edges: Sequence[float]) -> Column:
    """Return the 1-based index of the first bucket whose upper edge is at least the value."""
    return bin_index(column, edges[1:-1]) + 1
