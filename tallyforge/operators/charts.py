"""Aggregate large DataFrames into data for bar charts, histograms and density curves."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    sequence,
    stddev_samp,
    when,
)

from tallyforge.functions.bins import bin_centre, bin_upper_edge
from tallyforge.operators.joins import null_safe_group_join
from tallyforge.operators.quantiles import quantile, rank_distinct_values
from tallyforge.operators.reshape import unpivot_measures
from tallyforge.operators.sizing import spread
from tallyforge.sources.workspace import materialize

# Values within this distance of a computed bin edge are treated as on the edge.
EDGE_TOLERANCE = 1e-9

# Densities below this are reported as 0.
MIN_DENSITY = 1e-12
# At twelve bandwidths from its centre, a Gaussian kernel is 1e-32 of its peak, far below MIN_DENSITY.
KERNEL_RADIUS = 12


def bar_counts(
    df: DataFrame, bar_columns: Sequence[str], fill: str, weight: Column | int = 1
) -> DataFrame:
    """Compute stacked bar data: the `count` per bar and `fill` value, and its `share` of the bar.

    Pass the count column as `weight` when the input is pre-aggregated.
    """
    share = col("count") / F.sum("count").over(Window.partitionBy(*bar_columns))
    counts_df = df.groupBy(*bar_columns, fill).agg(F.sum(lit(weight)).alias("count"))
    return counts_df.withColumn("share", share)


def fixed_width_histograms(
    df: DataFrame, limits: Mapping[str, float | None], width: int, fill: str
) -> DataFrame:
    """Count rows per measure, `fill` and bin, with edges 0, width, ... up to the measure's limit."""
    last_edges = [
        -1.0 if limit is None else limit // width * width for limit in limits.values()
    ]
    last_edge = map_from_arrays(lit(list(limits)), lit(last_edges))[col("measure")]
    bin_high = bin_upper_edge(col("value"), width)
    return (
        unpivot_measures(df, list(limits), [fill])
        .filter(col("value").between(0, last_edge) & (last_edge > 0))
        .groupBy(
            "measure",
            (bin_high - width).alias("bin_low"),
            bin_high.alias("bin_high"),
            fill,
        )
        .count()
    )


def centred_histograms(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Count rows per measure and non-empty bin, centring bins on multiples of its bin width."""
    width = map_from_arrays(lit(list(widths)), lit(list(widths.values())))[
        col("measure")
    ]
    centre = bin_centre(col("value"), width)
    return (
        unpivot_measures(df, list(widths))
        .filter(col("value").isNotNull())
        .groupBy("measure", centre.alias("bin_centre"), width.alias("bin_width"))
        .count()
    )


def equal_width_histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Count rows in equal-width bins whose centres run from the minimum to the maximum.

    Empty bins are included. A constant column has one bin and an empty column has none.
    """
    low, high = df.agg(F.min(column), F.max(column)).first()
    if low is None:
        bins, low, width = 0, 0.0, 1.0
    elif low == high:
        bins, width = 1, 1.0
    else:
        width = (high - low) / (bins - 1)
    bin_idx = ceil((col(column) - low - EDGE_TOLERANCE) / width - 0.5)
    counts_df = (
        df.filter(col(column).isNotNull())
        .groupBy(greatest(bin_idx, lit(0)).alias("id"))
        .count()
    )
    return (
        df.sparkSession.range(bins, numPartitions=1)
        .join(counts_df, "id", "left")
        .select(
            col("id").cast("int").alias("bin_no"),
            (low + col("id") * width).alias("bin_centre"),
            coalesce("count", lit(0)).alias("count"),
        )
    )


def density_curves(
    df: DataFrame, by: Sequence[str], column: str, points: int
) -> DataFrame:
    """Estimate each group's Gaussian kernel density at evenly spaced points across its range.

    The bandwidth follows Silverman's rule; groups where it is zero or undefined are dropped.
    There is no sampling or binning: each distinct value is weighted by its frequency and evaluated
    only at grid points within the kernel radius.
    """
    ranked_df = rank_distinct_values(df.filter(col(column).isNotNull()), by, column)
    grids_df = materialize(_density_grids(df, ranked_df, by, column, points))

    value, frequency = col("value"), col("copies")
    low = col("low")
    step = col("step")
    bandwidth = col("bandwidth")
    position = low + col("point_no") * step
    first_idx = greatest(
        floor((value - KERNEL_RADIUS * bandwidth - low) / step), lit(0)
    )
    last_idx = least(
        ceil((value + KERNEL_RADIUS * bandwidth - low) / step), lit(points - 1)
    )
    values_df = spread(ranked_df.select(*by, value, frequency), "value")
    kernel = frequency * exp(-0.5 * ((position - value) / bandwidth) ** 2)
    contributions_df = (
        null_safe_group_join(values_df, grids_df, by)
        .withColumn(
            "point_no", explode(sequence(first_idx.cast("int"), last_idx.cast("int")))
        )
        .select(*by, "point_no", kernel.alias("mass"))
    )

    grid_points = explode(sequence(lit(0), lit(points - 1))).alias("point_no")
    curves_df = (
        contributions_df.unionByName(
            grids_df.select(*by, grid_points, lit(0.0).alias("mass"))
        )
        .groupBy(*by, "point_no")
        .agg(F.sum("mass").alias("mass"))
    )
    density = col("mass") / (col("size") * bandwidth * math.sqrt(2 * math.pi))
    return null_safe_group_join(curves_df, grids_df, by).select(
        *by,
        "point_no",
        position.alias(column),
        bandwidth,
        when(density >= MIN_DENSITY, density).otherwise(0.0).alias("density"),
    )


def _density_grids(
    df: DataFrame, ranked_df: DataFrame, by: Sequence[str], column: str, points: int
) -> DataFrame:
    """Compute `size` and the grid's `low` and `step` for each group with a valid `bandwidth`."""
    ranges_df = ranked_df.groupBy(*by).agg(
        F.max("value_count").alias("size"),
        F.min("value").alias("low"),
        ((F.max("value") - F.min("value")) / (points - 1)).alias("step"),
        (quantile(0.75) - quantile(0.25)).alias("iqr"),
    )
    stddev_df = df.groupBy(*by).agg(stddev_samp(column).alias("deviation"))
    bandwidth = 0.9 * least("deviation", col("iqr") / 1.34) * F.pow("size", -0.2)
    return null_safe_group_join(ranges_df.filter("iqr > 0"), stddev_df, by).withColumn(
        "bandwidth", bandwidth
    )
