"""Autoregressive forecasts whose differencing and order are chosen per series, all in SQL."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    lag,
    least,
    lit,
    log,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    var_pop,
    when,
)

from tallyforge.series.correlation import (
    autocovariances,
    dot,
    series_varies,
    with_deviations,
    yule_walker,
)
from tallyforge.series.periods import time_ordered_window, series_window


def with_autoregression(
    series: DataFrame, keys: Sequence[str], value: str, length: int, max_order: int = 5
) -> DataFrame:
    """Fit periods 1 to `length`, which every series must have, and predict all its periods.

    The changes are modelled instead of the values (`differences` is 1) if they vary less. The
    Yule-Walker fit with the lowest AIC gives `ar_order`. `predicted` is the one-step prediction,
    null while too few periods precede it, and after `length` the forecast.
    """
    t = col("t")
    differences = col("differences")
    order = size("weights")
    row = struct(t, "deviation", *series.drop("t", *keys).columns)
    summary = autocovariances(
        with_deviations(_with_model_input(series, keys, value, length), keys, "x"),
        keys,
        max_order,
        F.max(differences).alias("differences"),
        avg("x").alias("mean"),
        sort_array(collect_list(row)).alias("history"),
    )
    chosen = summary.withColumn("weights", _select_weights_by_aic(max_order))

    def expected(deviations: Column, period: Column) -> Column:
        return dot(reverse("weights"), F.slice(deviations, period - order, order))

    continued = aggregate(
        F.slice("history.t", length + 1, size("history")),
        F.slice("history.deviation", 1, length),
        lambda known, period: array_append(known, expected(known, period)),
    )
    periods = chosen.withColumn("deviations", continued).select("*", inline("history"))
    steps = periods.withColumns(
        {
            "x": when(
                t > order + differences, col("mean") + expected(col("deviations"), t)
            ),
            "last_known": get(col("history")[value], least(t - 1, lit(length)) - 1),
        }
    )

    x = col("x")
    since_known = when(t <= length, x).otherwise(
        F.sum(when(t > length, x)).over(time_ordered_window(keys))
    )
    predicted = when(differences == 1, col("last_known") + since_known).otherwise(x)
    return steps.select(
        *series.columns,
        differences,
        order.alias("ar_order"),
        predicted.alias("predicted")
    )


def _with_model_input(
    series: DataFrame, keys: Sequence[str], value: str, length: int
) -> DataFrame:
    """Add `differences`, and as `x` the training values or their changes."""
    y = when(col("t") <= length, col(value))
    everything = series_window(keys)
    calmer = var_pop("change").over(everything) < var_pop(y).over(everything)
    return (
        series.withColumn("change", y - lag(value).over(time_ordered_window(keys)))
        .withColumn("differences", (calmer & series_varies(y, keys)).cast("int"))
        .withColumn("x", when(col("differences") == 1, col("change")).otherwise(y))
    )


def _select_weights_by_aic(max_order: int) -> Column:
    """The weights of the best order; equal or undefined AICs favour the lower one."""

    def scored(model: Column, order: Column) -> Column:
        aic = col("length") * log(model["variance"]) + 2 * order
        worst = lit(float("inf"))
        return struct(coalesce(aic, worst), order, model["weights"].alias("weights"))

    models = yule_walker(col("autocovariance"), max_order)
    return array_min(transform(models, scored))["weights"]
