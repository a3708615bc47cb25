"""Automatic ARIMA model selection for multiple series, following Hyndman and Khandakar (2008).

Repeated KPSS tests determine the differencing order of each series. Each (series, candidate order)
pair becomes a row, and the rows are fitted by maximum likelihood in parallel across the cluster.
The order with the lowest corrected AIC (AICc) is selected for each series.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallyforge.series.arma import MAX_STEPS, fit_arma
from tallyforge.series.periods import time_ordered_window
from tallyforge.series.stationarity import kpss_test
from tallyforge.sources.workspace import materialize

MAX_DIFFERENCES = 2
MAX_ORDER = 5
# A series is differenced while the KPSS test rejects stationarity at this significance level.
SIGNIFICANCE = 0.05

MODEL_COLUMNS = (
    "ar_order differences ma_order has_constant log_likelihood aicc converged".split()
)

# Series are hashed into batches so fits of the same order can be vectorised. Each batch's orders
# are assigned round-robin to a few tasks to balance the load. Every batch waits for its slowest
# fits, so the batch size grows from small to large once there are enough batches for all cores.
_SMALL_BATCH, _LARGE_BATCH = 512, 4096
_TARGET_BATCH_COUNT = 8
_TASKS_PER_BATCH = 8


def auto_arima(
    series: DataFrame,
    keys: Sequence[str],
    value: str,
    length: int,
    horizon: int,
    max_order: int = MAX_ORDER,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Fit an ARIMA model per series on periods 1 to `length` and forecast `horizon` periods.

    Every series must contain all training periods. All orders with `ar_order` + `ma_order` up to
    `max_order` are evaluated, with and without a constant (a mean, or drift after one difference).
    `predicted` holds the one-step-ahead prediction up to `length` and the forecast after it, and is
    null for periods lost to differencing. `converged` is false if the optimiser did not converge
    within `max_steps` iterations for the selected model.
    """
    stationary = _difference_until_stationary(
        series.where(col("t") <= length), keys, value, length
    )
    candidates = _build_candidate_grid(materialize(stationary), keys, max_order)
    spec_cols = ["ar_order", "ma_order", "has_constant"]

    def fit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (*spec, _), group in batch.groupby([*spec_cols, "differences"]):
                log_likelihood, fitted, converged = fit_arma(
                    np.stack(group["x"]), *spec, horizon, max_steps
                )
                yield group.assign(
                    x=list(fitted), log_likelihood=log_likelihood, converged=converged
                )

    schema = candidates.selectExpr(
        "*", "double(NULL) log_likelihood", "true converged"
    ).schema
    num_params = col("ar_order") + col("ma_order") + col("has_constant").cast("int") + 1
    num_obs = length - col("differences")
    aicc = -2 * col("log_likelihood") + 2 * num_params * num_obs / (
        num_obs - num_params - 1
    )
    result_cols = "differences", "log_likelihood", "converged", "x", "values"
    model = struct(aicc.alias("aicc"), *spec_cols, *result_cols)
    best_models = (
        candidates.mapInPandas(fit_batches, schema)
        .where(col("log_likelihood").isNotNull() & (num_obs > num_params + 1))
        .groupBy(*keys)
        .agg(F.min(model).alias("_best"))
        .select(*keys, "_best.*")
    )
    predictions = _invert_differencing(
        col("x"), col("values"), col("differences"), horizon
    )
    return best_models.select(
        "*", posexplode(predictions).alias("position", "predicted")
    ).select(*keys, (col("position") + 1).alias("t"), *MODEL_COLUMNS, "predicted")


def _build_candidate_grid(
    stationary: DataFrame, keys: Sequence[str], max_order: int
) -> DataFrame:
    """Pair each series with each candidate order, scaling partitions with the series count.

    A partition reaches Python as several Arrow batches, so it is sorted to keep rows that are
    fitted together contiguous.
    """
    order_structs = ", ".join(
        f"struct({p} AS ar_order, {total_order - p} AS ma_order, {constant} AS has_constant)"
        for total_order in range(max_order + 1)
        for constant in (False, True)
        for p in range(total_order + 1)
    )
    num_batches = _choose_batch_count(stationary)
    partition_id = (
        pmod(F.hash(*keys), num_batches) * _TASKS_PER_BATCH
        + col("pos") % _TASKS_PER_BATCH
    )
    return (
        stationary.selectExpr("*", f"posexplode(array({order_structs}))")
        .where("NOT col.has_constant OR differences < 2")
        .repartitionById(num_batches * _TASKS_PER_BATCH, partition_id)
        .sortWithinPartitions("pos", "differences")
        .select(*stationary.columns, "col.*")
    )


def _choose_batch_count(stationary: DataFrame) -> int:
    num_series = stationary.count()
    target_batches = max(
        stationary.sparkSession.sparkContext.defaultParallelism, _TARGET_BATCH_COUNT
    )
    return max(
        min(math.ceil(num_series / _SMALL_BATCH), target_batches),
        math.ceil(num_series / _LARGE_BATCH),
        1,
    )


def _difference_until_stationary(
    series: DataFrame, keys: Sequence[str], value: str, length: int
) -> DataFrame:
    """Difference each series until it passes the KPSS test, up to `MAX_DIFFERENCES` times.

    Returns one row per series with the original `values`, the differencing order `differences`
    and the differenced values `x`.
    """
    current, lag1, lag2 = (
        F.lag(value, lag).over(time_ordered_window(keys)) for lag in range(3)
    )
    differenced = series.select(
        *keys,
        "t",
        array(current, current - lag1, current - 2 * lag1 + lag2).alias("forms"),
    )
    exploded = differenced.select(
        *keys, "t", posexplode("forms").alias("differences", "x")
    )
    kpss_results = kpss_test(exploded, [*keys, "differences"], "x", length)
    stationary = kpss_results.where(coalesce(col("p_value") >= SIGNIFICANCE, lit(True)))

    history = sort_array(collect_list(when(isnotnull("t"), struct("t", "forms"))))
    min_differences = coalesce(F.min("differences"), lit(MAX_DIFFERENCES))
    aggregated = (
        differenced.unionByName(
            stationary.select(*keys, "differences"), allowMissingColumns=True
        )
        .groupBy(*keys)
        .agg(history["forms"].alias("history"), min_differences.alias("differences"))
    )
    return aggregated.select(
        *keys,
        "differences",
        transform("history", lambda diffs: diffs[0]).alias("values"),
        array_compact(transform("history", lambda diffs: diffs[col("differences")]))
        .cast("array<double>")
        .alias("x"),
    )


def _invert_differencing(
    predicted_diffs: Column, values: Column, differences: Column, horizon: int
) -> Column:
    """Convert predictions of a differenced series back to the original scale."""

    def predict(history: Column, position: Column) -> Column:
        lag1 = get(history, position - 1)
        lag2 = get(history, position - 2)
        baseline = array(lit(0.0), lag1, 2 * lag1 - lag2)[differences]
        return baseline + get(predicted_diffs, position - differences)

    length = size(values)
    extended_values = aggregate(
        sequence(length, length + horizon - 1),
        values,
        lambda acc, position: array_append(acc, predict(acc, position)),
    )
    fitted = transform(values, lambda _, position: predict(values, position))
    return concat(fitted, F.slice(extended_values, -horizon, horizon))
