"""Classical decomposition: smooth a series, fit a seasonal quadratic trend, and extrapolate it."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, cos, sin, when

from tallyforge.series.periods import (
    pad_or_truncate,
    time_ordered_window,
    series_window,
)
from tallyforge.sources.tables import small_table

# Angular frequency in radians per period; roughly an annual cycle for monthly data.
SEASONAL_FREQUENCY = 0.5
# The basis terms are the pairwise products of (1, t, t^2) and (1, sine, cosine).
TREND_TERMS = 9


def smooth(
    df: DataFrame, keys: Sequence[str], value_col: str, length: int, half_width: int = 1
) -> DataFrame:
    """Add `smoothed`, a centred moving average, for periods 1 to `length`.

    The window spans 2 * `half_width` + 1 periods. At the edges, where the window is incomplete,
    values are linearly extrapolated from the two nearest full-window averages.
    """
    t = col("t")
    first = half_width + 1
    last = length - half_width
    moving_avg = avg(value_col).over(
        time_ordered_window(keys).rowsBetween(-half_width, half_width)
    )

    def mean_at(period: int) -> Column:
        return F.max(when(t == period, col("smoothed"))).over(series_window(keys))

    def extrapolate(edge: int, inner: int) -> Column:
        return mean_at(edge) + F.abs(t - edge) * (mean_at(edge) - mean_at(inner))

    extrapolated = (
        when(t < first, extrapolate(first, first + 1))
        .when(t <= last, col("smoothed"))
        .when(t <= length, extrapolate(last, last - 1))
    )
    return df.withColumn("smoothed", moving_avg).withColumn("smoothed", extrapolated)


@dataclass(frozen=True)
class SeasonalTrend:
    """Least-squares trend fitted to periods 1 to `length` of a smoothed series.

    Smoothing and fitting are both linear, and all series have the same periods, so each coefficient
    is a fixed weighted sum of the raw values. A single aggregation fits any number of series, and
    zero-valued periods can be omitted from the input.
    """

    length: int
    half_width: int = 1

    def __post_init__(self):
        if self.length < max(TREND_TERMS, 2 * self.half_width + 2):
            raise ValueError(
                f"{self.length} periods are too few to fit a seasonal trend"
            )

    def with_weights(self, df: DataFrame) -> DataFrame:
        """Broadcast-join the `weights` used by `coefficients` (one lookup row per period)."""
        rows = enumerate(self._weights().tolist(), start=1)
        weights = small_table(df.sparkSession, rows, "t int, weights array<double>")
        return df.join(broadcast(weights), "t", "left")

    def coefficients(self, value_col: str) -> list[Column]:
        """Return one aggregate expression per coefficient. Apply `with_weights` first."""
        return [
            F.sum(col(value_col) * col("weights")[term]) for term in range(TREND_TERMS)
        ]

    def value_at(self, coefficients: Column, t: Column) -> Column:
        """Evaluate the trend at any past or future period `t` from an array of coefficients."""
        terms = self._terms(t, sin, cos)
        return sum(coefficients[i] * term for i, term in enumerate(terms))

    def _terms(self, t, sin_fn, cos_fn) -> list:
        """Return the basis terms at `t`, which may be a Column or a NumPy array.

        Time is centred to keep the fit well conditioned.
        """
        scaled_t = (2 * t - (self.length + 1)) / (self.length - 1)
        fourier_terms = (
            1.0,
            sin_fn(t * SEASONAL_FREQUENCY),
            cos_fn(t * SEASONAL_FREQUENCY),
        )
        return [
            power * term
            for power in (1.0, scaled_t, scaled_t * scaled_t)
            for term in fourier_terms
        ]

    def _weights(self) -> np.ndarray:
        """Return the (period x coefficient) matrix that maps raw values to coefficients."""
        terms = self._terms(np.arange(1, self.length + 1), np.sin, np.cos)
        smoothed_weights = np.linalg.pinv(
            np.column_stack(np.broadcast_arrays(*terms))
        ).T

        # Propagate the weight of each extrapolated edge value to its two source averages.
        half_width = self.half_width
        mean_weights = smoothed_weights[half_width : self.length - half_width].copy()
        distances = np.arange(half_width, 0, -1)
        for mean_view, smoothed_view in (
            (mean_weights, smoothed_weights),
            (mean_weights[::-1], smoothed_weights[::-1]),
        ):
            mean_view[0] += (1 + distances) @ smoothed_view[:half_width]
            mean_view[1] -= distances @ smoothed_view[:half_width]

        # Distribute the weight of each moving average evenly over the periods in its window.
        kernel = np.full(2 * half_width + 1, 1 / (2 * half_width + 1))
        return np.column_stack(
            [np.convolve(column, kernel) for column in mean_weights.T]
        )


def decompose(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    trend: SeasonalTrend,
    horizon: int,
) -> DataFrame:
    """Return the value, `smoothed`, `trend` and `residual` per series and period up to the horizon.

    Every series must cover periods 1 to `trend.length`. Later periods do not affect the fit.
    """
    padded = pad_or_truncate(df, keys, value_col, trend.length + horizon)
    smoothed = smooth(padded, keys, value_col, trend.length, trend.half_width)
    coefficients = array(
        *(agg.over(series_window(keys)) for agg in trend.coefficients(value_col))
    )
    fitted = trend.value_at(col("coefficients"), col("t"))
    return (
        trend.with_weights(smoothed)
        .withColumn("coefficients", coefficients)
        .select(*keys, "t", value_col, "smoothed", fitted.alias("trend"))
        .withColumn("residual", col(value_col) - col("trend"))
    )
