"""Statistical expressions whose Spark built-ins are missing or fail on degenerate input."""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    covar_pop,
    exp,
    lit,
    log,
    sequence,
    stddev_pop,
    try_divide,
    when,
)

# Floor for reported p-values. Below it, 1 - p is indistinguishable from 1 in double precision.
MIN_P_VALUE = 2e-16

_GAMMA_TERMS = 200


def has_variation(value: Column) -> Column:
    """Aggregate: check whether non-null values differ, without the rounding error of a variance."""
    return F.min(value) < F.max(value)


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate: sum the non-null values, returning zero if there are none."""
    return coalesce(F.sum(value), lit(0))


def pearson_correlation(x: Column, y: Column) -> Column:
    """Aggregate: compute the correlation over non-null pairs; null if either side is constant."""
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    std_product = stddev_pop(x) * stddev_pop(y)
    return when(
        has_variation(x) & has_variation(y), try_divide(covar_pop(x, y), std_product)
    )


def interpolate(x: Column, points: Sequence[tuple[float, float]]) -> Column:
    """Linearly interpolate `points` (ascending in x) at `x`, clamping to the endpoint values."""
    y = when(x <= points[0][0], points[0][1])
    for (x0, y0), (x1, y1) in pairwise(points):
        y = y.when(x < x1, y0 + (x - x0) * ((y1 - y0) / (x1 - x0)))
    return y.when(x.isNotNull(), points[-1][1])


def chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Return the chi-squared upper-tail probability for integer degrees of freedom `dof`.

    This is the regularized upper incomplete gamma function. It uses a power series below the bulk
    of the distribution and a continued fraction above it, where the series would lose a small tail
    probability to rounding.
    """
    shape, x = dof / 2, statistic / 2
    log_gamma = aggregate(
        sequence(dof, lit(1), lit(-2)),
        (dof % 2) * (math.log(math.pi) / 2),
        lambda acc, k: acc + when(k > 2, log(k / 2 - 1)).otherwise(0.0),
    )
    scale = exp(shape * log(x) - x - log_gamma)
    term_indices = sequence(lit(_GAMMA_TERMS), lit(1))
    series = aggregate(term_indices, lit(1.0), lambda acc, k: 1 + acc * x / (shape + k))
    continued_fraction = aggregate(
        term_indices,
        lit(0.0),
        lambda acc, k: k * (shape - k) / (x + 2 * k + 1 - shape + acc),
    )
    return (
        when(x <= 0, 1.0)
        .when(x < shape + 1, 1 - scale * series / shape)
        .otherwise(scale / (x + 1 - shape + continued_fraction))
    )
