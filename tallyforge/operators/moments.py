"""Single-pass means, cross products and correlations for many variables."""

from collections.abc import Iterable, Mapping
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array

from tallyforge.operators.blocks import Arrays, Blocks
from tallyforge.sources.tables import small_table

# Relative tolerance below which variation is treated as floating-point rounding noise.
_NOISE_TOLERANCE = 1e-13


class Moments(NamedTuple):
    """Pairwise moment matrices. Entry [i, j] uses the rows where both i and j are present."""

    count: np.ndarray
    mean: np.ndarray  # mean of variable i
    squares: (
        np.ndarray
    )  # sum of squared deviations of variable i; exactly 0 if it is constant
    products: np.ndarray  # sum of products of the deviations of i and j


def to_double_array(columns: Iterable[Column]) -> Column:
    """Combine numeric columns into a single array of doubles."""
    return array(*(column.cast("double") for column in columns)).alias("values")


def compute_moments(blocks: Blocks, num_variables: int) -> Moments:
    """Compute pairwise moments over blocks that each hold one matrix.

    Deviations are computed per block and merged using the formulas of Chan, Golub and LeVeque,
    which avoids losing precision when the mean is large.
    """
    return _zero_rounding_noise(
        *blocks.reduce(_block_moments, _merge_moments) or _empty_moments(num_variables)
    )


def correlations(df: DataFrame, variables: Mapping[str, Column]) -> DataFrame:
    """Compute the Pearson correlation of each variable pair over its `pair_count` complete rows.

    The correlation is null if either variable is constant on those rows.
    """
    blocks = Blocks.of(df.select(to_double_array(variables.values())))
    count, _, squares, products = compute_moments(blocks, len(variables))
    with np.errstate(invalid="ignore"):
        corr_matrix = np.clip(products / np.sqrt(squares) / np.sqrt(squares.T), -1, 1)
    return small_table(
        df.sparkSession,
        (
            (a, b, int(count[i, j]), corr_matrix[i, j])
            for (i, a), (j, b) in combinations(enumerate(variables), 2)
        ),
        "variable_a string, variable_b string, pair_count bigint, correlation double",
    )


def _zero_rounding_noise(
    count: np.ndarray, mean: np.ndarray, squares: np.ndarray, products: np.ndarray
) -> Moments:
    stddev = np.sqrt(squares.diagonal() / np.maximum(count.diagonal(), 1))
    magnitude = (np.abs(mean.diagonal()) + stddev)[:, None]
    has_variance = squares > count * (_NOISE_TOLERANCE * magnitude) ** 2
    return Moments(
        count, mean, squares * has_variance, products * (has_variance & has_variance.T)
    )


def _empty_moments(num_variables: int) -> Arrays:
    return tuple(np.zeros((4, num_variables, num_variables)))


def _block_moments(values: np.ndarray) -> Arrays:
    if not len(values):
        return _empty_moments(values.shape[1])
    present = ~np.isnan(values)
    median_index = np.maximum(present.sum(axis=0) - 1, 0) // 2
    median = np.nan_to_num(
        np.sort(values, axis=0)[median_index, np.arange(len(median_index))]
    )
    shifted = np.where(present, values - median, 0.0)
    present = present.astype(float)

    count = present.T @ present
    sums = shifted.T @ present
    raw_squares = (shifted**2).T @ present
    mean = sums / np.maximum(count, 1)
    squares = raw_squares - sums * mean
    squares[squares <= _NOISE_TOLERANCE * raw_squares] = 0.0
    return count, mean + median[:, None], squares, shifted.T @ shifted - sums * mean.T


def _merge_moments(a: Arrays, b: Arrays) -> Arrays:
    a, b = Moments(*a), Moments(*b)
    count = a.count + b.count
    b_fraction = b.count / np.maximum(count, 1)
    delta = b.mean - a.mean
    weight = a.count * b_fraction
    return (
        count,
        a.mean + delta * b_fraction,
        a.squares + b.squares + weight * delta**2,
        a.products + b.products + weight * delta * delta.T,
    )
