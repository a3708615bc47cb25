"""Gaussian kernel width estimation from pairwise distances between rows.

A kernel discriminates best when sigma times the squared distance is near 1. Any sigma between the
reciprocals of the 0.1 and 0.9 quantiles of that distance works well (Caputo et al., 2002). This
avoids a grid search and makes a classifier invariant to the scale of its inputs.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod

from tallyforge.operators.blocks import as_numpy
from tallyforge.operators.quantiles import exact_quantiles
from tallyforge.operators.sampling import random_key

QUANTILES = (0.1, 0.9)
# Rows go into circular buckets of about RING_ROWS; each row is paired with the next PAIRS_PER_ROW.
RING_ROWS = 1024
PAIRS_PER_ROW = 32


class KernelWidth(NamedTuple):
    """Lower and upper quantiles of the squared pairwise distances."""

    low_distance: float
    high_distance: float

    @property
    def sigma(self) -> float:
        """The midpoint between the reciprocals of the two quantiles."""
        return (1 / self.low_distance + 1 / self.high_distance) / 2


def estimate_width(
    df: DataFrame, inputs: str, identifier: str, unit: float = 1.0, seed: int = 2
) -> KernelWidth | None:
    """Estimate the kernel width for the array column `inputs`, as if divided by `unit`.

    Returns None if no sampled pair of rows differs.
    """
    distances_df = sample_pairwise_distances(df, inputs, identifier, seed)
    low, high = exact_quantiles(distances_df, "distance", QUANTILES, col("pairs"))
    return low and KernelWidth(low / unit**2, high / unit**2)


def sample_pairwise_distances(
    df: DataFrame, inputs: str, identifier: str, seed: int
) -> DataFrame:
    """Sample row pairs and return nonzero squared `distance` values with their `pairs` counts.

    Every pair is equally likely and every row appears in the same number of pairs, so this
    approximates the all-pairs distribution much better than sampling rows. The cost is linear in
    the row count. Random keys are derived from the identifiers, so duplicate rows are spread across
    buckets and results are reproducible.
    """

    def compute_bucket_distances(bucket: pa.Table) -> pa.Table:
        rows = as_numpy(bucket.sort_by("lot")["inputs"].combine_chunks()).astype(float)
        offsets = range(1, min(PAIRS_PER_ROW + 1, len(rows)))
        diffs = (rows - np.roll(rows, offset, axis=0) for offset in offsets)
        sq_dist = np.array([np.vecdot(diff, diff) for diff in diffs])
        return pa.table(
            np.unique(sq_dist[sq_dist > 0], return_counts=True), ["distance", "pairs"]
        )

    keyed_df = df.select(
        col(inputs).alias("inputs"), random_key(identifier, seed).alias("lot")
    )
    num_buckets = max(math.ceil(df.count() / RING_ROWS), 1)
    bucketed_df = keyed_df.withColumn("ring", pmod("lot", lit(num_buckets)))
    return bucketed_df.groupBy("ring").applyInArrow(
        compute_bucket_distances, "distance double, pairs long"
    )
