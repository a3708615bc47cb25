"""Deterministic sampling and train/test splits.

Selection is based on a hash of the row id and a seed, so results are stable across task retries,
reruns, and changes to row order or file layout.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tallyforge.operators.joins import null_safe_group_join

# Sampling splits each group into 2 ** 12 buckets by random key and sorts each separately.
_RANGE_BITS = 12


def random_key(id_col: str, seed: int) -> Column:
    """Hash the row id and seed to a pseudo-random 64-bit integer."""
    return xxhash64(lit(seed), id_col)


def assign_train_test(id_col: str, train_fraction: float, seed: int) -> Column:
    """Label each row 'train' with probability `train_fraction`, otherwise 'test'."""
    uniform = shiftrightunsigned(random_key(id_col, seed), 11) / 2.0**53
    return when(uniform < train_fraction, "train").otherwise("test")


def exact_stratified_sample(
    df: DataFrame, by: Sequence[str], id_col: str, share: float, seed: int
) -> DataFrame:
    """Sample exactly floor(n * share) rows from each group of n, taking the lowest random keys.

    The keys are uniform, so their leading bits split even a skewed group into balanced buckets.
    The bucket counts determine how many rows to take from each bucket.
    """
    fraction = Fraction(str(share))
    keyed = df.withColumn("_lot", random_key(id_col, seed))
    keyed = keyed.withColumn("_range", shiftright("_lot", 64 - _RANGE_BITS))

    group_window = Window.partitionBy(*by)
    buckets = keyed.groupBy(*by, "_range").agg(count("*").alias("_rows"))
    buckets = buckets.withColumn("_total", F.sum("_rows").over(group_window))
    sample_size = expr(f"_total * {fraction.numerator} div {fraction.denominator}")
    preceding_rows = F.sum("_rows").over(group_window.orderBy("_range")) - col("_rows")
    quotas = buckets.select(
        *by, "_range", (sample_size - preceding_rows).alias("_quota")
    ).filter("_quota > 0")

    rank_in_bucket = row_number().over(
        Window.partitionBy(*by, "_range").orderBy("_lot", id_col)
    )
    return (
        null_safe_group_join(keyed, quotas, [*by, "_range"])
        .withColumn("_place", rank_in_bucket)
        .filter("_place <= _quota")
        .select(*df.columns)
    )
