"""Skew-resistant joins using broadcasting, salting and Bloom filters."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallyforge.functions.sql import quoted
from tallyforge.operators.sizing import can_broadcast, target_parallelism
from tallyforge.sources.workspace import materialize

# Fraction of rows sampled to detect hot keys. The join itself still uses all rows.
_SAMPLE_FRACTION = 0.01
# Keys sampled at most this many times are too rare to cause a straggler task.
_SAMPLING_NOISE_COUNT = 3
# Maximum Bloom filter size in 64-bit words, which is ample for ten million keys.
_BLOOM_FILTER_WORDS = 1 << 20


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join `rows`, whose join keys may be skewed, to a lookup table.

    The lookup is broadcast if its size allows; otherwise the hot keys are salted.
    """
    if can_broadcast(lookup):
        return rows.join(broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, how)


def salted_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left shuffle join, salting hot keys to spread their rows across tasks.

    A key is hot if its count in `rows` exceeds the average per task, so there are fewer hot keys
    than tasks. Only the lookup rows for hot keys are replicated.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A salted join is inner or left, not {how!r}")
    num_tasks = target_parallelism(rows.sparkSession)
    # Cast to string so that equal keys of different numeric types hash the same on both sides.
    key_hash = xxhash64(*(col(name).cast("string") for name in on))
    sample_counts = (
        rows.select(*on)
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(key_hash.alias("key"))
        .count()
    )
    skew_threshold = sample_counts.agg(
        greatest(F.sum("count") / num_tasks, lit(_SAMPLING_NOISE_COUNT))
    ).scalar()
    hot_hashes = [
        row.key for row in sample_counts.filter(col("count") > skew_threshold).collect()
    ]
    if not hot_hashes:
        return rows.join(lookup, list(on), how)

    num_salts = when(key_hash.isin(hot_hashes), num_tasks).otherwise(1)
    # Include the input partition ID in the salt so that exact duplicates are spread out too.
    hashable_columns = (
        quoted(name) for name, dtype in rows.dtypes if "map<" not in dtype
    )
    salted_df = rows.withColumn(
        "_salt", pmod(F.hash(spark_partition_id(), *hashable_columns), num_salts)
    )
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def bloom_prefilter(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Keep the rows that match `keys_df`, plus a few false positives, without shuffling `rows`.

    Use before an exact join or count to avoid shuffling rows that cannot match. Only a Bloom
    filter of bounded size is broadcast; very large key sets just raise the false positive rate.
    The `on` columns must have the same types on both sides.
    """
    return _apply_bloom_filter(rows, keys_df, on, "semi")


def split_duplicate_candidates(
    rows: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those with a guaranteed unique key and possible duplicates.

    Use before a step that compares rows sharing a key, so the unique rows can skip it. Rows with
    the same key, including null, always land in the same output. Only keys are shuffled, but each
    output rescans `rows`.
    """
    key_counts = rows.groupBy(key).agg(count("*").alias("_rows"))
    duplicate_keys = materialize(key_counts.filter("_rows > 1").select(key))
    return _apply_bloom_filter(rows, duplicate_keys, [key], "anti"), bloom_prefilter(
        rows, duplicate_keys, [key]
    )


def _apply_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Return the rows that pass ("semi") or fail ("anti") a Bloom filter built from `keys_df`."""
    key_hash = xxhash64(*on)
    one = lit(1).cast("long")
    bit_positions = (
        pmod(shiftright(key_hash, shift), 64).cast("int") for shift in (32, 40, 48)
    )
    bitmask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    word_index = pmod(key_hash, _BLOOM_FILTER_WORDS)
    filter_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return rows.join(broadcast(filter_df), might_contain, how)


def null_safe_group_join(
    rows: DataFrame, group_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join each row to its group's single row in `group_df`, treating null keys as equal."""
    if not can_broadcast(group_df):
        # Spark estimates an aggregate's size from its input. Materialize it to get the actual size.
        group_df = materialize(group_df)
    group_key = struct(*by).alias("_group")
    lookup = group_df.select(group_key, "*").drop(*by)
    return lookup_join(rows.select(group_key, "*"), lookup, ["_group"]).drop("_group")


def with_group_aggregates(
    df: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row.

    A window would move each group into one task; here only partial aggregates are shuffled.
    """
    return null_safe_group_join(df, df.groupBy(*by).agg(*aggregates), by)
