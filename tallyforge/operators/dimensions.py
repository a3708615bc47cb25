"""Build dimension tables from a denormalised export that may have conflicting values per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    isnotnull,
    lit,
    struct,
    when,
)

from tallyforge.operators.joins import split_duplicate_candidates
from tallyforge.operators.reshape import unpivot_text
from tallyforge.sources.workspace import materialize


def commonest_values(df: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Return one row per non-null key with each string attribute's most frequent non-null value.

    Ties resolve to the first value in code point order. `is_disputed` flags keys with conflicting
    values for any attribute. Values are counted before grouping by key alone, so no task holds all
    the values of a hot key, as it would with Spark's built-in `mode`. Keys whose rows are all
    identical skip the unpivot and mode calculation.
    """
    string_columns = (col(name).cast("string").alias(name) for name in attributes)
    grouped = df.dropna(subset=key).groupBy(key, *string_columns)
    variants_df = materialize(grouped.agg(count("*").alias("_rows")))
    unique_df, candidates_df = split_duplicate_candidates(variants_df, key)
    consistent_df = unique_df.select(key, *attributes, lit(False).alias("is_disputed"))
    return consistent_df.unionByName(
        _resolve_attributes_by_mode(candidates_df, key, attributes)
    )


def _resolve_attributes_by_mode(
    variants_df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Compute each attribute's mode independently per key, weighting variants by `_rows`."""
    unpivoted_df = unpivot_text(variants_df, attributes, [key, "_rows"])
    counts_df = unpivoted_df.groupBy(key, "attribute", "value").agg(
        F.sum("_rows").alias("_rows")
    )

    def when_attribute(name: str, expr: Column) -> Column:
        return when((col("attribute") == name) & isnotnull("value"), expr)

    sort_key = struct(-col("_rows"), "value")
    distinct_counts = array(
        *(count(when_attribute(name, lit(1))) for name in attributes)
    )
    return counts_df.groupBy(key).agg(
        *(
            F.min(when_attribute(name, sort_key))["value"].alias(name)
            for name in attributes
        ),
        (array_max(distinct_counts) > 1).alias("is_disputed"),
    )
