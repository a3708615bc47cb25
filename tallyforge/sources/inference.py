"""Infer the types of string columns from a full scan.

Each value has a set of compatible types, and a column's candidates are the intersection of those
sets. Intersection is associative and commutative, so tasks, files and whole batches each reduce to
one mergeable row of statistics per column. There is no sampling, so a value in the last file
cannot be lost to a type inferred from the first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    coalesce,
    col,
    length,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from tallyforge.functions.sql import quoted

# Reject leading zeros: they indicate a code (e.g. a postal code) and a numeric cast would drop them.
_INTEGER_PATTERN = "(?:0|[1-9][0-9]*+)"
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
# Regex for each type, in order of precedence. A column gets the first compatible type.
TYPE_PATTERNS = {
    "bigint": f"[+-]?{_INTEGER_PATTERN}",
    "double": rf"[+-]?(?:{_INTEGER_PATTERN}(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    "boolean": "(?i:true|false)",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN
    + r"(?:[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?)?",
}
NUMERIC_TYPES = ("bigint", "double")
ALL_TYPES = tuple(TYPE_PATTERNS)

_TYPE_BITS = {dtype: 1 << position for position, dtype in enumerate(TYPE_PATTERNS)}


def compute_type_stats(
    df: DataFrame, candidate_types: Sequence[str] = NUMERIC_TYPES
) -> DataFrame:
    """Compute type statistics for each column of an all-string table, keyed by 1-based `column_no`.

    Returns a bitmask of compatible `candidate_types` (`admitted`), `row_count`, `null_values`,
    numeric `min_value` and `max_value`, and total `text_length`. An empty input yields no rows.
    """
    cells = df.select(
        posexplode(array(*map(quoted, df.columns))).alias("place", "text")
    )
    text = col("text")
    number = col("text").try_cast("double")
    bits = (
        when(_matches_type(text, dtype), _TYPE_BITS[dtype]).otherwise(0)
        for dtype in candidate_types
    )
    type_mask = sum(bits, lit(0))
    is_numeric = (
        col("admitted").bitwiseAND(sum(map(_TYPE_BITS.get, NUMERIC_TYPES))) != 0
    )
    cell_stats = cells.withColumn("admitted", when(text.isNotNull(), type_mask)).select(
        (col("place") + 1).alias("column_no"),
        "admitted",
        lit(1).alias("row_count"),
        text.isNull().cast("int").alias("null_values"),
        *(when(is_numeric, number).alias(name) for name in ("min_value", "max_value")),
        zeroifnull(length(text)).alias("text_length"),
    )
    return merge_type_stats(cell_stats)


def merge_type_stats(partial_stats: DataFrame) -> DataFrame:
    """Merge partial type statistics into one row per column."""
    return partial_stats.groupBy("column_no").agg(
        bit_and("admitted").alias("admitted"),
        F.sum("row_count").alias("row_count"),
        F.sum("null_values").alias("null_values"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.sum("text_length").alias("text_length"),
    )


def inferred_type() -> Column:
    """Infer the type from a statistics row, or 'string' if none matches or all values are null."""
    candidates = (
        when(col("admitted").bitwiseAND(bit) != 0, dtype)
        for dtype, bit in _TYPE_BITS.items()
    )
    return coalesce(*candidates, lit("string"))


def _matches_type(text: Column, dtype: str) -> Column:
    """Check that `text` matches the pattern for `dtype` and can be cast to it.

    The cast rejects well-formed but invalid values, such as integer overflows or 30 February.
    """
    return (
        text.rlike(rf"\A(?:{TYPE_PATTERNS[dtype]})\z")
        & text.try_cast(dtype).isNotNull()
    )
