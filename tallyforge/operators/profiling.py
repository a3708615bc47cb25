"""Data profiling checks: row counts, nulls, duplicates, keys and constant columns."""

from collections.abc import Mapping, Sequence
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    expr,
    get,
    inline,
    least,
    lit,
    lower,
    posexplode,
    struct,
    try_divide,
    when,
)

from tallyforge.functions.sql import array_literal, quoted
from tallyforge.functions.statistics import sum_or_zero
from tallyforge.operators.ordering import top_rows_per_group
from tallyforge.operators.reshape import union_all, unpivot_text
from tallyforge.sources.tables import small_table
from tallyforge.sources.workspace import materialize

_SAMPLE_ROWS = 100


def null_counts(
    df: DataFrame, by: Sequence[str] = (), total_name: str = "*"
) -> DataFrame:
    """Count cells and nulls per group and column, with an all-column total under `total_name`."""
    null_counts_sql = ", ".join(
        f"count(*) - count({quoted(name)})" for name in df.columns
    )
    counts_df = df.groupBy(*by).agg(
        count("*").alias("_rows"), expr(f"array({null_counts_sql})").alias("_nulls")
    )
    return _build_null_summary(counts_df, df.columns, by, total_name)


def _build_null_summary(
    counts_df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    total_name: str = "*",
) -> DataFrame:
    names = array_literal([*columns, total_name], "string")
    exploded_names = posexplode(names).alias("_index", "column_name")
    is_total = col("_index") == len(columns)
    cell_count = col("_rows") * when(is_total, len(columns)).otherwise(1)
    total_nulls = aggregate("_nulls", lit(0).cast("long"), lambda acc, x: acc + x)
    null_count = when(is_total, total_nulls).otherwise(get("_nulls", "_index"))
    return counts_df.select("*", exploded_names).select(
        *by,
        "column_name",
        cell_count.alias("cells"),
        null_count.alias("null_cells"),
        try_divide(null_count, cell_count).alias("null_share"),
    )


def profile_schema(df: DataFrame) -> DataFrame:
    """Return each column's 1-based position, data type, row count and null count."""
    names, dtypes = (array_literal(values, "string") for values in zip(*df.dtypes))
    position = array_position(names, col("column_name")).cast("int")
    return (
        null_counts(df)
        .filter(position > 0)
        .select(
            position.alias("position"),
            "column_name",
            element_at(dtypes, position).alias("data_type"),
            col("cells").alias("row_count"),
            "null_cells",
        )
    )


def find_non_constant_columns(df: DataFrame) -> list[str]:
    """Return the columns with at least two distinct values, counting null as a value.

    Most columns vary within the first few rows. Only the rest are scanned in full, using min, max
    and count to avoid shuffling distinct values.
    """
    constant_columns = set()
    if candidates := find_constant_candidates(df):
        variation_checks = (
            f"min({name}) < max({name}) OR count({name}) BETWEEN 1 AND count(*) - 1"
            for name in map(quoted, candidates)
        )
        constant_columns = set(candidates).difference(
            compress(candidates, df.selectExpr(*variation_checks).first())
        )
    return [name for name in df.columns if name not in constant_columns]


def find_constant_candidates(df: DataFrame) -> list[str]:
    """Return the columns that do not vary within the first `_SAMPLE_ROWS` rows."""
    sample = df.head(_SAMPLE_ROWS)
    return [
        name
        for i, name in enumerate(df.columns)
        if not _has_distinct_values([row[i] for row in sample])
    ]


def _has_distinct_values(values: Sequence) -> bool:
    """Return whether any values differ, ignoring NaN because it is unequal even to itself."""
    non_nan_values = [value for value in values if value == value]
    return any(value != non_nan_values[0] for value in non_nan_values)


def repeated_rows(df: DataFrame, identifier: str) -> DataFrame:
    """Return a single-row summary of exact duplicate rows.

    Rows are compared by `identifier` and a 64-bit hash of all columns, so shuffled rows stay small
    regardless of table width, and hash collisions can only affect rows that share an identifier.
    """
    return _summarise_duplicates(
        df.groupBy(identifier, _row_hash(df)).agg(count("*").alias("copies"))
    )


def profile_nulls_and_duplicates(
    df: DataFrame, identifier: str
) -> tuple[DataFrame, DataFrame]:
    """Compute `null_counts` and `repeated_rows` in a single scan."""
    columns_by_index = dict(enumerate(map(quoted, df.columns)))
    null_indices_sql = ", ".join(
        f"if({name} IS NULL, '{i}', NULL)" for i, name in columns_by_index.items()
    )
    grouped = df.groupBy(
        identifier, _row_hash(df), expr(f"concat_ws(',', {null_indices_sql}) AS gaps")
    )
    null_counts_sql = ", ".join(
        f"zeroifnull(sum(copies) FILTER (WHERE find_in_set('{i}', gaps) > 0))"
        for i in columns_by_index
    )
    row_counts = grouped.agg(count("*").alias("copies"))
    summary_df = materialize(
        _summarise_duplicates(row_counts, expr(f"array({null_counts_sql}) AS _nulls"))
    )
    counts_df = summary_df.withColumnRenamed("total_rows", "_rows")
    return _build_null_summary(counts_df, df.columns), summary_df.drop("_nulls")


def _row_hash(df: DataFrame) -> Column:
    hash_inputs = ", ".join(
        f"{name}, {name} IS NULL" for name in map(quoted, df.columns)
    )
    return expr(f"xxhash64({hash_inputs})")


def _summarise_duplicates(
    row_counts: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    return row_counts.agg(
        sum_or_zero("copies").alias("total_rows"),
        count("*").alias("distinct_rows"),
        sum_or_zero(col("copies") - 1).alias("repeated_rows"),
        count_if(col("copies") > 1).alias("repeated_groups"),
        coalesce(F.max("copies"), lit(0)).alias("max_copies"),
        *extra_aggregates,
    )


def repeated_keys(df: DataFrame, columns: Sequence[str], line: str) -> DataFrame:
    """Find duplicate values (including null) in each of `columns`, with their first two lines."""
    key_columns = ["key_column", "key_value"]
    unpivoted_df = df.unpivot(line, list(columns), *key_columns)
    key_counts = unpivoted_df.groupBy(*key_columns).agg(
        count("*").alias("occurrences"), F.min(line).alias("first_line")
    )
    second_occurrences = (
        top_rows_per_group(unpivoted_df, key_columns, [line], 2, "place")
        .filter(col("place") == 2)
        .select(struct(*key_columns).alias("key"), col(line).alias("first_repeat_line"))
    )
    duplicate_keys = key_counts.filter(col("occurrences") > 1).withColumn(
        "key", struct(*key_columns)
    )
    return duplicate_keys.join(second_occurrences, "key").drop("key")


def candidate_keys(df: DataFrame) -> DataFrame:
    """Check whether each column is non-null and unique, both as stored and ignoring case."""
    lowercase_counts = (
        unpivot_text(df, df.columns, name="column_name")
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name", lower("value").alias("folded"))
        .agg(F.sum("count").alias("rows"), count("value").alias("spellings"))
    )
    all_columns_df = small_table(df.sparkSession, zip(df.columns), "column_name string")
    row_count = sum_or_zero("rows")
    distinct_count = sum_or_zero("spellings")
    distinct_lowercase_count = count("folded")
    return (
        lowercase_counts.unionByName(all_columns_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            sum_or_zero(when(col("folded").isNull(), col("rows"))).alias("null_values"),
            distinct_count.alias("distinct_values"),
            distinct_lowercase_count.alias("distinct_folded"),
            (distinct_count == row_count).alias("is_key"),
            (distinct_lowercase_count == row_count).alias("is_folded_key"),
        )
    )


def count_key_occurrences(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return one row per key found in any table, with a row count column for each table."""
    tagged_df = union_all(
        df.select(key, lit(name).alias("_side")) for name, df in tables.items()
    )
    return tagged_df.groupBy(key).agg(
        *(count_if(col("_side") == name).alias(name) for name in tables)
    )


def reconcile_keys(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Count each table's rows, distinct keys, and keys missing from at least one other table."""
    has_key = col(key).isNotNull()
    is_unmatched = has_key & (least(*tables) == 0)

    def summarise_table(name: str) -> Column:
        row_count = col(name)
        return struct(
            lit(name).alias("side"),
            sum_or_zero(row_count).alias("total_rows"),
            sum_or_zero(when(~has_key, row_count)).alias("null_key_rows"),
            count_if(has_key & (row_count > 0)).alias("distinct_keys"),
            count_if(is_unmatched & (row_count > 0)).alias("unmatched_keys"),
            sum_or_zero(when(is_unmatched, row_count)).alias("unmatched_rows"),
        )

    summary_df = count_key_occurrences(tables, key).agg(
        array(*map(summarise_table, tables)).alias("sides")
    )
    return summary_df.select(inline("sides"))
