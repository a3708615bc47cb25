"""Row numbers, ranks and running sums over tables or groups of any size.

A window over a whole table, or over a heavily skewed group, runs in one task. These operators
range-partition the rows instead. Each partition is numbered independently, then offset by the
totals of the preceding partitions. The partitions are materialized first, because Spark resamples
range boundaries whenever a sort is recomputed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    rank,
    spark_partition_id,
    when,
)

from tallyforge.operators.joins import null_safe_group_join
from tallyforge.sources.workspace import materialize

SortOrder = Sequence[Column | str]

_PARTITION_ID_COL = "_slice"
# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def with_row_number(df: DataFrame, order_by: SortOrder, output_col: str) -> DataFrame:
    """Add a global 1-based row number in the given order. Tied rows get consecutive numbers."""
    # Break ties by source partition so that a long run of equal rows can span several partitions.
    sorted_df = df.withColumn("_origin", spark_partition_id()).orderBy(
        *order_by, "_origin"
    )
    local_row_number = monotonically_increasing_id() % (1 << _ROW_BITS) + 1
    partitioned_df = _materialize_with_partition_id(
        sorted_df.drop("_origin").withColumn(output_col, local_row_number)
    )
    offset_df = _with_partition_offsets(partitioned_df, (), {"rows": lit(1)})
    return offset_df.select(
        *df.columns, (col("_before_rows") + col(output_col)).alias(output_col)
    )


def with_rank(
    df: DataFrame, order_by: SortOrder, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's rank within its group: 1 plus the number of rows that sort strictly earlier.

    Tied rows go to the same task, so use this on aggregated or otherwise distinct rows.
    """
    offset_df = _with_partition_offsets(
        _materialize_with_partition_id(df.orderBy(*by, *order_by)), by, {"rows": lit(1)}
    )
    local_rank = rank().over(
        Window.partitionBy(_PARTITION_ID_COL, *by).orderBy(*order_by)
    )
    return offset_df.select(
        *df.columns, (col("_before_rows") + local_rank).alias(output_col)
    )


def with_running_sums(
    df: DataFrame,
    order_by: SortOrder,
    count_columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """For each count column x, add running_x (including the current row) and the group's total_x.

    `order_by` must be unique within each group.
    """
    partitioned_df = _materialize_with_partition_id(df.orderBy(*by, *order_by))
    offset_df = _with_partition_offsets(
        partitioned_df, by, {name: col(name) for name in count_columns}
    )
    partition_window = Window.partitionBy(_PARTITION_ID_COL, *by)
    running_window = partition_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sums = []
    for name in count_columns:
        before = col(f"_before_{name}")
        after = col(f"_after_{name}")
        sums.append(
            (before + F.sum(name).over(running_window)).alias(f"running_{name}")
        )
        sums.append(
            (before + F.sum(name).over(partition_window) + after).alias(f"total_{name}")
        )
    return offset_df.select(*df.columns, *sums)


def with_ntile(
    df: DataFrame, order_by: SortOrder, num_buckets: int, output_col: str
) -> DataFrame:
    """Assign the ordered rows to buckets 1 to `num_buckets`.

    Bucket sizes differ by at most one row, with the larger buckets first.
    """
    numbered_df = with_row_number(df, order_by, output_col)
    bucket_size, num_large_buckets = divmod(numbered_df.count(), num_buckets)
    large_bucket_index = expr(f"({output_col} - 1) div {bucket_size + 1}")
    small_bucket_index = expr(
        f"({output_col} - 1 - {num_large_buckets}) div {max(bucket_size, 1)}"
    )
    bucket = (
        when(large_bucket_index < num_large_buckets, large_bucket_index).otherwise(
            small_bucket_index
        )
        + 1
    )
    return numbered_df.withColumn(output_col, bucket.cast("int"))


def top_rows(
    df: DataFrame, order_by: SortOrder, limit: int, output_col: str
) -> DataFrame:
    """Return the top `limit` rows, numbered from 1. Each task emits only its local top rows."""
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))


def top_rows_per_group(
    df: DataFrame, by: Sequence[str], order_by: SortOrder, limit: int, output_col: str
) -> DataFrame:
    """Return the top `limit` rows of each group, numbered from 1.

    Spark also applies the limit before the shuffle, so skewed groups are pruned on the map side.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= limit)


def _materialize_with_partition_id(sorted_df: DataFrame) -> DataFrame:
    return materialize(sorted_df.withColumn(_PARTITION_ID_COL, spark_partition_id()))


def _with_partition_offsets(
    partitioned_df: DataFrame, by: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Add _before_x and _after_x: the group's sum of measure x in earlier and later partitions."""
    preceding_window = Window.partitionBy(*by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    windows = {
        "_before": preceding_window.orderBy(_PARTITION_ID_COL),
        "_after": preceding_window.orderBy(desc(_PARTITION_ID_COL)),
    }
    zero = lit(0).cast("long")
    if len(partitioned_df.inputFiles()) <= 1:
        return partitioned_df.withColumns(
            {f"{prefix}_{name}": zero for prefix in windows for name in measures}
        )

    # These windows have one row per partition, so the shuffle partition count bounds their size.
    partition_offsets = partitioned_df.groupBy(_PARTITION_ID_COL, *by).agg(
        *(
            coalesce(F.sum(F.sum(measure)).over(window), zero).alias(f"{prefix}_{name}")
            for prefix, window in windows.items()
            for name, measure in measures.items()
        )
    )
    if not by:
        return partitioned_df.join(broadcast(partition_offsets), _PARTITION_ID_COL)
    return null_safe_group_join(
        partitioned_df, partition_offsets, [_PARTITION_ID_COL, *by]
    )
