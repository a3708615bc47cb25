"""Assign row numbers in source file order.

Input splits are read in any order, but each split is read sequentially. A record's row number is
therefore its position within its split plus the row count of all preceding splits. Only the
per-split counts are sorted and summed, which avoids a global sort of the records.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
)

from tallyforge.functions.sql import quoted
from tallyforge.operators.joins import lookup_join
from tallyforge.operators.ordering import with_running_sums
from tallyforge.sources.workspace import materialize

_SPLIT_COLUMNS = ["_file", "_first_byte"]


def with_record_number(df: DataFrame, output_col: str = "row_no") -> DataFrame:
    """Prepend a 1-based row number column, ordered by file path and then position in the file.

    `df` must be read directly from a file source of any format, optionally filtered. Paths are
    ordered by code point. Row numbers are independent of input splits and stable across task
    retries, so a row range or the last N rows can be selected with a simple filter.
    """
    indexed = materialize(
        df.select(
            "*",
            col("_metadata.file_path").alias("_file"),
            col("_metadata.file_block_start").alias("_first_byte"),
            monotonically_increasing_id().alias("_read_as"),
        )
    )
    splits = indexed.groupBy(_SPLIT_COLUMNS).agg(
        count("*").alias("rows"), F.min("_read_as").alias("first")
    )
    # Spark's URI-encoded paths sort differently, so decode them, without turning "+" into a space.
    path = url_decode(replace("_file", lit("+"), lit("%2B")))
    running_counts = with_running_sums(
        splits.withColumn("path", path), ["path", "_first_byte"], ["rows"]
    )
    offsets = materialize(
        running_counts.selectExpr(
            *_SPLIT_COLUMNS, "running_rows - rows + 1 - first AS _shift"
        )
    )
    row_number = (col("_read_as") + col("_shift")).alias(output_col)
    return lookup_join(indexed, offsets, _SPLIT_COLUMNS).select(
        row_number, *map(quoted, df.columns)
    )
