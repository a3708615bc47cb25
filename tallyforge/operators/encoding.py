"""Encode categorical columns and scale numeric columns for use as model features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    lit,
    stddev_samp,
    when,
)

from tallyforge.functions.sql import array_literal
from tallyforge.functions.statistics import has_variation
from tallyforge.operators.joins import lookup_join
from tallyforge.operators.ordering import with_rank
from tallyforge.operators.reshape import unpivot_text
from tallyforge.sources.workspace import materialize

_FEW_VALUES = 200


def encode_binary(value: Column, one: str, zero: str) -> Column:
    """Encode `one` as 1, `zero` as 0 and any other value as null."""
    return when(value == one, 1).when(value == zero, 0)


def with_label_encoding(df: DataFrame, columns: Sequence[str], line: str) -> DataFrame:
    """Add x_code for each string column x, numbering values from 1 in order of their first `line`.

    Small sets of distinct values are inlined as array literals; larger sets are ranked and joined.
    """
    first_seen_df = (
        unpivot_text(df, columns, [line], "column")
        .groupBy("column", "value")
        .agg(F.min(line).alias("first_line"))
        .dropna()
    )
    if (
        len(head_rows := first_seen_df.orderBy("first_line").head(_FEW_VALUES + 1))
        <= _FEW_VALUES
    ):
        for column in columns:
            values = array_literal(
                (row.value for row in head_rows if row.column == column), "string"
            )
            code = array_position(values, col(column)).cast("int")
            df = df.withColumn(f"{column}_code", code)
        return df

    codes_df = materialize(
        with_rank(first_seen_df, ["first_line"], "code", by=["column"])
    )
    for column in columns:
        lookup_df = codes_df.filter(col("column") == column).select(
            col("value").alias(column), col("code").cast("int").alias(f"{column}_code")
        )
        df = lookup_join(df, lookup_df, [column], "left")
    return df


def z_scores(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Return a z-score expression for each column, using its mean and sample standard deviation.

    The statistics are computed from `df`, so scaling can be fitted on training rows and applied to
    all rows. A column that is constant in `df` yields null.
    """
    if not columns:
        return {}
    statistics = df.agg(
        *(
            when(has_variation(col(column)), array(avg(column), stddev_samp(column)))
            for column in columns
        )
    ).first()
    return {
        column: (
            (col(column) - mean_std[0]) / mean_std[1]
            if mean_std
            else lit(None).cast("double")
        )
        for column, mean_std in zip(columns, statistics)
    }
