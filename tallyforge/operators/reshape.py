"""Reshape DataFrames between wide and long formats."""

import functools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tallyforge.functions.sql import quoted


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return functools.reduce(DataFrame.unionByName, dfs)


def unpivot_measures(
    df: DataFrame,
    measures: Sequence[str],
    keep: Sequence[str] = (),
    name: str = "measure",
) -> DataFrame:
    """Unpivot numeric columns into rows of column name and `value`, cast to double."""
    return _unpivot_as_type("double", df, measures, keep, name)


def unpivot_text(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    name: str = "attribute",
) -> DataFrame:
    """Unpivot columns into rows of column name and `value`, cast to string."""
    return _unpivot_as_type("string", df, columns, keep, name)


def _unpivot_as_type(
    data_type: str,
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str],
    name: str,
) -> DataFrame:
    cast_exprs = (
        f"cast({column} AS {data_type}) AS {column}" for column in map(quoted, columns)
    )
    return df.selectExpr(*map(quoted, keep), *cast_exprs).unpivot(
        list(keep), None, name, "value"
    )


def unpivot_flags(df: DataFrame, keep: Sequence[str], name: str) -> DataFrame:
    """Unpivot an indicator matrix into one row per flag that is neither null nor 0."""
    flags = df.unpivot(list(keep), None, name, "_flag")
    return flags.filter(col("_flag") != 0).drop("_flag")


def crosstab_aggregates(
    column: str, values: Mapping[str, str], weight: Column | int = 1
) -> list[Column]:
    """Build one crosstab aggregate per alias in `values`, counting rows where `column` matches.

    Pass the count column as `weight` when the input is already aggregated.
    """
    return [
        coalesce(F.sum(when(col(column) == value, weight)), lit(0)).alias(name)
        for name, value in values.items()
    ]
