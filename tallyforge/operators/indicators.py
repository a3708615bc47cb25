"""One-hot and dummy encoding for categorical columns of any cardinality.

Levels and their positions are kept in a lookup table. Rows are joined to it to get a sparse
encoding (the positions of their ones), from which the array, long and wide formats are derived.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_position,
    array_repeat,
    col,
    collect_set,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from tallyforge.functions.sql import array_literal
from tallyforge.operators.joins import lookup_join, with_group_aggregates
from tallyforge.operators.ordering import with_row_number
from tallyforge.operators.reshape import unpivot_text
from tallyforge.sources.workspace import materialize

# Maximum indicator columns per table. Spark and Parquet perform poorly on much wider tables.
TABLE_WIDTH = 1000


@dataclass(frozen=True)
class Indicators:
    """An encoding of categorical `columns` as `width` binary indicators.

    `positions` holds each indicator's 1-based `position`, `column_name`, `level` and `feature`
    name. Column order is preserved. Non-null levels are sorted numerically for integer columns,
    otherwise as strings by code point.
    """

    columns: Sequence[str]
    positions: DataFrame
    width: int

    @classmethod
    def one_hot(cls, df: DataFrame, columns: Sequence[str]) -> "Indicators":
        """Fit a one-hot encoding with an indicator named column=level for every level."""
        return cls._numbered(_levels(df, columns), columns)

    @classmethod
    def dummies(cls, df: DataFrame, columns: Sequence[str]) -> "Indicators":
        """Fit a dummy encoding, dropping one reference level per column.

        Constant columns get no indicator. Binary columns get one for the first level, named after
        the column. Other columns get one for every level except the first.
        """
        aggregates = F.count("*").alias("levels"), F.min("order").alias("first")
        levels_df = with_group_aggregates(
            materialize(_levels(df, columns)), ["column_name"], *aggregates
        )
        feature = when(col("levels") == 2, col("column_name")).otherwise(col("feature"))
        retained_levels = levels_df.filter(
            (col("order") == col("first")) == (col("levels") == 2)
        )
        return cls._numbered(retained_levels.withColumn("feature", feature), columns)

    @classmethod
    def _numbered(cls, levels_df: DataFrame, columns: Sequence[str]) -> "Indicators":
        numbered_df = with_row_number(levels_df, ["order"], "position")
        positions = materialize(
            numbered_df.select(
                col("position").cast("int"), "column_name", "level", "feature"
            )
        )
        return cls(columns, positions, positions.count())

    def ones(self, df: DataFrame, identifier: str) -> DataFrame:
        """Return one row per identifier, with its sorted active indicator positions in `ones`."""
        unpivoted_df = unpivot_text(df, self.columns, [identifier], "column_name")
        lookup = self.positions.selectExpr("column_name", "level AS value", "position")
        joined_df = lookup_join(unpivoted_df, lookup, ["column_name", "value"], "left")
        return joined_df.groupBy(identifier).agg(
            sort_array(collect_set("position")).alias("ones")
        )

    def flags(self) -> Column:
        """Return an expression that expands the sparse `ones` column into a dense 0/1 array."""
        active_positions = col("ones")

        def zeros(count: Column) -> Column:
            return array_repeat(lit(0), count)

        def build_segment(position: Column, index: Column) -> Column:
            return array_append(
                zeros(position - zeroifnull(get(active_positions, index - 1)) - 1), 1
            )

        trailing_zeros = zeros(self.width - zeroifnull(array_max(active_positions)))
        return concat(
            flatten(transform(active_positions, build_segment)), trailing_zeros
        )

    def long_form(self, sparse_df: DataFrame) -> DataFrame:
        """Return one row per identifier and `feature`, with its 0/1 `flag`."""
        flags_df = sparse_df.select(
            "*", posexplode(self.flags()).alias("position", "flag")
        )
        feature_names = self.positions.selectExpr("position - 1 AS position", "feature")
        return lookup_join(flags_df, feature_names, ["position"]).select(
            sparse_df.columns[0], "feature", "flag"
        )

    def wide_form(self, sparse_df: DataFrame) -> Iterator[DataFrame]:
        """Yield DataFrames with the identifier and up to `TABLE_WIDTH` indicator columns each.

        Names that differ only in case are suffixed with #2, #3, ... to avoid collisions.
        """
        for start in range(1, max(self.width, 1) + 1, TABLE_WIDTH):
            batch_df = self.positions.filter(
                col("position").between(start, start + TABLE_WIDTH - 1)
            )
            name_counts: Counter[str] = Counter()
            column_exprs = {sparse_df.columns[0]: sparse_df.columns[0]}
            for position, name in sorted(
                batch_df.select("position", "feature").collect()
            ):
                name_counts[name.lower()] += 1
                suffix = (
                    f"#{name_counts[name.lower()]}"
                    if name_counts[name.lower()] > 1
                    else ""
                )
                column_exprs[name + suffix] = f"int(array_contains(ones, {position}))"
            yield sparse_df.selectExpr(*column_exprs.values()).toDF(*column_exprs)


def _levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    if missing_columns := [column for column in columns if column not in df.columns]:
        raise ValueError(
            f"Cannot encode columns that the table lacks: {', '.join(missing_columns)}"
        )
    integer_columns = [
        name for name in columns if isinstance(df.schema[name].dataType, IntegralType)
    ]
    column = col("column_name")
    level = col("value")
    sort_key = struct(
        array_position(array_literal(columns, "string"), column).alias("column"),
        when(column.isin(integer_columns), level.try_cast("long")).alias("number"),
        level,
    )
    distinct_levels = unpivot_text(df, columns, name="column_name").dropna().distinct()
    feature = concat_ws("=", column, level).alias("feature")
    return distinct_levels.select(
        column, level.alias("level"), feature, sort_key.alias("order")
    )
