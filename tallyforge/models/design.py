"""Design matrices for regressions with categorical features.

Each categorical feature is carried as a single column, regardless of cardinality. Low-cardinality
features are dummy-encoded at computation time. High-cardinality ("wide") features are never
expanded: their levels are only used as grouping and join keys.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    lit,
    nullif,
    split,
    sqrt,
    when,
)

from tallyforge.functions.sql import all_not_null, array_literal
from tallyforge.operators.blocks import Arrays, Blocks
from tallyforge.operators.joins import lookup_join
from tallyforge.operators.moments import to_double_array
from tallyforge.sources.workspace import materialize_compact


def level_term_name(column: str, level: str) -> str:
    """Return the term name for a level of a categorical column."""
    return f"{column}={level}"


@dataclass(frozen=True)
class Levels:
    """The categorical features of a regression, with their levels as strings.

    `listed` maps features to all their levels, baseline first; each non-baseline level has a term.
    `wide` maps features to their baseline only. A baseline has no effect of its own. If it is None,
    every level has an effect, and a penalty is needed to resolve collinearity with the intercept.
    """

    listed: Mapping[str, Sequence[str | None]] = field(default_factory=dict)
    wide: Mapping[str, str | None] = field(default_factory=dict)

    @property
    def terms(self) -> tuple[str, ...]:
        """The term names for the non-baseline levels of the listed features."""
        listed = self.listed.items()
        return tuple(
            level_term_name(name, level)
            for name, values in listed
            for level in values[1:]
        )

    @property
    def has_baselines(self) -> bool:
        """Whether every categorical feature has a baseline level."""
        return all(
            None not in values for values in (*self.listed.values(), self.wide.values())
        )

    def without(self, wide_col: str) -> "Levels":
        """Return a copy without the given wide feature."""
        return replace(self, wide={k: v for k, v in self.wide.items() if k != wide_col})

    def spelt_out(self, values: np.ndarray, *codes: np.ndarray) -> Arrays:
        """Expand an encoded block into one matrix, with a dummy per term before the last column."""
        cardinalities = map(len, self.listed.values())
        dummies = (
            code[:, None] == np.arange(1, num_levels)
            for code, num_levels in zip(codes, cardinalities)
        )
        return (np.hstack([values[:, :-1], *dummies, values[:, -1:]]),)


def build_encoded_blocks(
    df: DataFrame, numeric_cols: Iterable[Column], levels: Levels
) -> Blocks:
    """Encode complete rows as a numeric matrix followed by each listed feature's level codes."""
    indexes = [pd.Index(values, dtype=object) for values in levels.listed.values()]

    def encode_block(values: np.ndarray, *level_arrays: np.ndarray) -> Arrays:
        codes = [
            index.get_indexer(array).astype(np.int32)
            for index, array in zip(indexes, level_arrays)
        ]
        is_complete = np.all(
            [~np.isnan(values).any(axis=1), *(code >= 0 for code in codes)], axis=0
        )
        return tuple(array[is_complete] for array in (values, *codes))

    categorical_cols = (col(name).cast("string") for name in levels.listed)
    non_null_df = df.where(all_not_null([*levels.listed, *levels.wide]))
    return Blocks.of(
        non_null_df.select(to_double_array(numeric_cols), *categorical_cols)
    ).map(encode_block)


@dataclass(frozen=True)
class SparseDesign:
    """A design matrix of complete `rows`, stored with one column per numeric or categorical input.

    `columns` holds the SQL expression for each column of the dummy-encoded matrix, target last.
    The wide features in `categories` are stored in the `keys` columns as "<feature index>:<level>",
    or null for the baseline.
    """

    rows: DataFrame
    columns: list[str]
    categories: list[str]

    @classmethod
    def of(
        cls, df: DataFrame, numeric_cols: Iterable[Column], levels: Levels
    ) -> "SparseDesign":
        """Build and materialize the design. The target must be last in `numeric_cols`."""
        exprs = {
            f"number{i}": column.cast("double") for i, column in enumerate(numeric_cols)
        }
        *columns, target = exprs
        for i, (name, values) in enumerate(levels.listed.items()):
            position = array_position(
                array_literal(values, "string"), col(name).cast("string")
            )
            exprs[f"code{i}"] = nullif(position, lit(0)) - 1
            columns += (f"double(code{i} = {code})" for code in range(1, len(values)))
        required_cols = list(exprs)
        for i, (name, baseline) in enumerate(levels.wide.items()):
            level = nullif(col(name).cast("string"), lit(baseline))
            exprs[f"level{i}"] = concat(lit(f"{i}:"), level)
        aliased_cols = (expr.alias(name) for name, expr in exprs.items())
        complete_df = (
            df.where(all_not_null(levels.wide))
            .select(*aliased_cols)
            .dropna(subset=required_cols)
        )
        return cls(
            materialize_compact(complete_df), [*columns, target], list(levels.wide)
        )

    @property
    def keys(self) -> list[str]:
        return [f"level{i}" for i in range(len(self.categories))]

    def with_effects(self, effects_df: DataFrame | None = None) -> DataFrame:
        """Left-join each key's effect from a table of `level` and `effect`, defaulting to 0."""
        df = self.rows
        effect_cols = [f"{key}_effect" for key in self.keys]
        if effects_df is None:
            return df.withColumns(dict.fromkeys(effect_cols, lit(0.0)))
        for key, effect_col in zip(self.keys, effect_cols):
            lookup_df = effects_df.select("level", "effect").toDF(key, effect_col)
            df = lookup_join(df, lookup_df, [key], "left")
        return df.fillna(0.0, effect_cols)

    def named(self, effects_df: DataFrame, variance: Column) -> DataFrame:
        """Convert a table of `level`, `rows` and `effect` to the schema of a fit's effects.

        `variance` is only valid for a single wide feature. With several, `std_error` is null.
        """
        feature_index, level = (split("level", ":", 2)[part] for part in (0, 1))
        return effects_df.select(
            array_literal(self.categories, "string")[feature_index.cast("int")].alias(
                "column_name"
            ),
            level.alias("level"),
            col("rows").alias("training_rows"),
            "effect",
            when(lit(len(self.categories) == 1), sqrt(variance)).alias("std_error"),
        )
