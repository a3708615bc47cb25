"""Fitted additive regression models: feature preprocessing, scoring and persistence."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    lit,
    map_from_arrays,
    stddev_samp,
    struct,
    try_element_at,
    when,
)

from tallyforge.background import background
from tallyforge.functions.sql import array_literal
from tallyforge.functions.statistics import has_variation
from tallyforge.models.design import Levels, level_term_name
from tallyforge.models.fit import RegressionFit
from tallyforge.operators.joins import lookup_join
from tallyforge.operators.ordering import top_rows_per_group
from tallyforge.operators.reshape import unpivot_text
from tallyforge.sources.reports import Report
from tallyforge.sources.tables import small_table
from tallyforge.sources.workspace import materialize_compact

_MODEL_SCHEMA = """intercept double, cutoff double, weights array<double>,
    measures array<struct<name: string, fill: double, centre: double, scale: double>>,
    categories array<struct<name: string, levels: bigint, fill: double>>"""
_EFFECTS_SCHEMA = "column_name string, level string, training_rows bigint, effect double, std_error double"
# A categorical feature with more levels than this is high-cardinality ("wide"): its levels are
# joined rather than collected to the driver.
MAX_NARROW_LEVELS = 64


class NumericFeature(NamedTuple):
    """A numeric feature, transformed as (value - centre) / scale with nulls imputed as `fill`."""

    name: str
    fill: float
    centre: float
    scale: float

    def term(self) -> Column:
        """Return the imputed and scaled column expression."""
        return (coalesce(self.name, lit(self.fill)) - self.centre) / self.scale


class CategoricalFeature(NamedTuple):
    """A categorical feature. Null and unseen levels get the default effect `fill`."""

    name: str
    levels: int
    fill: float


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept, a weight per numeric feature, and a table of effects per training level."""

    intercept: float
    cutoff: float | None
    weights: list[float]
    measures: list[NumericFeature]
    categories: list[CategoricalFeature]
    effects: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, report_path: str) -> "AdditiveModel":
        """Load a model that was saved to a report by `store`."""
        row = spark.read.schema(_MODEL_SCHEMA).parquet(f"{report_path}/model").first()
        return cls(
            *row[:3],
            [NumericFeature(*feature) for feature in row.measures],
            [CategoricalFeature(*feature) for feature in row.categories],
            spark.read.schema(_EFFECTS_SCHEMA).parquet(f"{report_path}/model_levels"),
        )

    def store(self, report: Report) -> None:
        """Add the `model` and `model_levels` tables to a report."""
        row = self.intercept, self.cutoff, self.weights, self.measures, self.categories
        report.add(
            "model", small_table, self.effects.sparkSession, [row], _MODEL_SCHEMA
        )
        report.add("model_levels", lambda: self.effects)

    @property
    def inputs(self) -> list[str]:
        """The input columns required for scoring."""
        return [feature.name for feature in (*self.measures, *self.categories)]

    def score(self, df: DataFrame) -> DataFrame:
        """Add a non-null `score`, and flag rows with only known levels as `familiar`."""
        score = sum(
            (
                feature.term() * w
                for feature, w in zip(self.measures, self.weights)
                if w
            ),
            lit(0.0),
        )
        joined_df, all_known = df, lit(True)
        narrow_cols = [
            feature.name
            for feature in self.categories
            if feature.levels <= MAX_NARROW_LEVELS
        ]
        narrow_effects = self.effects.filter(
            col("column_name").isin(narrow_cols)
        ).collect()
        for i, (name, _, fill) in enumerate(self.categories):
            level = col(name).cast("string")
            if name in narrow_cols:
                effect_map = {
                    row.level: row.effect
                    for row in narrow_effects
                    if row.column_name == name
                }
                map_arrays = array_literal(effect_map, "string"), array_literal(
                    effect_map.values(), "double"
                )
                effect = try_element_at(map_from_arrays(*map_arrays), level)
            else:
                lookup_df = self.effects.filter(col("column_name") == name).select(
                    "level", "effect"
                )
                join_key = f"_level_{i}"
                effect = col(f"_effect_{i}")
                lookup_df = lookup_df.toDF(join_key, f"_effect_{i}")
                joined_df = lookup_join(
                    joined_df.withColumn(join_key, level), lookup_df, [join_key], "left"
                )
            score = score + coalesce(effect, lit(fill))
            all_known = all_known & effect.isNotNull()
        output_cols = (score + self.intercept).alias("score"), all_known.alias(
            "familiar"
        )
        return joined_df.select(*df.columns, *output_cols)


@dataclass(frozen=True)
class Inputs:
    """Feature statistics from the training data: numeric scaling and the most frequent levels.

    Every level gets an effect, regardless of its frequency or the feature's cardinality.
    """

    measures: list[NumericFeature]
    levels: Levels
    level_rows: dict[
        str, dict[str, int]
    ]  # row count per level; top levels only for wide features

    @classmethod
    def of(
        cls,
        train: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        standardise: bool = True,
        baselines: bool = True,
        few_levels: int = MAX_NARROW_LEVELS,
    ) -> "Inputs":
        """Compute feature statistics from training data with non-null categorical columns.

        With `baselines`, each categorical feature uses its most frequent level as the baseline.
        Features with more than `few_levels` levels are treated as wide, which affects how the fit
        is computed but not its predictions.
        """
        with background(train.sparkSession) as submit:
            counts_future = submit(
                _count_top_levels, train, categorical_cols, few_levels + 1
            )
            numeric_features = _fit_numeric_features(train, numeric_cols, standardise)
        counts = counts_future.result()
        listed = {}
        wide = {}
        for name, level_counts in counts.items():
            ordered_levels = list(level_counts) if baselines else [None, *level_counts]
            if len(level_counts) > few_levels:
                wide[name] = ordered_levels[0]
            else:
                listed[name] = ordered_levels
        return cls(numeric_features, Levels(listed, wide), counts)

    @property
    def terms(self) -> dict[str, Column]:
        """The column expression for each numeric feature, keyed by name."""
        return {feature.name: feature.term() for feature in self.measures}

    def model(self, spark: SparkSession, fit: RegressionFit) -> AdditiveModel:
        """Build a model from a fit on these features. Terms dropped by the fit have zero effect.

        Unseen levels get the mean effect over the training rows. Without baselines they get zero,
        which is what regularisation would assign to a level with no rows.
        """
        intercept, *slopes = fit.estimates.tolist()
        slope_stats = zip(slopes, fit.std_errors[1:].tolist())
        estimates = defaultdict(lambda: (0.0, None), zip(fit.terms, slope_stats))
        records_by_column = {
            name: [
                (name, level, count, *estimates[level_term_name(name, level)])
                for level, count in self.level_rows[name].items()
            ]
            for name in (*self.levels.listed, *self.levels.wide)
        }
        effects_df = small_table(
            spark, chain(*records_by_column.values()), _EFFECTS_SCHEMA
        )
        if fit.effects is None:
            totals = {
                name: (
                    len(records),
                    sum(count * effect for *_, count, effect, _ in records),
                )
                for name, records in records_by_column.items()
            }
        else:
            effects_df, totals = _with_wide_levels(effects_df, fit.effects)
        row_weight = self.levels.has_baselines / max(fit.rows, 1)
        return AdditiveModel(
            intercept=intercept if fit.rows else 0.0,
            cutoff=None,
            weights=[estimates[feature.name][0] for feature in self.measures],
            measures=self.measures,
            categories=[
                CategoricalFeature(name, n, total * row_weight)
                for name, (n, total) in totals.items()
            ],
            effects=effects_df,
        )


def _with_wide_levels(
    top_levels_df: DataFrame, wide_df: DataFrame
) -> tuple[DataFrame, dict[str, tuple]]:
    """Merge in the effects of wide features, keeping one row per level.

    Also return each feature's cardinality and its sum of effects over the training rows.
    """
    grouped = top_levels_df.union(wide_df).groupBy("column_name", "level")
    merged_df = grouped.agg(F.max("training_rows"), F.sum("effect"), F.max("std_error"))
    effects_df = materialize_compact(merged_df.toDF(*top_levels_df.columns))
    totals = struct(F.count("*"), F.sum(col("training_rows") * col("effect")))
    return effects_df, dict(
        sorted(effects_df.groupBy("column_name").agg(totals).collect())
    )


def _fit_numeric_features(
    train: DataFrame, names: Sequence[str], standardise: bool
) -> list[NumericFeature]:
    def build_stats_expr(column: Column) -> Column:
        mean = coalesce(avg(column), lit(0.0))
        stddev = when(has_variation(column), stddev_samp(column)).otherwise(1.0)
        return array(mean, *((mean, stddev) if standardise else (lit(0.0), lit(1.0))))

    stats_row = (
        train.agg(*(build_stats_expr(col(name)) for name in names)).first()
        if names
        else []
    )
    return [NumericFeature(name, *stats) for name, stats in zip(names, stats_row)]


def _count_top_levels(
    train: DataFrame, names: Sequence[str], most: int
) -> dict[str, dict[str, int]]:
    """Return row counts for the top `most` levels of each column, most frequent first."""
    counts: dict[str, dict[str, int]] = {name: {} for name in names}
    if names:
        counts_df = (
            unpivot_text(train, names, name="column")
            .dropna()
            .groupBy("column", "value")
            .count()
        )
        top_levels_df = top_rows_per_group(
            counts_df, ["column"], [desc("count"), "value"], most, "place"
        )
        for name, level, count, _ in sorted(
            top_levels_df.collect(), key=lambda row: row.place
        ):
            counts[name][level] = count
    return counts
