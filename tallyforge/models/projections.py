"""Fixed-effect absorption for wide (high-cardinality) categories, keeping levels in DataFrames.

Each regression column is regressed on the levels alone. The residual cross products define a small
ordinary regression with the same slopes as the full one (Frisch and Waugh, 1933).

With one category, the fitted values are the level means. With several, the means depend on each
other, so they are solved alternately: exactly for the widest category, then for the others on the
residuals. Conjugate gradients accelerate these alternating projections so that few iterations are
needed (Correia, "A Feasible Estimator for Linear Models with Multi-Way Fixed Effects", 2016). Each
iteration takes two joins against the co-occurring level pairs and does not rescan the input.
"""

import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import permutations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    broadcast,
    col,
    count,
    lit,
    substring_index,
    transform,
    zip_with,
)

from tallyforge.functions.sql import array_literal, double_literal
from tallyforge.models.fit import ConvergenceWarning
from tallyforge.operators.blocks import Arrays, Blocks, as_numpy
from tallyforge.operators.joins import lookup_join, salted_join
from tallyforge.operators.sizing import can_broadcast
from tallyforge.sources.workspace import materialize_compact, release

# This fraction of a column's sum of squares is rounding error that more iterations cannot remove.
_NOISE_TOLERANCE = 1e-24
# Rows predicted with certainty have zero weight, but a level needs a positive weight for its mean.
_MIN_WEIGHT = 1e-100


@dataclass(frozen=True)
class SolverConfig:
    """Convergence settings for the fixed-effects solver.

    The solver stops when the residual level means fall to `tolerance` times their size after the
    first iteration. Levels connected only through long chains of rows need many iterations. A fit
    that has not converged after `max_turns` iterations is flagged and emits a warning.
    """

    tolerance: float = 1e-8
    max_turns: int = 1000


class AbsorbedEffects(NamedTuple):
    """The result of regressing columns on the levels, which have their own scratch table."""

    levels: DataFrame  # per `level`: row count (`rows`), current `effect`, fitted values (`fits`)
    explained: (
        np.ndarray
    )  # the part of the columns' cross products explained by the levels
    degrees: (
        float  # effective degrees of freedom: the level count, shrunk by any penalty
    )
    squared_effects: float
    converged: bool


def absorb_fixed_effects(
    rows: DataFrame,
    keys: Sequence[str],
    weighted_exprs: Sequence[str],
    sums_of_squares: np.ndarray,
    penalty: float = 0.0,
    precision: SolverConfig = SolverConfig(),
) -> AbsorbedEffects:
    """Regress columns on the levels by weighted least squares.

    `rows` must be non-empty, come from `SparseDesign.with_effects` and have a `weight` column.
    `weighted_exprs` holds the SQL for each column times that weight, and `sums_of_squares` each
    column's approximate weighted sum of squares. A ridge `penalty` shrinks all fitted values
    towards 0. The last column's fit is an update to the effects, so there the penalty applies to
    the updated effect.
    """
    key_structs = ", ".join(
        f"struct({key} AS level, {key}_effect AS effect)" for key in keys
    )
    sums_sql = ", ".join(f"sum({expr})" for expr in weighted_exprs)
    totals_df = (
        rows.selectExpr("*", f"inline(array({key_structs}))")
        .filter("level IS NOT NULL")
        .groupBy("level")
        .agg(
            count("*").alias("rows"),
            F.max("effect").alias("effect"),
            (F.sum("weight") + max(penalty, _MIN_WEIGHT)).alias("weight"),
            F.expr(
                f"array({sums_sql} - {double_literal(penalty)} * max(effect)) AS sums"
            ),
        )
    )
    if len(keys) == 1:
        levels = materialize_compact(
            totals_df.withColumn("fits", _weighted_mean("sums"))
        )
        converged = True
    else:
        totals_df = materialize_compact(totals_df)
        system = _CrossedEffectsSystem(rows, keys, totals_df, len(weighted_exprs))
        levels, converged = system.solve(_NOISE_TOLERANCE * sums_of_squares, precision)
        release(totals_df)

    def compute_block_totals(*block: np.ndarray) -> Arrays:
        sums, fits, weight, effect = block
        return fits.T @ sums, (1 - penalty / weight).sum(), effect @ effect

    blocks = Blocks.of(levels.select("sums", "fits", "weight", "effect"))
    explained, dof, squared_effects = blocks.reduce(compute_block_totals)
    return AbsorbedEffects(
        levels, (explained + explained.T) / 2, dof, squared_effects, converged
    )


def effect_variance(covariance: np.ndarray) -> Column:
    """Return the variance of an absorbed level's effect, relative to the residual variance.

    Assumes a single absorbed category. Combines the sampling variance of the level's own rows with
    the uncertainty in the slopes. `covariance` covers the slopes of all columns except the last.
    """

    @arrow_udf("double")
    def variance_from_slopes(fits: pa.Array) -> pa.Array:
        means = as_numpy(fits)[:, :-1]
        return pa.array(np.vecdot(means @ covariance, means))

    return 1 / col("weight") + variance_from_slopes("fits")


class _CrossedEffectsSystem:
    """Normal equations for several categories, with the widest category's levels eliminated.

    Vectors are DataFrames of `level` and `values`, an array with one entry per regression column.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], levels: DataFrame, width: int
    ):
        self._levels, self._width = levels, width
        # No vector is larger than the materialized levels, so one broadcast check covers them all.
        self._are_few = can_broadcast(levels)
        cardinalities = (
            levels.groupBy(substring_index("level", ":", 1)).count().collect()
        )
        widest, _ = max(sorted(cardinalities), key=lambda row: row[1])
        self._is_widest = col("level").startswith(f"{widest}:")

        pair_structs = ", ".join(
            f"struct({a} AS source, {b} AS level)" for a, b in permutations(keys, 2)
        )
        pairs_df = rows.selectExpr(f"inline(array({pair_structs}))", "weight").dropna()
        self._links = materialize_compact(
            pairs_df.groupBy("source", "level").agg(F.sum("weight").alias("strength"))
        )
        self._outward = self._links.filter(~self._is_widest)
        inward_df = self._links.filter(self._is_widest)
        weights_df = levels.select("level", "weight")
        normalised_exprs = "source", "level", "-strength / weight AS strength"
        self._inward = materialize_compact(
            lookup_join(inward_df, weights_df, ["level"]).selectExpr(*normalised_exprs)
        )

    def solve(
        self, noise_floor: np.ndarray, precision: SolverConfig
    ) -> tuple[DataFrame, bool]:
        """Return the levels with their `fits`, and whether the solver converged.

        The remaining residual is added to `sums`, so the error in the explained cross products is
        only quadratic in that residual.
        """
        means_df = self._levels.filter(self._is_widest).select(
            "level", _weighted_mean("sums").alias("values")
        )
        others_df = self._levels.filter(~self._is_widest)
        correction_df = self._passed(
            self._outward, means_df.select("level", _scale_array("values", lit(-1)))
        )
        residual_df = self._added(others_df.select("level", "sums"), correction_df)
        state_df, converged = self._search(
            others_df.join(residual_df, "level"), noise_floor, precision
        )

        solution_df = state_df.select("level", "x")
        widest_df = self._added(means_df, self._passed(self._inward, solution_df))
        fits_df = state_df.select("level", "x", "r").union(
            widest_df.withColumn("r", self._zeros())
        )
        sums = zip_with("sums", "r", lambda a, b: a + b)
        levels = self._levels.join(fits_df, "level").withColumns(
            {"fits": col("x"), "sums": sums}
        )
        levels = materialize_compact(levels.drop("x", "r"))
        release(state_df, self._links, self._inward)
        return levels, converged

    def _search(
        self, residual_df: DataFrame, noise_floor: np.ndarray, precision: SolverConfig
    ) -> tuple[DataFrame, bool]:
        """Run conjugate gradients with one reduction per step (Chronopoulos and Gear, 1989).

        In their notation, x is the solution, r the residual and p the search direction; s and w are
        the system matrix applied to p and to the level means of r. Step sizes are per column.
        """
        zeros = dict.fromkeys("xps", self._zeros())
        initial_df = residual_df.selectExpr(
            "level", "weight", "values AS r"
        ).withColumns(zeros)
        state_df, residual_sq, curvature = self._turn(initial_df)
        threshold = np.maximum(precision.tolerance**2 * residual_sq, noise_floor)
        beta = np.zeros(self._width)
        for _ in range(precision.max_turns):
            if not (active := (residual_sq > threshold) & (curvature > 0)).any():
                return state_df, True
            alpha = np.divide(
                residual_sq, curvature, out=np.zeros(self._width), where=active
            )
            directions = {
                "p": _add_scaled(_weighted_mean("r"), beta, "p"),
                "s": _add_scaled("w", beta, "s"),
            }
            updates = {
                "x": _add_scaled("x", alpha, "p"),
                "r": _add_scaled("r", -alpha, "s"),
            }
            previous_df = state_df
            updated_df = state_df.withColumns(directions).withColumns(updates)
            state_df, new_residual_sq, means_curvature = self._turn(updated_df)
            release(previous_df)
            beta = np.divide(
                new_residual_sq, residual_sq, out=np.zeros(self._width), where=active
            )
            residual_sq = new_residual_sq
            curvature = means_curvature - beta**2 * curvature
        if not (converged := bool((residual_sq <= threshold).all())):
            message = f"Effects are unfinished after {precision.max_turns} turns"
            warnings.warn(message, ConvergenceWarning)
        return state_df, converged

    def _turn(self, state_df: DataFrame) -> tuple[DataFrame, np.ndarray, np.ndarray]:
        """Return the state with w updated, and the dot products of r's level means with r and w.

        The other categories are shifted by those means, then the widest is re-solved in response.
        """
        means_df = state_df.select("level", _weighted_mean("r"))
        widest_df = self._added(self._passed(self._inward, means_df))
        cross_terms_df = self._passed(self._outward, means_df.union(widest_df))
        matvec_df = self._added(state_df.select("level", "r"), cross_terms_df).toDF(
            "level", "w"
        )
        joined_df = state_df.drop("w").join(
            broadcast(matvec_df) if self._are_few else matvec_df, "level"
        )

        observation = Observation()
        columns = range(self._width)
        sums_sql = ", ".join(
            f"sum(r[{i}] * {other}[{i}] / weight)" for other in "rw" for i in columns
        )
        state_df = materialize_compact(
            joined_df.observe(observation, F.expr(f"array({sums_sql}) AS products"))
        )
        return state_df, *np.reshape(observation.get["products"], (2, -1))

    def _passed(self, edges_df: DataFrame, vector_df: DataFrame) -> DataFrame:
        """Return each edge's target `level` with its source values scaled by its `strength`."""
        vector_df = vector_df.toDF("source", "values")
        if self._are_few:
            joined_df = edges_df.join(broadcast(vector_df), "source")
        else:
            joined_df = salted_join(edges_df, vector_df, ["source"])
        return joined_df.select("level", _scale_array("values", col("strength")))

    def _added(
        self, left_df: DataFrame, right_df: DataFrame | None = None
    ) -> DataFrame:
        union_df = (left_df if right_df is None else left_df.union(right_df)).toDF(
            "level", "values"
        )
        sums_sql = ", ".join(f"sum(values[{i}])" for i in range(self._width))
        return union_df.groupBy("level").agg(F.expr(f"array({sums_sql}) AS values"))

    def _zeros(self) -> Column:
        return array_repeat(lit(0.0), self._width)


def _scale_array(array_col: str, factor: Column) -> Column:
    return transform(array_col, lambda value: value * factor)


def _weighted_mean(sums_col: str) -> Column:
    return _scale_array(sums_col, 1 / col("weight"))


def _add_scaled(base_col: Column | str, factors: np.ndarray, other_col: str) -> Column:
    """Return `base_col + factors * other_col`, element-wise."""
    factors_lit = array_literal(factors.tolist(), "double")
    return transform(
        base_col, lambda value, i: value + factors_lit[i] * col(other_col)[i]
    )
