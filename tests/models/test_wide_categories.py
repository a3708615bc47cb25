"""Compare regressions that keep categorical levels distributed with dummy-encoded reference fits."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, pmod, sin
from pyspark.sql.classic.dataframe import DataFrame

from tallyforge.models.additive import Inputs
from tallyforge.models.fit import ConvergenceWarning
from tallyforge.models.linear import LinearRegression
from tallyforge.models.logistic import FitConfig, logistic_regression, probability
from tallyforge.models.projections import SolverConfig
from tallyforge.models.selection import stepwise_aic, select_levels_by_aic
from tallyforge.sources.workspace import materialize
from tests import brute_force
from tests.support import assert_same_rows

CATEGORICAL_COLUMNS = ["shop", "item", "kind"]


@pytest.fixture(scope="module")
def frame() -> pd.DataFrame:
    """Generate skewed data where item depends on shop and one shop has a third of the rows."""
    rng = np.random.default_rng(0)
    shop = rng.integers(30, size=900) * (rng.random(900) > 1 / 3)
    item = (shop + rng.integers(12, size=900)) % 20
    kind = rng.integers(3, size=900)
    x = rng.normal(size=900) + shop / 10
    noise_feature = rng.normal(size=900)
    signal = x - shop / 8 + np.sin(item) + kind / 2
    levels = {"shop": [f"{n}:é" if n else "" for n in shop], "item": item, "kind": kind}
    return pd.DataFrame(
        levels | {"x": x, "idle": noise_feature, "id": range(900)}
    ).assign(
        amount=signal + rng.normal(size=900),
        hit=(signal + rng.logistic(size=900) > 0).astype(float),
    )


@pytest.fixture(scope="module")
def table(spark, frame):
    return materialize(spark.createDataFrame(frame).repartition(2))


def scores(inputs: Inputs, fit, df) -> np.ndarray:
    scored_df = inputs.model(df.sparkSession, fit).score(df)
    return scored_df.toPandas().sort_values("id").score.to_numpy()


@pytest.fixture
def fetched_rows(monkeypatch) -> list[int]:
    """Record the number of rows each action collects to the driver."""
    row_counts = []

    def track_row_count(action):
        return lambda df: row_counts.append(len(result := action(df))) or result

    for name in ("collect", "toArrow", "toPandas"):
        monkeypatch.setattr(DataFrame, name, track_row_count(getattr(DataFrame, name)))
    return row_counts


@pytest.mark.parametrize("few_levels, wide", [(25, 1), (3, 2), (1, 3)])
def test_least_squares_matches_dummy_encoding(table, frame, few_levels, wide):
    inputs = Inputs.of(
        table,
        ["x", "idle"],
        CATEGORICAL_COLUMNS,
        standardise=False,
        few_levels=few_levels,
    )
    terms = inputs.terms | {"of_the_shop": length("shop")}
    regression = LinearRegression(table, terms, col("amount"), inputs.levels)
    fit = regression.fit()
    x = pd.get_dummies(
        frame[["x", "idle", *CATEGORICAL_COLUMNS]],
        columns=CATEGORICAL_COLUMNS,
        drop_first=True,
    )
    expected = brute_force.least_squares(x, frame.amount)

    assert len(inputs.levels.wide) == wide and fit.converged
    assert regression.redundant == ("of_the_shop",)
    assert fit.statistics[1:3] == pytest.approx(expected.statistics[1:3])
    assert fit.inflation[:2] == pytest.approx(expected.inflation[:2])
    for metric in ("aic", "adjusted_r_squared"):
        assert getattr(fit, metric) == pytest.approx(getattr(expected, metric))
    expected_scores = brute_force.with_intercept(x) @ expected.estimates
    assert scores(inputs, fit, table) == pytest.approx(expected_scores, abs=1e-6)


def test_fits_disconnected_chained_and_singleton_levels_and_warns_at_iteration_limit(
    spark,
):
    level_pairs = [(n // 2, (n + 1) // 2) for n in range(9)] * 2 + [
        (50, 50),
        (60, 60),
        (60, 60),
    ]
    frame = pd.DataFrame(level_pairs, columns=["a", "b"]).assign(
        id=range(21), y=np.arange(21.0) ** 2 % 7
    )
    df = spark.createDataFrame(frame)
    inputs = Inputs.of(df, [], ["a", "b"], few_levels=1)
    fit = LinearRegression(df, {}, col("y"), inputs.levels).fit()
    cell_means = frame.groupby(["a", "b"]).y.transform("mean")
    assert scores(inputs, fit, df) == pytest.approx(cell_means)
    with pytest.warns(ConvergenceWarning, match="after 1 turns"):
        unconverged_regression = LinearRegression(
            df, {}, col("y"), inputs.levels, SolverConfig(max_turns=1)
        )
    assert fit.converged and not unconverged_regression.fit().converged


def test_high_cardinality_levels_are_not_collected_to_driver(
    spark, as_on_a_cluster, fetched_rows
):
    df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, 0, pmod(hash(id), 10000)) AS a",
        "pmod(hash(id, 1), 10000) AS b",
        "id % 7 AS x",
    )
    df = materialize(df.withColumn("y", expr("2 * x + sin(a) + cos(b)")))
    inputs = Inputs.of(df, ["x"], ["a", "b"], standardise=False)
    fit = LinearRegression(
        df, inputs.terms, col("y"), inputs.levels, SolverConfig(1e-5)
    ).fit()
    model = inputs.model(spark, fit)
    assert [category.levels for category in model.categories] == [
        10_000,
        10_000,
    ] and fit.converged
    assert model.score(df).agg(F.max(F.abs(expr("score - y")))).first()[0] < 1e-3
    assert max(fetched_rows) < 200


@pytest.mark.parametrize("few_levels, baselines", [(25, True), (3, False), (64, False)])
def test_penalised_logistic_fit_matches_dummy_encoding(
    table, frame, few_levels, baselines
):
    inputs = Inputs.of(
        table, ["x"], CATEGORICAL_COLUMNS, baselines=baselines, few_levels=few_levels
    )
    regression_args = table, inputs.terms, col("hit"), inputs.levels
    with logistic_regression(*regression_args, FitConfig(penalty=0.5)) as regression:
        fit = regression.fit()

    x = pd.get_dummies(frame[["x", *CATEGORICAL_COLUMNS]], columns=CATEGORICAL_COLUMNS)
    baseline_columns = [
        f"{name}_{frame[name].astype(str).mode()[0]}" for name in CATEGORICAL_COLUMNS
    ]
    x = x.assign(x=frame.x / frame.x.std(ddof=0)).drop(
        columns=baseline_columns * baselines
    )
    expected = brute_force.with_intercept(x) @ brute_force.ridge_logistic(
        x, frame.hit, 0.5
    )
    assert fit.converged and scores(inputs, fit, table) == pytest.approx(
        expected, abs=1e-7
    )


def test_high_cardinality_logistic_standard_errors_match_dummy_encoding(table, frame):
    inputs = Inputs.of(table, ["x", "idle"], ["item"], standardise=False, few_levels=3)
    with logistic_regression(
        table, inputs.terms, col("hit"), inputs.levels
    ) as regression:
        fit, steps = stepwise_aic(regression)
    x = pd.get_dummies(frame[["x", "item"]], columns=["item"], drop_first=True)
    expected = brute_force.logistic(x, frame.hit)
    assert [step.term for step in steps] == [None, "idle"]
    assert (fit.statistics[1], fit.aic) == pytest.approx(
        (expected.statistics[1], expected.aic)
    )

    baseline = f"item_{inputs.levels.wide['item']}"
    x = pd.get_dummies(frame[["x", "item"]], columns=["item"]).drop(columns=baseline)
    expected = brute_force.logistic(x, frame.hit)
    expected_effects = zip(
        x.columns[1:], expected.estimates[2:], expected.std_errors[2:]
    )
    effects_df = fit.effects.selectExpr("'item_' || level", "effect", "std_error")
    assert_same_rows(effects_df, expected_effects, tolerance=1e-5)


def test_least_squares_standard_errors_match_weighted_effect_coding(table, frame):
    inputs = Inputs.of(table, ["x", "idle"], ["shop"], few_levels=3)
    fit = LinearRegression(table, inputs.terms, col("amount"), inputs.levels).fit(
        ("x",)
    )
    dummies = pd.get_dummies(frame.shop, dtype=float)
    # Weighted effect coding constrains the effects to sum to zero across all rows.
    contrasts = dummies.iloc[:, 1:] - np.outer(
        dummies[""], dummies.sum()[1:] / dummies[""].sum()
    )
    expected = brute_force.least_squares(frame[["x"]].join(contrasts), frame.amount)
    expected_effects = zip(contrasts, expected.estimates[2:], expected.std_errors[2:])
    assert_same_rows(
        fit.effects.where("level != ''")["level", "effect", "std_error"],
        expected_effects,
    )


def test_high_cardinality_logistic_fit_converges_without_collecting_levels(
    spark, fetched_rows
):
    df = spark.range(225_000).selectExpr("id", "if(id < 75000, 0, id % 50000) AS firm")
    hit = pmod(F.hash("id"), 1000) < 1000 * probability(2 * sin("firm") - 1)
    df = materialize(df.withColumn("hit", hit.cast("double")))
    inputs = Inputs.of(df, [], ["firm"], baselines=False)
    with logistic_regression(
        df, {}, col("hit"), inputs.levels, FitConfig(1.0)
    ) as regression:
        model = inputs.model(spark, fit := regression.fit())
    assert (
        fit.converged
        and model.categories[0].levels == 50_000
        and max(fetched_rows) < 200
    )

    # At the optimum, the sum of residuals for each level equals the penalty gradient.
    residual_sum = F.sum(col("hit") - probability(col("score"))).alias("residuals")
    levels_df = model.score(df).groupBy(expr("string(firm) AS level")).agg(residual_sum)
    levels_df = levels_df.join(model.effects, "level")
    optimality_errors_df = levels_df.selectExpr(
        "max(abs(residuals - effect))", "sum(effect)"
    )
    assert optimality_errors_df.first() == pytest.approx((0, 0), abs=1e-6)

    with logistic_regression(
        df, {}, col("hit"), inputs.levels, FitConfig(1.0, 1)
    ) as regression:
        with pytest.warns(ConvergenceWarning):
            assert not regression.fit().converged


def test_aic_selection_drops_uninformative_high_cardinality_feature(table):
    table = table.withColumn("noise", pmod(F.hash("id"), lit(40)))
    inputs = Inputs.of(table, ["x"], ["shop", "noise"], few_levels=3)
    regression_args = (table, inputs.terms, col("amount"))
    coarse_config = SolverConfig(tolerance=0.01)
    levels = select_levels_by_aic(
        inputs.levels,
        lambda candidate: LinearRegression(*regression_args, candidate, coarse_config)
        .fit()
        .aic,
    )
    fit = LinearRegression(*regression_args, levels).fit()
    assert replace(inputs, levels=levels).model(table.sparkSession, fit).inputs == [
        "x",
        "shop",
    ]
