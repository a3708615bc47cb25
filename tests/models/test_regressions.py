import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql.functions import col, expr, lit

from tallyforge.models.additive import AdditiveModel, Inputs
from tallyforge.models.distributions import (
    binomial_upper_tail,
    clopper_pearson_interval,
    two_sided_p_value,
)
from tallyforge.models.fit import ConvergenceWarning
from tallyforge.models.linear import LinearRegression
from tallyforge.models.logistic import FitConfig, logistic_regression
from tallyforge.models.selection import (
    run_backward_elimination,
    p_value_first_rule,
    steps_table,
    stepwise_aic,
)
from tallyforge.sources.reports import publish_report
from tests import brute_force
from tests.support import assert_same_rows

FEATURE_NAMES = ("a", "b", "c", "d", "e", "f")


@pytest.fixture(scope="module")
def frame() -> pd.DataFrame:
    """Generate six highly correlated features, three of which drive both targets."""
    rng = np.random.default_rng(0)
    x = rng.normal(size=(400, 1)) + 0.3 * rng.normal(size=(400, 6))
    signal = x @ [1.0, -0.8, 0.5, 0, 0, 0]
    outcome = (signal + rng.logistic(size=400) > 1).astype(float)
    amount = signal + rng.normal(size=400)
    return pd.DataFrame(x, columns=FEATURE_NAMES).assign(amount=amount, hit=outcome)


@pytest.fixture
def rows(spark, frame):
    return spark.createDataFrame(frame).repartition(3)


def columns(*names: str, **expressions: str):
    return {name: col(name) for name in names} | {
        k: expr(v) for k, v in expressions.items()
    }


@pytest.mark.parametrize("degrees", [1, 2, 7, 300, 20_000])
@pytest.mark.parametrize("t", [0.0, 0.3, 1.7, -2.0, 8.0])
def test_student_t_p_value_matches_numerical_integration(t, degrees):
    expected = brute_force.student_tail(t, degrees)
    assert two_sided_p_value(t, degrees) == pytest.approx(expected, rel=1e-8, abs=0)


@pytest.mark.parametrize("t", [0.5, 1.8, 8.0])
def test_student_t_p_value_is_continuous_at_approximation_threshold(t):
    assert two_sided_p_value(t, 1e6) == pytest.approx(
        two_sided_p_value(t, 1e6 + 1), rel=1e-8, abs=0
    )


def test_collinear_terms_are_dropped_and_have_no_vif(spark, rows, frame):
    terms = columns("a", "b", both="a - 2 * b + 1", constant="0.1", shifted="c + 1e6")
    regression = LinearRegression(rows, terms, col("amount"))
    fit = regression.fit()
    expected = brute_force.least_squares(frame[["a", "b", "c"]], frame.amount)

    assert fit.terms == ("a", "b", "shifted")
    assert fit.statistics[1:] == pytest.approx(expected.statistics[1:])
    assert [regression.inflation(term) for term in terms] == [
        *[None] * 4,
        pytest.approx(expected.inflation[2]),
    ]
    dropped_terms_df = (
        fit.coefficients(spark, terms).where("estimate IS NULL").select("term")
    )
    assert_same_rows(dropped_terms_df, [("both",), ("constant",)])


def test_undefined_statistics_are_nan(rows):
    perfect_fit = LinearRegression(rows, columns("a"), expr("3 * a + 1")).fit()
    assert perfect_fit.estimates == pytest.approx([1, 3]) and perfect_fit.r_squared == 1
    assert np.isnan(perfect_fit.p_values).all()

    for degenerate_df in (rows.where("a > 99"), rows.withColumn("a", lit(None))):
        fit = LinearRegression(degenerate_df, columns("a"), col("amount")).fit()
        assert (
            fit.rows == 0
            and np.isnan(fit.estimates).all()
            and math.isnan(fit.r_squared)
        )


def test_backward_elimination_drops_first_term_on_vif_tie(rows):
    regression = LinearRegression(rows, columns("a", "b"), col("amount"))
    fit, decisions = run_backward_elimination(
        regression, p_value_first_rule(max_p_value=0.5, max_inflation=2)
    )
    assert fit.terms == ("b",) and decisions[0][:3] == ("a", 1, "vif")


def test_stepwise_search_can_add_terms(rows):
    regression = LinearRegression(rows, columns(*FEATURE_NAMES), col("amount"))
    fit, steps = stepwise_aic(regression, ("f",))
    assert {step.action for step in steps} == {"start", "add", "drop"}
    assert {"a", "b", "c"} <= set(fit.terms)


def test_logistic_fit_matches_spark_ml(rows):
    with logistic_regression(rows, columns(*FEATURE_NAMES), col("hit")) as regression:
        fit = regression.fit()
    features_df = VectorAssembler(
        inputCols=FEATURE_NAMES, outputCol="features"
    ).transform(rows)
    spark_model = GeneralizedLinearRegression(
        family="binomial", labelCol="hit", tol=1e-10
    ).fit(features_df)
    assert fit.estimates == pytest.approx(
        [spark_model.intercept, *spark_model.coefficients]
    )
    assert fit.p_values == pytest.approx(np.roll(spark_model.summary.pValues, 1))
    assert fit.aic == pytest.approx(spark_model.summary.aic)


def test_logistic_fit_succeeds_after_cache_is_cleared(spark, rows, frame):
    with logistic_regression(rows, columns(*FEATURE_NAMES), col("hit")) as regression:
        spark.catalog.clearCache()
        fit = regression.fit(("a", "b"))
    expected = brute_force.logistic(frame[["a", "b"]], frame.hit)
    assert fit.estimates == pytest.approx(expected.estimates)


def test_intercept_only_fit_returns_overall_log_odds(rows, frame):
    with logistic_regression(rows, columns("a"), col("hit")) as regression:
        regression.fit()
        [intercept] = regression.fit(()).estimates
    assert intercept == pytest.approx(
        math.log(frame.hit.mean() / (1 - frame.hit.mean())), rel=1e-9
    )


def test_stepwise_candidate_pruning_matches_fitting_all_candidates(spark, rows, frame):
    with logistic_regression(rows, columns(*FEATURE_NAMES), col("hit")) as regression:
        _, steps = stepwise_aic(regression)
        regression.fit()
        _, approx_steps = stepwise_aic(regression.nearby)
    expected = brute_force.stepwise(
        brute_force.logistic, frame[list(FEATURE_NAMES)], frame.hit
    )
    assert_same_rows(steps_table(spark, steps), expected, tolerance=1e-9)
    assert_same_rows(steps_table(spark, approx_steps), expected, tolerance=1e-3)


@pytest.mark.parametrize("outcome", ["a > 0", "false"])
def test_perfect_separation_or_single_class_yields_finite_estimates(rows, outcome):
    with logistic_regression(rows, columns("a", "b"), expr(outcome)) as regression:
        with pytest.warns(ConvergenceWarning):
            fit = regression.fit()
    misclassified_df = rows.where(
        (fit.linear_predictor(columns("a", "b")) > 0) != expr(outcome)
    )
    assert np.isfinite(fit.estimates).all() and misclassified_df.isEmpty()


def test_logistic_fit_reports_non_convergence_at_max_passes(spark, rows):
    config = FitConfig(penalty=0.5, max_passes=1)
    with logistic_regression(
        rows, columns(*FEATURE_NAMES), col("hit"), fitting=config
    ) as regression:
        with pytest.warns(ConvergenceWarning, match="after 1 passes"):
            fit = regression.fit()
    metadata_df = (
        config.coefficients(spark, fit).select("penalty", "converged").distinct()
    )
    assert_same_rows(metadata_df, [(0.5, False)])


@pytest.fixture(scope="module")
def categorised(frame) -> pd.DataFrame:
    """Add two categorical columns: nine quantile bins of `b`, and three random levels."""
    kinds = np.random.default_rng(1).integers(3, size=len(frame))
    return frame.assign(band=pd.qcut(frame.b, 9, labels=False).astype(str), kind=kinds)


def spelt_out(pdf: pd.DataFrame, terms: tuple[str, ...]) -> pd.DataFrame:
    return pd.get_dummies(pdf, columns=["band", "kind"], prefix_sep="=")[list(terms)]


def test_categorical_fit_and_selection_match_dummy_encoding(spark, categorised):
    df = spark.createDataFrame(categorised).repartition(3)
    inputs = Inputs.of(df, ["a", "d"], ["band", "kind"], standardise=False)
    regression = LinearRegression(df, inputs.terms, col("amount"), inputs.levels)
    x = spelt_out(categorised, regression.terms)
    fit = regression.fit()
    expected = brute_force.least_squares(x, categorised.amount)
    assert x.shape[1] == 2 + 8 + 2
    for metric in ("estimates", "std_errors", "inflation", "aic", "adjusted_r_squared"):
        assert getattr(fit, metric) == pytest.approx(getattr(expected, metric))
    expected_steps = brute_force.stepwise(
        brute_force.least_squares, x, categorised.amount
    )
    assert_same_rows(steps_table(spark, stepwise_aic(regression)[1]), expected_steps)

    initial_terms = ("a",)
    candidate_fits = {
        term: brute_force.least_squares(x[[*initial_terms, term]], categorised.amount)
        for term in x
    }
    assert regression.best_neighbour(initial_terms).aic == pytest.approx(
        min(f.aic for f in candidate_fits.values())
    )

    with logistic_regression(df, inputs.terms, col("hit"), inputs.levels) as regression:
        fit = regression.fit()
    expected = brute_force.logistic(spelt_out(categorised, fit.terms), categorised.hit)
    assert fit.converged and fit.estimates == pytest.approx(expected.estimates)


def test_saved_model_imputes_training_means_for_nulls_and_unseen_levels(
    spark, tmp_path
):
    train_df = spark.range(1200).selectExpr(
        "id % 7 AS x", "id % 100 AS wide", "id div 600 AS narrow"
    )
    inputs = Inputs.of(train_df, ["x"], ["wide", "narrow"])
    target = expr("2 * x + wide - narrow")
    fit = LinearRegression(train_df, inputs.terms, target, inputs.levels).fit()
    with publish_report(spark, "model", str(tmp_path)) as report:
        inputs.model(spark, fit).store(report)

    test_df = spark.sql("VALUES (1, 59, 1), (NULL, 3, 0), (0, 100, NULL)").toDF(
        *train_df.columns
    )
    scored_df = (
        AdditiveModel.load(spark, report.path)
        .score(test_df)
        .select("score", "familiar")
    )
    mean_x = np.mean(np.arange(1200) % 7)
    assert_same_rows(
        scored_df, [(60, True), (2 * mean_x + 3, True), (49.5 - 0.5, False)]
    )


@pytest.mark.parametrize("successes, trials", [(0, 9), (3, 10), (10, 10), (700, 1000)])
def test_binomial_tail_and_interval_match_pmf_sum(successes, trials):
    def sum_pmf(outcomes: range, p: float) -> float:
        return sum(
            math.comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in outcomes
        )

    upper_tail = range(successes, trials + 1)
    lower_tail = range(successes + 1)
    assert binomial_upper_tail(successes, trials, 0.68) == pytest.approx(
        sum_pmf(upper_tail, 0.68)
    )
    low, high = clopper_pearson_interval(successes, trials)
    assert sum_pmf(upper_tail, low) == pytest.approx(0.025) if successes else low == 0
    assert (
        sum_pmf(lower_tail, high) == pytest.approx(0.025)
        if successes < trials
        else high == 1
    )


def test_clopper_pearson_interval_matches_normal_approximation_for_large_samples():
    low, high = clopper_pearson_interval(4 * 10**9, 10**10)
    assert [0.4 - low, high - 0.4] == pytest.approx(
        [1.959964 * math.sqrt(0.24e-10)] * 2, rel=1e-3
    )
