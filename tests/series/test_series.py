import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tallyforge.series import arima, arma
from tallyforge.series.accuracy import build_error_metrics
from tallyforge.series.arima import auto_arima
from tallyforge.series.arma import autocovariances, fit_arma, innovations
from tallyforge.series.autoregression import with_autoregression
from tallyforge.series.correlation import autocorrelations, ljung_box
from tallyforge.series.periods import pad_or_truncate
from tallyforge.series.stationarity import adf_test, kpss_test
from tallyforge.series.trend import SeasonalTrend, decompose
from tallyforge.sources.tables import small_table
from tests import brute_force
from tests.support import assert_same_rows

KEY_COLUMNS = ["name"]


def create_series_df(spark, **series):
    rows = [
        (name, t, float(y))
        for name, values in series.items()
        for t, y in enumerate(values, 1)
    ]
    return small_table(spark, rows, "name string, t int, y double")


def ar_forecast(series, keys, value, length, horizon):
    periods_df = pad_or_truncate(series, keys, value, length + horizon)
    return with_autoregression(periods_df, keys, value, length).drop(value)


@pytest.fixture
def degenerate(spark):
    """Return three series: constant up to floating-point error, all zeros, and linear."""
    flat = [0.1 + 0.2, 0.3] * 21
    return create_series_df(spark, flat=flat, zero=[0] * 42, line=np.arange(1, 43) * 2)


@pytest.mark.parametrize("length, half_width", [(9, 1), (30, 3)])
def test_trend_weights_match_smoothing_then_fitting(spark, length, half_width):
    y = np.random.default_rng(length).normal(size=length + 1).cumsum()
    trend = SeasonalTrend(length, half_width)
    result = (
        decompose(create_series_df(spark, walk=y), KEY_COLUMNS, "y", trend, 2)
        .toPandas()
        .sort_values("t")
    )
    assert list(result.smoothed.dropna()) == pytest.approx(
        brute_force.smooth(y[:-1], half_width)
    )
    assert list(result.trend) == pytest.approx(
        brute_force.seasonal_trend(y[:-1], 2, half_width)
    )
    assert list(result.residual.isna()) == [False] * (length + 1) + [True]


def test_trend_rejects_fewer_periods_than_terms():
    with pytest.raises(ValueError, match="too few"):
        SeasonalTrend(8)


def test_degenerate_series_have_null_statistics(degenerate):
    constant_df = degenerate.where("name != 'line'")
    result_dfs = [
        autocorrelations(constant_df, KEY_COLUMNS, "y", 3).select("acf", "pacf"),
        ljung_box(constant_df, KEY_COLUMNS, "y", 3).select("q_statistic", "p_value"),
        kpss_test(constant_df, KEY_COLUMNS, "y", 42).drop("name"),
        adf_test(degenerate, KEY_COLUMNS, "y", 42).drop("name"),
    ]
    for result_df in result_dfs:
        assert set(map(tuple, result_df.collect())) == {(None, None)}


@pytest.mark.parametrize("model", [ar_forecast, auto_arima])
def test_constant_and_linear_series_are_extrapolated(degenerate, model):
    forecasts_df = model(degenerate, KEY_COLUMNS, "y", 42, 2).where("t = 44")
    assert_same_rows(
        forecasts_df.select("name", "ar_order", "predicted"),
        [("flat", 0, 0.3), ("zero", 0, 0.0), ("line", 0, 88.0)],
    )


def test_autoregression_differences_only_nonstationary_series(spark):
    shocks = np.random.default_rng(9).normal(size=(8, 44))
    ma_series = shocks[:, 2:] + 0.9 * shocks[:, :-2]
    series = {f"s{i}": y.cumsum() if i % 2 else y for i, y in enumerate(ma_series)}
    expected = []
    for name, y in series.items():
        *model, predictions = brute_force.autoregression(y, 6)
        expected += [
            (name, t, *model, value) for t, value in enumerate(predictions, start=1)
        ]
    assert {row[2] for row in expected if row[3] >= 2} == {0, 1}
    assert_same_rows(
        ar_forecast(create_series_df(spark, **series), KEY_COLUMNS, "y", 42, 6),
        expected,
    )


def test_percentage_errors_skip_zero_actuals(spark):
    df = small_table(
        spark, [(10, 11), (20, 18), (40, 50), (0, 3)], "actual int, forecast int"
    )
    metrics = build_error_metrics(col("actual"), col("forecast"))
    assert_same_rows(df.agg(*metrics.values()), [(-3, 4, 28.5**0.5, -25 / 3, 15)])


def test_arma_fit_matches_grid_search_likelihood():
    shocks, y = np.random.default_rng(3).normal(size=81), [0.0]
    for previous_shock, shock in zip(shocks, shocks[1:]):
        y.append(0.6 * y[-1] + shock + 0.4 * previous_shock)
    y, lags = np.array(y[1:]), np.abs(np.subtract.outer(np.arange(81), np.arange(81)))

    def compute_likelihood_and_forecast(ar: float, ma: float) -> tuple[float, float]:
        lag1_acf = (1 + ar * ma) * (ar + ma) / (1 + 2 * ar * ma + ma * ma)
        correlations = np.where(lags == 0, 1.0, lag1_acf * ar ** (lags - 1.0))
        weighted_y = np.linalg.solve(correlations[:80, :80], y)
        log_det = np.linalg.slogdet(correlations[:80, :80])[1]
        log_likelihood = (
            -40 * (np.log(2 * np.pi * y @ weighted_y / 80) + 1) - log_det / 2
        )
        return log_likelihood, correlations[80, :80] @ weighted_y

    grid = np.arange(0.1, 0.9, 0.02)
    best = max(compute_likelihood_and_forecast(ar, ma) for ar in grid for ma in grid)
    [log_likelihood], [predictions], [converged] = fit_arma(
        y[None], 1, 1, constant=False, horizon=1
    )
    assert converged and best[0] - 1e-3 <= log_likelihood <= best[0] + 0.02
    assert predictions[-1] == pytest.approx(best[1], abs=0.05)


@pytest.mark.parametrize("p, q", [(p, q) for p in range(6) for q in range(6 - p)])
def test_innovations_match_cholesky_factorization(p, q):
    rng = np.random.default_rng(10 * p + q)
    lags = np.arange(45)
    parameters = rng.normal(size=(4, p + q))
    x = rng.normal(3, size=(4, 40))
    results = zip(
        autocovariances(parameters, p, 45), x, *innovations(parameters, x, p, True, 5)
    )
    for covariances, series, shocks, innovation_scales, forecasts in results:
        factor = np.linalg.cholesky(covariances[np.abs(lags[:, None] - lags)])
        whitened, whitened_ones = np.linalg.solve(
            factor[:40, :40], np.c_[series, np.ones(40)]
        ).T
        mean = whitened @ whitened_ones / (whitened_ones @ whitened_ones)
        assert innovation_scales == pytest.approx(factor.diagonal()[:40])
        assert shocks == pytest.approx(
            whitened - mean * whitened_ones, rel=1e-5, abs=1e-6
        )
        assert forecasts == pytest.approx(mean + factor[40:, :40] @ shocks, rel=1e-5)


def test_arima_recovers_differencing_and_orders(spark):
    shocks = np.random.default_rng(11).normal(size=(3, 121))
    series_df = create_series_df(
        spark,
        moving=50 + shocks[0, 1:] + 0.8 * shocks[0, :-1],
        drifting=(shocks[1, 1:] + 2).cumsum(),
        curving=(shocks[2, 1:] + 0.1).cumsum().cumsum(),
    )
    result_df = auto_arima(series_df, KEY_COLUMNS, "y", 114, 6, max_order=1)
    assert_same_rows(
        result_df.select(
            "name", "ar_order", "differences", "ma_order", "has_constant"
        ).distinct(),
        [
            ("moving", 0, 0, 1, True),
            ("drifting", 0, 1, 0, True),
            ("curving", 0, 2, 0, False),
        ],
    )
    final_forecasts = dict(
        result_df.where("t = 120").select("name", "predicted").collect()
    )
    slope = (shocks[2, 1:115] + 0.1).cumsum()
    random_walk = (shocks[1, 1:115] + 2).cumsum()
    assert final_forecasts["curving"] == pytest.approx(slope.sum() + 6 * slope[-1])
    assert final_forecasts["drifting"] == pytest.approx(
        random_walk[-1] + 6 * np.diff(random_walk).mean()
    )


def test_arima_reports_nonconvergence_at_max_steps(spark):
    shocks = np.random.default_rng(11).normal(size=121)
    series_df = create_series_df(spark, moving=shocks[1:] + 0.8 * shocks[:-1])
    result_df = auto_arima(
        series_df, KEY_COLUMNS, "y", 120, 1, max_order=1, max_steps=1
    )
    assert_same_rows(result_df.select("converged").distinct(), [(False,)])


def test_arima_partitions_scale_with_series_count_and_stay_balanced(spark):
    def get_partition_sizes(series: int) -> list[int]:
        grid_df = arima._build_candidate_grid(
            spark.range(series).withColumn("differences", lit(0)), ["id"], 5
        )
        return [
            row["count"]
            for row in grid_df.groupBy(spark_partition_id()).count().collect()
        ]

    base_sizes = get_partition_sizes(400)
    scaled_sizes = get_partition_sizes(4000)
    assert len(scaled_sizes) == 8 * len(base_sizes) and max(scaled_sizes) < 2 * min(
        scaled_sizes
    )


def test_candidate_grid_groups_series_into_large_bounded_batches_per_model(spark):
    series_count = 3000 * max(spark.sparkContext.defaultParallelism, 8)
    stationary_df = spark.range(series_count).withColumn("differences", col("id") % 2)
    grid_df = arima._build_candidate_grid(stationary_df, ["id"], 2).withColumn(
        "id", spark_partition_id()
    )
    models = grid_df.toArrow().to_pandas()
    run_lengths = models.ne(models.shift()).any(axis=1).cumsum().value_counts()
    assert run_lengths.sum() == 12 * series_count and run_lengths.min() > 1000
    assert (
        100 * series_count / arima._choose_batch_count(spark.range(100 * series_count))
        <= 4096
    )


def test_arma_solver_skips_jacobian_for_converged_series():
    targets = np.random.default_rng(5).uniform(-2, 2, size=(1000, 3))
    eval_counts = []

    def compute_residuals(parameters, rows):
        eval_counts.append(len(rows))
        return np.column_stack([parameters - targets[rows], np.full(len(rows), 1e4)])

    # The constant last residual dominates the loss, so every fit converges after one step.
    _, converged = arma._solve_least_squares(compute_residuals, 1000, 3, max_steps=10)
    assert converged.all() and sum(eval_counts) == 1000 * (1 + 3 + 1)


@pytest.mark.parametrize("order", [(1, 0, True), (0, 2, False), (2, 1, True)])
def test_arma_fit_is_independent_of_batch_size(order):
    values = np.random.default_rng(6).poisson(2, size=(2500, 30)).astype(float)
    full_fit = fit_arma(values, *order, 3)
    subset_fit = fit_arma(values[::100], *order, 3)
    for full_output, subset_output in zip(full_fit, subset_fit):
        np.testing.assert_allclose(
            full_output[::100], subset_output, rtol=1e-6, atol=1e-6
        )
