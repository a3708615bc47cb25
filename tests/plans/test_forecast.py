import numpy as np
import pytest

from tallyforge.plans.forecast import (
    demand,
    diagnostics,
    models,
    monthly,
    outlook,
    plain_sql,
)
from tallyforge.plans.forecast.job import segment_forecast
from tests import brute_force
from tests.support import assert_same_rows, name_of, read_report_tables

QUERY_CASES = [
    (monthly.segment_monthly_series, plain_sql.SEGMENT_MONTHLY_SERIES),
    (monthly.segment_profit_consistency, plain_sql.SEGMENT_PROFIT_CONSISTENCY),
    (models.series_decomposition, plain_sql.SERIES_DECOMPOSITION),
    (diagnostics.series_kpss_test, plain_sql.SERIES_KPSS_TEST),
    (outlook.product_demand_forecast, plain_sql.PRODUCT_DEMAND_FORECAST),
    (outlook.segment_sales_outlook, plain_sql.SEGMENT_SALES_OUTLOOK),
]


@pytest.fixture(scope="module")
def series(rough) -> dict[tuple[str, str], np.ndarray]:
    """Return each full monthly series that covers the 42-month training window."""
    monthly_df = rough.frame(f"FROM ({plain_sql.SEGMENT_MONTHLY_SERIES}) ORDER BY t")
    return {
        (segment, measure): rows[measure].to_numpy(float)
        for segment, rows in monthly_df.groupby("market_segment")
        for measure in ("sales_amount", "quantity")
        if len(rows) >= 42
    }


@pytest.fixture(scope="module")
def arima(spark, rough):
    return models.series_auto_arima(spark, rough.dir).toPandas().sort_values("t")


def get_actual_value(y: np.ndarray, t: int) -> float | None:
    return y[t - 1] if t <= len(y) else None


@pytest.mark.parametrize("query, sql", QUERY_CASES, ids=name_of)
def test_query_matches_plain_sql(spark, rough, query, sql):
    assert rough.check(query(spark, rough.dir), sql) > 0


def test_acf_and_pacf_match_brute_force(spark, rough, series):
    expected = []
    for key, y in series.items():
        covariances = brute_force.autocovariances(y[:42])
        for lag in range(1, 17):
            pacf = brute_force.yule_walker(y[:42], lag)[0][-1]
            expected.append((*key, lag, covariances[lag] / covariances[0], pacf))
    assert_same_rows(diagnostics.series_autocorrelation(spark, rough.dir), expected)


def test_adf_statistic_matches_reference_fit(spark, rough, series):
    results = (
        diagnostics.series_adf_test(spark, rough.dir)
        .toPandas()
        .sort_values("statistic")
    )
    expected = [(*key, brute_force.dickey_fuller(y[:42])) for key, y in series.items()]
    assert_same_rows(results.drop(columns="p_value").values, expected)
    assert (
        results.p_value.is_monotonic_increasing
        and results.p_value.between(0.01, 0.99).all()
    )
    assert (results.p_value[results.statistic < -3.6] < 0.05).all()
    assert (results.p_value[results.statistic > -3.5] > 0.05).all()


def test_ljung_box_statistic_matches_its_definition(spark, rough, series, tmp_path):
    expected = []
    for key, y in series.items():
        covariances = brute_force.autocovariances(
            y[:42] - brute_force.seasonal_trend(y[:42])
        )
        acf = covariances[1:11] / covariances[0]
        lags = np.arange(1, 11)
        for lag, r, q in zip(lags, acf, 42 * 44 * np.cumsum(acf**2 / (42 - lags))):
            expected.append((*key, lag, r, q, brute_force.chi_squared_tail(q, lag)))
    result = diagnostics.series_residual_diagnostics(spark, rough.dir, str(tmp_path))
    assert_same_rows(result, expected)

    residuals = read_report_tables(
        spark, diagnostics.series_residual_diagnostics, tmp_path
    )["residuals"]
    residual_std = residuals.groupby(["market_segment", "measure"]).standardised.std()
    assert len(residuals) == 42 * len(series) and residual_std.values == pytest.approx(
        1
    )


def test_autoregressive_forecast_matches_brute_force(spark, rough, series):
    expected = []
    for key, y in series.items():
        *model, predictions = brute_force.autoregression(y[:42], 6)
        expected += [
            (*key, t, *model, predictions[t - 1], get_actual_value(y, t))
            for t in range(43, 49)
        ]
    assert len({row[4] for row in expected}) > 2
    assert_same_rows(models.series_ar_forecast(spark, rough.dir), expected)


def test_holdout_accuracy_matches_its_definition(spark, rough, series):
    expected = []
    for key, y in series.items():
        if len(holdout := y[42:48]):
            error = holdout - brute_force.seasonal_trend(y[:42], len(holdout))[42:]
            ar_error = (
                holdout - brute_force.autoregression(y[:42], len(holdout))[2][42:]
            )
            mape, ar_mape = (
                100 * np.abs(e / holdout).mean() for e in (error, ar_error)
            )
            error_metrics = (
                error.mean(),
                np.abs(error).mean(),
                np.sqrt((error**2).mean()),
            )
            best_model = "automatic" if ar_mape < mape else "decomposition"
            mpe = 100 * (error / holdout).mean()
            expected.append(
                (*key, len(holdout), *error_metrics, mpe, mape, ar_mape, best_model)
            )
    assert_same_rows(models.series_forecast_accuracy(spark, rough.dir), expected)


def test_arima_outperforms_training_mean_baseline(arima, series):
    assert len(arima) == len(series) * 2 * 48
    assert (np.isfinite(arima.forecast) == (arima.t > 42)).all()
    assert (
        arima.fitted.notna() == ((arima.t > arima.differences) & (arima.t <= 42))
    ).all()

    holdout = arima.query("component == 'series' and t > 42").dropna(subset="actual")
    keys = zip(holdout.market_segment, holdout.measure)
    means = np.array([series[key][:42].mean() for key in keys])
    arima_error = (np.abs(holdout.actual - holdout.forecast) / means).mean()
    assert arima_error < (np.abs(holdout.actual - means) / means).mean()


def test_arima_diagnostics_use_one_step_residuals(spark, rough, arima):
    expected = []
    for key, rows in arima.groupby(["market_segment", "measure", "component"]):
        residuals = (rows.actual - rows.fitted).dropna().to_numpy()
        n = len(residuals)
        covariances = brute_force.autocovariances(residuals)
        ljung_box_terms = (covariances[1:11] / covariances[0]) ** 2 / (
            n - np.arange(1, 11)
        )
        long_run_variance = covariances[:4] @ [1, 1.5, 1, 0.5]
        partial_sums = (residuals - residuals.mean()).cumsum()
        expected += [
            (*key, "adf", brute_force.dickey_fuller(residuals)),
            (*key, "kpss", (partial_sums**2).sum() / n**2 / long_run_variance),
            (*key, "ljung_box", n * (n + 2) * ljung_box_terms.sum()),
        ]
    results = diagnostics.series_arima_diagnostics(spark, rough.dir)
    assert_same_rows(results.drop("p_value"), expected)


def test_job_forecasts_two_most_consistent_segments_with_both_models(
    spark, rough, series, tmp_path
):
    forecasts = segment_forecast(spark, rough.dir, str(tmp_path))
    top_segments = rough.frame(plain_sql.SEGMENT_PROFIT_CONSISTENCY).nsmallest(
        2, "consistency_rank"
    )
    months = {
        (row[0], row[3]): row[1] for row in rough.rows(plain_sql.SEGMENT_MONTHLY_SERIES)
    }
    expected = []
    for (segment, measure), y in series.items():
        if segment in set(top_segments.market_segment):
            trend_predictions = brute_force.seasonal_trend(y[:42], 6)
            ar_predictions = brute_force.autoregression(y[:42], 6)[2]
            for t, values in enumerate(zip(trend_predictions, ar_predictions), start=1):
                month = months.get((segment, t))
                expected.append(
                    (segment, measure, t, month, get_actual_value(y, t), *values)
                )
    assert len(expected) == 4 * 48
    assert_same_rows(forecasts, expected)

    tables = read_report_tables(spark, segment_forecast, tmp_path)
    for test in ("adf", "kpss", "ljung_box"):
        assert tables[f"residual_{test}"].p_value.count() == 4 * 2
    assert tables["residual_autocorrelations"].acf.count() == 4 * 2 * 16
    assert tables["holdout_accuracy"].automatic_mape.count() == 4
    assert {"repeated_rows", "missing_values", "segments"} <= set(tables)


def test_scorecard_evaluates_all_three_models_on_holdout(spark, rough, series, arima):
    arima_by_series = arima.query("component == 'series' and t > 42").groupby(
        ["market_segment", "measure"]
    )
    expected, naive_mapes = [], []
    for key, y in series.items():
        if len(holdout := y[42:48]):
            forecasts = {
                "decomposition": brute_force.seasonal_trend(y[:42], 6)[42:],
                "autoregression": np.array(
                    brute_force.autoregression(y[:42], 6)[2][42:]
                ),
                "arima": arima_by_series.get_group(key).forecast.to_numpy(),
            }
            for model, values in forecasts.items():
                error = holdout - values[: len(holdout)]
                error_metrics = (
                    error.mean(),
                    np.abs(error).mean(),
                    np.sqrt((error**2).mean()),
                )
                pct_error_metrics = (
                    100 * (error / holdout).mean(),
                    100 * np.abs(error / holdout).mean(),
                )
                expected.append(
                    (
                        *key,
                        model,
                        len(error),
                        list(values),
                        *error_metrics,
                        *pct_error_metrics,
                    )
                )
            naive_mapes.append(100 * np.abs(1 - y[41] / holdout).mean())
    scorecard = models.series_model_scorecard(spark, rough.dir).toPandas()
    assert_same_rows(
        scorecard.assign(forecasts=scorecard.forecasts.map(list)).values[:, :-1],
        expected,
        1e-5,
    )
    assert scorecard.query("model_name == 'arima'").mape.median() <= 1.2 * np.median(
        naive_mapes
    )
    sorted_by_model = scorecard.sort_values(
        "model_name", key=lambda names: names.map(models.MODELS.index)
    )
    assert set(sorted_by_model.groupby(models.SERIES_KEYS).mape.idxmin()) == set(
        scorecard.index[scorecard.is_best]
    )


def test_each_product_uses_model_with_lowest_holdout_mae(spark, rough, tmp_path):
    selections = demand.product_forecast_selection(
        spark, rough.dir, str(tmp_path)
    ).collect()
    monthly_sales = rough.frame(r"""
        SELECT prod_id, market, year(day) * 12 + month(day) AS month, sum(quantity) AS quantity
        FROM (SELECT DISTINCT *, try_strptime(order_date, '%d-%m-%Y') AS day FROM store_orders)
        WHERE strftime(day, '%d-%m-%Y') = order_date GROUP BY ALL""").dropna()
    wide_df = monthly_sales.pivot(
        index=["prod_id", "market"], columns="month", values="quantity"
    )
    wide_df = wide_df.reindex(
        columns=range(monthly_sales.month.min(), monthly_sales.month.max() + 1)
    )
    wide_df = wide_df[wide_df.count(axis=1) >= 9].fillna(0)
    assert sorted(row[:2] for row in selections) == list(wide_df.index)

    for row in selections:
        y = wide_df.loc[row[:2]].to_numpy()
        holdout_forecast = brute_force.seasonal_trend(y[:-6], 6)[-6:]
        assert row.decomposition_mae == pytest.approx(
            np.abs(y[-6:] - holdout_forecast).mean()
        )
        assert row.arima_mae == pytest.approx(np.abs(y[-6:] - row.arima_holdout).mean())
        assert (row.best_model == "arima") == (row.arima_mae < row.decomposition_mae)
        matches_trend = row.forecasts == pytest.approx(
            brute_force.seasonal_trend(y, 6)[-6:]
        )
        assert (
            matches_trend == (row.best_model == "decomposition")
            and np.isfinite(row.forecasts).all()
        )
    baseline_mae = np.abs(
        wide_df.values[:, -6:] - wide_df.values[:, :-6].mean(axis=1, keepdims=True)
    ).mean()
    assert np.mean([row.arima_mae for row in selections]) <= 1.15 * baseline_mae

    tables = read_report_tables(spark, demand.product_forecast_selection, tmp_path)
    refit_count = sum(row.best_model == "arima" for row in selections)
    assert len(tables["arima_orders"]) == len(
        selections
    ) + refit_count and 0 < refit_count < len(selections)
    assert len(tables["forecasts"]) == 6 * len(selections)
    assert (tables["arima_orders"].ar_order + tables["arima_orders"].ma_order).max() > 2
