import re
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tallyforge.plans.cars import features, makes, plain_sql, regression
from tallyforge.plans.cars.job import car_price_model, car_price_quotes
from tests import brute_force
from tests.brute_force import edit_distance
from tests.support import assert_same_rows, assert_train_split_ratio, read_report_tables


@pytest.fixture(scope="module")
def cars(rough):
    return rough.frame("SELECT DISTINCT * FROM cars")


@pytest.fixture(scope="module")
def design(cars):
    complete_cases = cars[[*features.NUMERIC_COLUMNS, "price"]].dropna().astype(float)
    return complete_cases.drop(columns="price"), complete_cases.price


@pytest.fixture(scope="module")
def make_counts(cars):
    tokenized_names = (
        re.findall("[^ -]+", name.lower()) for name in cars.car_name.dropna()
    )
    return Counter(tokens[0] for tokens in tokenized_names if tokens)


def is_close(a: str, b: str) -> bool:
    return edit_distance(a, b) <= min(3, 2 * max(len(a), len(b)) / 5)


def test_cleaning_matches_plain_sql(spark, rough):
    assert rough.check(features.cars_clean(spark, rough.dir), plain_sql.CARS_CLEAN) > 0


def test_one_hot_positions_decode_to_original_levels(spark, rough, cars, tmp_path):
    encoded = features.car_one_hot(spark, rough.dir, str(tmp_path))
    rough.check(encoded, plain_sql.CAR_ONE_HOT)

    positions = read_report_tables(spark, features.car_one_hot, tmp_path)["positions"]
    car_id, indicators = encoded.first()
    levels = positions.sort_values("position")[np.array(indicators) == 1]
    car = cars.set_index("car_id").loc[car_id, list(features.CATEGORICAL_COLUMNS)]
    assert dict(zip(levels.column_name, levels.level)) == car.dropna().to_dict()


def test_make_pairs_match_brute_force(spark, rough, make_counts):
    expected = [
        (a, b, edit_distance(a, b), make_counts[a], make_counts[b], is_close(a, b))
        for a, b in combinations(sorted(make_counts), 2)
        if edit_distance(a, b) <= 3
    ]
    assert_same_rows(makes.car_make_spelling_pairs(spark, rough.dir), expected)


def test_make_clusters_match_brute_force(spark, rough, make_counts):
    expected = brute_force.spelling_groups(make_counts, is_close)
    assert_same_rows(makes.car_make_spelling_groups(spark, rough.dir), expected)


def test_complete_linkage_make_clusters_match_brute_force(spark, rough, make_counts):
    expected = brute_force.complete_linkage_groups(make_counts, max_edits=3)
    assert_same_rows(makes.car_make_complete_linkage(spark, rough.dir), expected)


def test_regression_summary_matches_reference_fit(spark, rough, design):
    x, y = design
    fit = brute_force.least_squares(x, y)
    rows = zip(
        ["intercept", *x], fit.estimates, fit.std_errors, fit.statistics, fit.p_values
    )
    expected = [(*row, fit.r_squared, fit.adjusted_r_squared, len(x)) for row in rows]
    assert_same_rows(regression.car_price_ols(spark, rough.dir), expected)


def test_vif_matches_per_feature_regressions(spark, rough, design):
    ranked = sorted(
        zip(brute_force.least_squares(*design).inflation, design[0]), reverse=True
    )
    expected = [(term, vif, rank) for rank, (vif, term) in enumerate(ranked, start=1)]
    assert_same_rows(regression.car_price_vif(spark, rough.dir), expected)


def test_stepwise_selection_matches_brute_force(spark, rough, design):
    expected = brute_force.stepwise(brute_force.least_squares, *design)
    assert len(expected) > 2
    assert_same_rows(
        regression.car_price_step_aic(spark, rough.dir), expected, tolerance=1e-10
    )


def test_backward_elimination_matches_reference_fits(spark, rough, design):
    x, y = design
    expected = {}
    for step in range(1, x.shape[1] + 1):
        fit = brute_force.least_squares(x, y)
        for term, *stats in zip(
            x, fit.estimates[1:], fit.statistics[1:], fit.inflation
        ):
            expected[term] = [term, None, None, *stats, fit.adjusted_r_squared]
        if fit.p_values[1:].max() >= 0.001:
            reason = "p_value"
            term = x.columns[fit.p_values[1:].argmax()]
        elif fit.inflation.max() > 5:
            reason = "vif"
            term = x.columns[fit.inflation.argmax()]
        else:
            break
        expected[term][1:3] = step, reason
        x = x.drop(columns=term)
    assert {row[2] for row in expected.values()} == {"p_value", "vif", None}
    assert_same_rows(
        regression.car_price_backward_elimination(spark, rough.dir), expected.values()
    )


def test_holdout_comparison_matches_reference_fits(spark, rough, cars):
    model_df = cars.dropna(subset=["price", "carwidth", "horsepower", "enginelocation"])
    model_df = model_df.assign(front=(model_df.enginelocation == "front").astype(float))
    train = model_df[model_df.car_id % 10 < 7]
    test = model_df[model_df.car_id % 10 >= 7]
    expected = []
    for name, terms in regression.SHORTLISTED_MODELS.items():
        fit = brute_force.least_squares(train[list(terms)], train.price)
        predicted = brute_force.with_intercept(test[list(terms)]) @ fit.estimates
        r = np.corrcoef(test.price, predicted)[0, 1]
        expected.append((name, len(train), len(test), fit.adjusted_r_squared, r, r * r))
    assert_same_rows(
        regression.car_price_holdout_comparison(spark, rough.dir), expected
    )


def test_job_prices_all_complete_cases_and_generalises_to_test_set(
    spark, rough, cars, tmp_path
):
    prices = car_price_model(spark, rough.dir, str(tmp_path)).toPandas()
    complete_cases = cars.dropna().query("car_name != ''")
    assert_same_rows(
        zip(prices.car_id, prices.price),
        zip(complete_cases.car_id, complete_cases.price),
    )
    assert np.isfinite(prices.predicted_price).all()

    train = prices.query("split == 'train'")
    test = prices.query("split == 'test'")
    assert train.predicted_price.mean() == pytest.approx(train.price.mean())
    assert prices.test_r2.unique() == pytest.approx(
        [test.price.corr(test.predicted_price) ** 2]
    )
    assert prices.test_r2[0] >= 0.82

    tables = read_report_tables(spark, car_price_model, tmp_path)
    terms = tables["coefficients"].query("term != 'intercept'")
    assert (terms.p_value < 0.001).all() and (terms.vif <= 5).all()
    corrections = dict(
        zip(tables["similar_makes"].spelling, tables["similar_makes"].make)
    )
    assert corrections["wr"] == "wolkenritt" and corrections["torvélla"] == "torvella"
    assert tables["repeated_rows"].distinct_rows.item() == len(cars)
    assert_train_split_ratio(prices.split)

    inflated_price_sql = (
        f"if(car_id IN {test.car_id.tolist()}, 3 * price, price) AS price"
    )
    dataset = rough.variant(
        tmp_path / "data", cars=f"SELECT * REPLACE ({inflated_price_sql}) FROM cars"
    )
    refitted = car_price_model(spark, dataset.dir).select("car_id", "predicted_price")
    assert_same_rows(refitted, prices[refitted.columns].values)


def test_model_considers_all_levels_of_high_cardinality_make(spark, large, tmp_path):
    # Generate 300 synthetic makes, each with its own price offset.
    cars_sql = """SELECT * REPLACE (md5((car_id % 300)::TEXT)[:14] || ' gt' AS car_name,
        price + 150 * (car_id % 300) AS price) FROM cars"""
    prices = car_price_model(
        spark, large.variant(tmp_path / "data", cars=cars_sql).dir, str(tmp_path)
    )
    levels = read_report_tables(spark, car_price_model, tmp_path)["model_levels"]
    effects = levels.query("column_name == 'make'")
    assert len(effects) == 300 and (effects.effect != 0).sum() > 250
    assert prices.first().test_r2 >= 0.9


def test_quotes_match_job_predictions_and_stay_accurate_with_missing_values(
    spark, tables, tmp_path
):
    quotes = car_price_quotes(spark, tables.dir, str(tmp_path)).toPandas()
    assert sorted(zip(quotes.car_id)) == tables.rows(
        "SELECT DISTINCT car_id FROM cars ORDER BY 1"
    )
    assert np.isfinite(quotes.quoted_price).all()
    assert quotes.price_gap.equals(quotes.price - quotes.quoted_price)

    prices = read_report_tables(spark, car_price_model, tmp_path)["prices"]
    new_cars = quotes[quotes.is_new]
    known_cars = quotes[~quotes.is_new][["car_id", "quoted_price"]]
    assert_same_rows(
        known_cars.values, prices[["car_id", "predicted_price"]].values, tolerance=1e-12
    )
    assert new_cars.price.corr(new_cars.quoted_price) ** 2 >= 0.8


def test_adding_terms_back_matches_reference_fits_with_make_dummies(
    spark, rough, cars, tmp_path
):
    cars_with_make = cars.merge(rough.frame(plain_sql.CARS_CLEAN)[["car_id", "make"]])
    model_df = cars_with_make[
        ["car_id", "price", "make", *features.NUMERIC_COLUMNS]
    ].dropna()
    train = model_df[model_df.car_id % 10 < 7]
    test = model_df[model_df.car_id % 10 >= 7]
    train_dummies = pd.get_dummies(train.make, dtype=float)
    test_dummies = pd.DataFrame(
        {make: test.make == make for make in train_dummies}, dtype=float
    )
    test_dummies[~test.make.isin(train.make)] += train_dummies.mean()

    def fit_and_evaluate(terms: list[str]) -> tuple[brute_force.Regression, float]:
        fit = brute_force.least_squares(
            train[terms].join(train_dummies.iloc[:, 1:]), train.price
        )
        x_test = brute_force.with_intercept(test[terms].join(test_dummies.iloc[:, 1:]))
        return fit, np.corrcoef(test.price, x_test @ fit.estimates)[0, 1] ** 2

    terms = list(features.NUMERIC_COLUMNS)
    while True:
        fit, test_r2 = fit_and_evaluate(terms)
        p_values = fit.p_values[1 : len(terms) + 1]
        vifs = fit.inflation[: len(terms)]
        if p_values.max() < 0.001 and vifs.max() <= 5:
            break
        del terms[(p_values if p_values.max() >= 0.001 else vifs).argmax()]
    expected = [("none", None, None, fit.adjusted_r_squared, test_r2)]
    for term in set(features.NUMERIC_COLUMNS) - set(terms):
        fit, test_r2 = fit_and_evaluate([term, *terms])
        stats = fit.statistics[1], fit.inflation[0], fit.adjusted_r_squared
        expected.append((term, *stats, test_r2))
    assert_same_rows(
        regression.car_price_add_back(spark, rough.dir, str(tmp_path)), expected
    )
    reported_terms = read_report_tables(spark, regression.car_price_add_back, tmp_path)[
        "coefficients"
    ].term
    assert set(reported_terms) & set(features.NUMERIC_COLUMNS) == set(terms)
