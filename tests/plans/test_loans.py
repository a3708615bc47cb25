import math
from bisect import bisect_left, bisect_right

import numpy as np
import pandas as pd
import pytest

from tallyforge.plans.loans import (
    attributes,
    cleaning,
    distributions,
    employers,
    plain_sql,
)
from tallyforge.plans.loans.job import loan_default_drivers
from tallyforge.plans.loans.risk import loan_default_model, score_loans
from tallyforge.sources.reports import get_report_folder
from tests import brute_force
from tests.support import assert_same_rows, name_of, read_report_tables

QUERY_CASES = [
    (cleaning.loans_clean, plain_sql.LOANS_CLEAN),
    (cleaning.loan_repeated_keys, plain_sql.LOAN_REPEATED_KEYS),
    (distributions.loan_numeric_summary, plain_sql.LOAN_NUMERIC_SUMMARY),
    (distributions.loan_break_histograms, plain_sql.LOAN_BREAK_HISTOGRAMS),
    (distributions.loan_dti_histogram, plain_sql.LOAN_DTI_HISTOGRAM),
    (distributions.loan_rate_amount_grid, plain_sql.LOAN_RATE_AMOUNT_GRID),
    (distributions.loan_income_bands, plain_sql.LOAN_INCOME_BANDS),
    (distributions.loan_dti_density, plain_sql.LOAN_DTI_DENSITY),
    (distributions.loan_state_bubbles, plain_sql.LOAN_STATE_BUBBLES),
    (attributes.loan_grade_breakdown, plain_sql.LOAN_GRADE_BREAKDOWN),
    (attributes.loan_first_seen_codes, plain_sql.LOAN_FIRST_SEEN_CODES),
    (attributes.loan_correlation_matrix, plain_sql.LOAN_CORRELATION_MATRIX),
]
CHART_TABLE_SQL = {
    "columns": plain_sql.LOANS_DROP_CONSTANT_COLUMNS,
    "dti_density": plain_sql.LOAN_DTI_DENSITY,
    "correlations": plain_sql.LOAN_CORRELATION_MATRIX,
    "amount_and_income_histograms": plain_sql.LOAN_BREAK_HISTOGRAMS,
    "dti_histogram": plain_sql.LOAN_DTI_HISTOGRAM,
    "rate_amount_grid": plain_sql.LOAN_RATE_AMOUNT_GRID,
    "grades": plain_sql.LOAN_GRADE_BREAKDOWN,
    "repeated_ids": plain_sql.LOAN_REPEATED_KEYS,
}


@pytest.mark.parametrize("query, sql", QUERY_CASES, ids=name_of)
def test_query_matches_plain_sql(spark, rough, query, sql):
    assert rough.check(query(spark, rough.dir), sql) > 0


def test_numeric_summary_lists_every_measure_for_empty_input(spark, empty):
    summary_df = distributions.loan_numeric_summary(spark, empty.dir)
    assert empty.check(summary_df, plain_sql.LOAN_NUMERIC_SUMMARY) == 8


def test_constant_columns_are_dropped_from_output(spark, rough, tmp_path):
    decisions_df = cleaning.loans_drop_constant_columns(spark, rough.dir, str(tmp_path))
    rough.check(decisions_df, plain_sql.LOANS_DROP_CONSTANT_COLUMNS)

    loans = read_report_tables(spark, cleaning.loans_drop_constant_columns, tmp_path)[
        "loans"
    ]
    retained_columns = decisions_df.where("kept").orderBy("kept_position").collect()
    assert list(loans.columns) == [row.column_name for row in retained_columns]
    assert "dti_joint" not in loans and "tax_liens" in loans
    assert [(len(loans),)] == rough.rows("SELECT count(*) FROM loans")


def test_job_publishes_cleaned_loans_and_all_chart_tables(spark, rough, tmp_path):
    result_df = loan_default_drivers(spark, rough.dir, str(tmp_path))
    rough.check(result_df, plain_sql.LOAN_DEFAULT_DRIVERS)

    tables = read_report_tables(spark, loan_default_drivers, tmp_path)
    assert all(
        len(tables[name])
        for name in ("states", "status_by_attribute", "missing_values")
    )
    report_folder = get_report_folder(spark, "loan_default_drivers", str(tmp_path))
    for name, sql in CHART_TABLE_SQL.items():
        assert rough.check(report_folder.read(name), sql) > 0
    loans = tables["loans"]
    assert (
        loans.emp_title.notna().all()
        and loans.int_rate.max() < 1
        and "dti_joint" not in loans
    )


def test_approximate_quantiles_are_observed_values_within_rank_tolerance(spark, tables):
    incomes = tables.frame("""
        SELECT coalesce(nullif(addr_state, 'NA'), '') AS state, annual_inc FROM loans
        WHERE annual_inc IS NOT NULL ORDER BY annual_inc""")
    groups = {
        ("state", state): list(x) for state, x in incomes.groupby("state").annual_inc
    }
    groups["all", ""] = list(incomes.annual_inc)

    rows = distributions.loan_income_quantiles_approx(spark, tables.dir).collect()
    assert len(rows) == 16 * len(groups)
    for row in rows:
        values = groups[row.grain, row.addr_state or ""]
        min_rank = bisect_left(values, row.income) + 1
        max_rank = bisect_right(values, row.income)
        tolerance = 0.001 * len(values) + 1
        assert row.loan_count == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(values) * row.percent_point / 100
            <= max_rank + tolerance
        )
        assert row.income == {0: values[0], 100: values[-1]}.get(
            row.percent_point, row.income
        )


def test_state_bubbles_cover_only_the_fifty_states(spark, rough):
    bubbles = distributions.loan_state_bubbles(spark, rough.dir).toPandas()
    expected = rough.rows("""
        SELECT addr_state, median(annual_inc), count(*) FILTER (loan_status = 'Charged Off') AS bad,
               count(*) FILTER (loan_status = 'Fully Paid') AS good, sqrt(bad), sqrt(good)
        FROM loans
        WHERE addr_state ~ '[A-Z]{2}' AND addr_state NOT IN ('DC', 'PR', 'NA')
        GROUP BY addr_state""")
    assert_same_rows(
        bubbles.drop(columns=["state_name", "longitude", "latitude"]).values, expected
    )

    new_york = bubbles.set_index("addr_state").loc["NY"]
    assert new_york.state_name == "New York"
    assert -79 < new_york.longitude < -73 and 41 < new_york.latitude < 45


def test_default_model_auc_and_calibration_on_test_split(spark, large, tmp_path):
    scores = loan_default_model(spark, large.dir, str(tmp_path)).toPandas()
    test = scores.query("split == 'test'")
    labeled = scores.query("split != 'score'")
    auc = brute_force.area_under_roc(test.actual, test.probability)
    assert auc >= 0.68
    assert test.probability.mean() == pytest.approx(test.actual.mean(), abs=0.02)
    assert len(test) == pytest.approx(
        0.3 * len(labeled), abs=4 * math.sqrt(0.21 * len(labeled))
    )

    tables = read_report_tables(spark, loan_default_model, tmp_path)
    assert tables["test_ks"].auc.item() == pytest.approx(auc)
    assert tables["test_gain_and_lift"].gain.max() == 100
    assert "int_rate" in set(tables["coefficients"].term)


def test_default_model_scores_latest_record_per_loan(spark, rough, tmp_path):
    scores_df = loan_default_model(spark, rough.dir, str(tmp_path))
    expected = rough.rows("""
        SELECT DISTINCT ON (loan_id) loan_id,
               CASE loan_status WHEN 'Charged Off' THEN 1 WHEN 'Fully Paid' THEN 0 END AS actual,
               actual IS NULL, true
        FROM loans ORDER BY line_no DESC""")
    result_df = scores_df.selectExpr(
        "loan_id", "actual", "split = 'score'", "probability BETWEEN 0 AND 1"
    )
    assert_same_rows(result_df, expected)

    model_path = get_report_folder(
        spark, "loan_default_model", str(tmp_path)
    ).current_path()
    rescored_df = score_loans(cleaning.read_loans(spark, rough.dir), model_path)
    assert_same_rows(rescored_df, scores_df.select(rescored_df.columns).collect())


def test_rare_high_risk_grade_has_its_own_coefficient(spark, rough, tmp_path):
    predicate = """loan_id IN (SELECT loan_id FROM loans GROUP BY loan_id
        HAVING list(loan_status) = ['Charged Off'] ORDER BY loan_id LIMIT 5)"""
    loans_sql = f"SELECT * REPLACE (if({predicate}, 'Z', grade) AS grade) FROM loans"
    loan_default_model(
        spark, rough.variant(tmp_path / "data", loans=loans_sql).dir, str(tmp_path)
    )
    terms = read_report_tables(spark, loan_default_model, tmp_path)[
        "coefficients"
    ].set_index("term")
    assert (
        terms.estimate["grade=Z"] > 1
        and terms.converged.all()
        and (terms.penalty == 1).all()
    )


def test_employer_effects_match_one_hot_ridge_logistic_fit(spark, rough, tmp_path):
    loans = rough.frame(
        "SELECT DISTINCT ON (loan_id) * FROM loans ORDER BY line_no DESC"
    )
    levels = (
        loans[list(employers.CATEGORICAL_FEATURES)]
        .replace(["", "NA"], None)
        .fillna("NotGiven")
    )
    labels = loans.loan_status.map({"Charged Off": 1, "Fully Paid": 0})
    x = pd.get_dummies(levels)
    is_labeled = labels.notna()
    coefficients = brute_force.ridge_logistic(
        x[is_labeled], labels[is_labeled], penalty=10
    )
    odds_ratios = pd.Series(np.exp(coefficients[1:]), x.columns)[
        "emp_title_" + levels.emp_title
    ]
    probabilities = 1 / (1 + np.exp(-brute_force.with_intercept(x) @ coefficients))
    counts = is_labeled.groupby(levels.emp_title).transform("sum")
    outcomes = labels.astype(object).where(is_labeled, None)

    scores_df = employers.loan_employer_risk(spark, rough.dir, str(tmp_path))
    expected = zip(
        loans.loan_id, outcomes, levels.emp_title, counts, odds_ratios, probabilities
    )
    assert_same_rows(scores_df, expected)
    tables = read_report_tables(spark, employers.loan_employer_risk, tmp_path)
    assert tables["fit"].converged.item()
    assert len(tables["effects"]) == 1 + x[is_labeled].any().sum() > 500
    model_path = get_report_folder(
        spark, "loan_employer_risk", str(tmp_path)
    ).current_path()
    rescored_df = employers.score_by_employer(
        cleaning.read_loans(spark, rough.dir), model_path
    )
    assert_same_rows(rescored_df, scores_df.select(rescored_df.columns).collect())


def test_employer_risk_has_counts_but_null_estimates_when_no_loans_default(
    spark, rough, tmp_path
):
    no_defaults = rough.variant(
        tmp_path, loans="FROM loans WHERE loan_status != 'Charged Off'"
    )
    assert no_defaults.check(
        employers.loan_employer_risk(spark, no_defaults.dir),
        """SELECT loan_id, if(loan_status = 'Fully Paid', 0, NULL) AS actual,
               if(emp_title NOT IN ('', 'NA'), emp_title, 'NotGiven') AS employer,
               count(actual) OVER (PARTITION BY employer) AS employer_loans,
               NULL AS employer_odds_ratio, NULL AS probability
           FROM (SELECT DISTINCT ON (loan_id) * FROM loans ORDER BY line_no DESC)""",
    )
