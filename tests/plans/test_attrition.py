import math

import numpy as np
import pandas as pd
import pytest

from tallyforge.plans.attrition import (
    attendance,
    exploration,
    load,
    plain_sql,
    regression,
    scorecard,
    scoring,
    staff,
)
from tallyforge.plans.attrition.job import attrition_model
from tallyforge.sources.reports import get_report_folder
from tests import brute_force
from tests.support import (
    assert_same_rows,
    assert_train_split_ratio,
    name_of,
    read_report_tables,
)

QUERY_CASES = [
    (attendance.attendance_daily_hours, plain_sql.ATTENDANCE_DAILY_HOURS),
    (attendance.attendance_sheet_audit, plain_sql.ATTENDANCE_SHEET_AUDIT),
    (staff.employee_zscores, plain_sql.EMPLOYEE_ZSCORES),
    (exploration.attrition_by_category, plain_sql.ATTRITION_BY_CATEGORY),
    (exploration.employee_histograms, plain_sql.EMPLOYEE_HISTOGRAMS),
    (exploration.employee_box_stats, plain_sql.EMPLOYEE_BOX_STATS),
    (exploration.employee_income_outliers, plain_sql.EMPLOYEE_INCOME_OUTLIERS),
    (exploration.employee_correlations, plain_sql.EMPLOYEE_CORRELATIONS),
    (exploration.attendance_histograms, plain_sql.ATTENDANCE_HISTOGRAMS),
    (exploration.attendance_box_stats, plain_sql.ATTENDANCE_BOX_STATS),
    (scorecard.attrition_confusion_metrics, plain_sql.ATTRITION_CONFUSION_METRICS),
    (scorecard.attrition_cutoff_sweep, plain_sql.ATTRITION_CUTOFF_SWEEP),
    (scorecard.attrition_roc_curve, plain_sql.ATTRITION_ROC_CURVE),
    (scorecard.attrition_ks_statistic, plain_sql.ATTRITION_KS_STATISTIC),
    (scorecard.attrition_gain_lift, plain_sql.ATTRITION_GAIN_LIFT),
]


@pytest.fixture(scope="module")
def design(rough):
    """Return the feature matrix and target for the compact model."""
    rows = rough.frame(f"""
        SELECT {", ".join(staff.NUMERIC_COLUMNS)}, marital_status = 'Single' AS single,
               business_travel = 'Travel_Frequently' AS frequent_travel,
               gender = 'Female' AS female, attrition = 'Yes' AS has_left
        FROM employees WHERE COLUMNS(*) IS NOT NULL""").astype(float)
    return rows.drop(columns="has_left"), rows.has_left


@pytest.mark.parametrize("query, sql", QUERY_CASES, ids=name_of)
def test_query_matches_plain_sql(spark, rough, query, sql):
    assert rough.check(query(spark, rough.dir), sql) > 0


def test_master_keeps_non_constant_columns_and_reconciles_row_counts(
    spark, rough, tmp_path
):
    master = staff.attrition_master(spark, rough.dir, str(tmp_path))
    row_count = rough.check(master, plain_sql.ATTRITION_MASTER)

    tables = read_report_tables(spark, staff.attrition_master, tmp_path)
    attributes = {
        *staff.CATEGORICAL_COLUMNS,
        *staff.NUMERIC_COLUMNS,
        *staff.BADGE_MEASURES,
    }
    assert set(tables["master"].columns) == {"employee_id", "attrition", *attributes}
    losses = tables["losses"].iloc[0]
    assert losses.kept == row_count == len(tables["master"])
    assert (
        losses.employees
        == losses.kept + losses.lost_without_hours + losses.lost_to_nulls
    )


def test_dummies_agree_in_long_and_wide_form(spark, rough, tmp_path):
    long_df = staff.employee_dummies(spark, rough.dir, str(tmp_path))
    cell_count = rough.check(long_df, plain_sql.EMPLOYEE_DUMMIES)

    wide_df = read_report_tables(spark, staff.employee_dummies, tmp_path)[
        "indicators"
    ].set_index("employee_id")
    assert (
        wide_df.size == cell_count
        and wide_df.values.sum() == long_df.where("flag = 1").count()
    )
    assert wide_df["job_level=10"].sum() == wide_df["department=R.&`D`"].sum() == 1


def test_staff_files_are_joined_on_employee_id(spark, rough, tmp_path):
    employees = rough.frame("FROM employees").convert_dtypes().set_index("employee_id")
    survey_cols = [
        list(load.EMPLOYEE_SURVEY_COLUMNS),
        list(load.MANAGER_SURVEY_COLUMNS),
    ]
    parts = [
        employees.drop(columns=sum(survey_cols, [])),
        *(employees[cols] for cols in survey_cols),
    ]
    paths = [str(tmp_path / f"{i}.csv") for i in range(3)]
    for i, (part, path) in enumerate(zip(parts, paths), start=1):
        part.drop(index=i).sample(frac=1, random_state=i).to_csv(path)
    rough.check(load.load_staff(spark, *paths), "FROM employees WHERE employee_id > 3")


def test_train_split_is_near_seventy_percent_in_each_subgroup(spark, tables):
    split = staff.employee_train_test_split(spark, tables.dir).toPandas()
    is_lower_half = split.employee_id <= split.employee_id.median()
    for subgroup in (
        split,
        split[is_lower_half],
        split[~is_lower_half],
        split[split.attrition == "Yes"],
    ):
        tolerance = 2 * math.sqrt(len(subgroup)) + 1
        assert (subgroup.split == "train").sum() == pytest.approx(
            0.7 * len(subgroup), abs=tolerance
        )


def test_logistic_summary_matches_reference_fit(spark, rough, design):
    x, y = design
    fit = brute_force.logistic(x, y)
    columns = (
        fit.estimates,
        fit.std_errors,
        fit.statistics,
        fit.p_values,
        [None, *fit.inflation],
    )
    expected = [(*row, fit.aic, len(x)) for row in zip(["intercept", *x], *columns)]
    assert_same_rows(regression.attrition_logit_fit(spark, rough.dir), expected)


def test_stepwise_selection_matches_brute_force(spark, rough, design):
    expected = brute_force.stepwise(brute_force.logistic, *design)
    assert len(expected) > 2
    assert_same_rows(
        regression.attrition_step_aic(spark, rough.dir), expected, tolerance=1e-9
    )


def test_backward_elimination_matches_reference_fits(spark, rough, design):
    x, y = design
    expected = {}
    for step in range(1, x.shape[1] + 1):
        fit = brute_force.logistic(x, y)
        for term, *stats in zip(
            x, fit.estimates[1:], fit.statistics[1:], fit.inflation
        ):
            expected[term] = [term, None, None, *stats]
        candidate_vifs = fit.inflation * (fit.p_values[1:] >= 0.001)
        if not candidate_vifs.any():
            break
        reason, criterion = (
            ("vif", candidate_vifs)
            if candidate_vifs.max() > 2
            else ("p_value", fit.p_values[1:])
        )
        expected[x.columns[criterion.argmax()]][1:3] = step, reason
        x = x.drop(columns=x.columns[criterion.argmax()])
    assert_same_rows(
        regression.attrition_backward_elimination(spark, rough.dir), expected.values()
    )


def test_job_predicts_holdout_attrition_at_balanced_cutoff(spark, large, tmp_path):
    scores = attrition_model(spark, large.dir, str(tmp_path)).toPandas()
    master = large.frame(plain_sql.ATTRITION_MASTER)
    labels = zip(master.employee_id, (master.attrition == "Yes").astype(int))
    assert_same_rows(zip(scores.employee_id, scores.actual), labels)

    test = scores.query("split == 'test'")
    cutoffs = np.linspace(0.01, 0.8, 100)
    predicted_positive = test.probability.values[:, None] >= cutoffs
    sensitivity = predicted_positive[test.actual == 1].mean(axis=0)
    specificity = 1 - predicted_positive[test.actual == 0].mean(axis=0)
    balanced_idx = np.abs(sensitivity - specificity).argmin()
    assert scores.cutoff.unique() == pytest.approx([cutoffs[balanced_idx]])
    assert (scores.predicted == (scores.probability >= scores.cutoff)).all()
    assert sensitivity[balanced_idx] + specificity[balanced_idx] >= 1.4

    tables = read_report_tables(spark, attrition_model, tmp_path)
    assert (tables["coefficients"].query("term != 'intercept'").p_value < 0.001).all()
    assert (
        len(tables["test_gain_and_lift"]) == 10 and len(tables["test_confusion"]) == 2
    )
    expected_ks = sensitivity[balanced_idx] + specificity[balanced_idx] - 1
    assert tables["test_ks"].ks_at_cutoff.item() == pytest.approx(expected_ks)
    assert not {"over18", "employee_count", "standard_hours"} & set(
        tables["master"].columns
    )
    assert_train_split_ratio(scores.split)

    report = get_report_folder(spark, "attrition_model", str(tmp_path))
    rescored = scoring.score_staff(report.read("master"), report.current_path()).drop(
        "status"
    )
    assert_same_rows(rescored, scores[rescored.columns].values)


def test_job_selects_significant_terms_on_small_dataset_without_test_label_leakage(
    spark, rough, tmp_path
):
    scores = attrition_model(spark, rough.dir, str(tmp_path)).toPandas()
    terms = read_report_tables(spark, attrition_model, tmp_path)["coefficients"].query(
        "term != 'intercept'"
    )
    assert len(terms) and (terms.p_value < 0.001).all() and terms.converged.all()

    test_ids = scores.query("split == 'test'").employee_id.tolist()
    flipped_label_sql = (
        f"if(employee_id IN {test_ids}, if(attrition = 'Yes', 'No', 'Yes'), attrition)"
    )
    employees_sql = (
        f"SELECT * REPLACE ({flipped_label_sql} AS attrition) FROM employees"
    )
    dataset = rough.variant(
        tmp_path / "data", employees=employees_sql, attendance="FROM attendance"
    )
    refitted = attrition_model(spark, dataset.dir).select("employee_id", "probability")
    assert_same_rows(refitted, scores[refitted.columns].values)


def test_high_cardinality_job_role_is_kept_as_single_feature(spark, large, tmp_path):
    # Generate 400 synthetic roles, with most attrition concentrated in the first 100.
    role_sql = (
        "hash(employee_id) % if(attrition = 'Yes' AND employee_id % 3 > 0, 100, 400)"
    )
    employees_sql = (
        f"SELECT * REPLACE ('role ' || {role_sql} AS job_role) FROM employees"
    )
    dataset = large.variant(
        tmp_path / "data", employees=employees_sql, attendance="FROM attendance"
    )
    test = (
        attrition_model(spark, dataset.dir, str(tmp_path))
        .where("split = 'test'")
        .toPandas()
    )
    tables = read_report_tables(spark, attrition_model, tmp_path)
    assert len(tables["model_levels"].query("column_name == 'job_role'")) == 400
    terms = tables["coefficients"].query("term != 'intercept'")
    assert terms.converged.all() and (terms.p_value < 0.001).all() and len(terms) < 40
    assert brute_force.area_under_roc(test.actual, test.probability) > 0.88


def test_new_staff_probabilities_match_reference_fit(spark, large, tmp_path):
    train = large.frame("FROM employees").replace(["", "NA"], None).dropna()
    new_staff = large.frame("""
        SELECT DISTINCT * FROM personnel LEFT JOIN employee_survey USING (employee_id)
        LEFT JOIN manager_survey USING (employee_id)""").replace(["", "NA"], None)
    new_staff = new_staff.set_index("employee_id")[
        [*staff.NUMERIC_COLUMNS, *staff.CATEGORICAL_COLUMNS]
    ]
    has_known_levels = np.all(
        [new_staff[name].isin(train[name]) for name in staff.CATEGORICAL_COLUMNS],
        axis=0,
    )
    skip_reasons = ("incomplete", "unseen_level")
    statuses = np.select(
        [new_staff.isna().any(axis=1), ~has_known_levels], skip_reasons, "scored"
    )

    combined = pd.concat([train[new_staff.columns], new_staff[statuses == "scored"]])
    x = pd.get_dummies(
        combined, columns=list(staff.CATEGORICAL_COLUMNS), drop_first=True
    )
    fit = brute_force.logistic(x[: len(train)], train.attrition == "Yes")
    probabilities = iter(
        1 / (1 + np.exp(-brute_force.with_intercept(x[len(train) :]) @ fit.estimates))
    )
    expected = [
        (
            employee_id,
            status,
            *(
                (p := next(probabilities), p >= 0.17)
                if status == "scored"
                else (None, None)
            ),
        )
        for employee_id, status in zip(new_staff.index, statuses)
    ]
    assert_same_rows(
        scoring.attrition_new_staff_scoring(spark, large.dir, str(tmp_path)), expected
    )
    not_scored = read_report_tables(
        spark, scoring.attrition_new_staff_scoring, tmp_path
    )["not_scored"]
    assert_same_rows(
        not_scored.values,
        [(reason, (statuses == reason).sum()) for reason in skip_reasons],
    )


def test_confusion_report_is_consistent_with_plain_sql_counts(spark, rough):
    def binomial_upper_tail(successes: int, trials: int, p: float) -> float:
        outcomes = range(successes, trials + 1)
        return sum(
            math.comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in outcomes
        )

    report = sorted(scorecard.attrition_confusion_report(spark, rough.dir).collect())
    counts = sorted(rough.rows(plain_sql.ATTRITION_CONFUSION_METRICS))
    for row, (cutoff, tp, fp, tn, fn, accuracy, *rates) in zip(
        report, counts, strict=True
    ):
        total, correct = tp + fp + tn + fn, tp + tn
        chance_agreement = ((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp)) / total**2
        kappa = (accuracy - chance_agreement) / (1 - chance_agreement)
        no_info_rate = max(tp + fn, tn + fp) / total
        expected = (
            cutoff,
            kappa,
            tp / (tp + fp),
            tn / (tn + fn),
            np.mean(rates),
            no_info_rate,
        )
        assert row[:6] == pytest.approx(expected)
        assert binomial_upper_tail(correct, total, row.accuracy_lower) == pytest.approx(
            0.025
        )
        assert binomial_upper_tail(
            correct + 1, total, row.accuracy_upper
        ) == pytest.approx(0.975)
        mcnemar = brute_force.chi_squared_tail((abs(fp - fn) - 1) ** 2 / (fp + fn), 1)
        p_values = np.maximum(
            [binomial_upper_tail(correct, total, no_info_rate), mcnemar], 2e-16
        )
        assert row[-2:] == pytest.approx(p_values, rel=1e-6, abs=0)
