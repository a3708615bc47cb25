"""End-to-end job to train, evaluate and apply the attrition model."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from tallyforge.models.additive import AdditiveModel, Inputs
from tallyforge.models.design import Levels
from tallyforge.models.logistic import FitConfig, logistic_regression, probability
from tallyforge.models.selection import (
    EliminationRule,
    vif_first_rule,
    prune_terms,
    steps_table,
    stepwise_aic,
    select_levels_by_aic,
)
from tallyforge.operators import evaluation
from tallyforge.operators.profiling import find_non_constant_columns
from tallyforge.operators.sizing import spread
from tallyforge.plans.attrition import staff
from tallyforge.plans.attrition.attendance import Timesheet, irregular_ids
from tallyforge.plans.attrition.regression import MAX_VIF, MAX_P_VALUE
from tallyforge.plans.attrition.scorecard import DEFAULT_CUTOFF
from tallyforge.sources.reports import Report, publish_report
from tallyforge.sources.tables import read_attendance, read_table
from tallyforge.sources.workspace import materialize, release

# Regularization keeps the coefficients finite when a small group has no leavers (separation).
FIT_CONFIG = FitConfig(penalty=1.0)


def attrition_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_p_value: float = MAX_P_VALUE,
    fitting: FitConfig = FIT_CONFIG,
) -> DataFrame:
    """Fit and prune a logistic attrition model, select its cutoff and score all employees.

    Every level in the training set is a candidate, and only terms below `max_p_value` are kept; small
    datasets may need a higher limit. Publishes the input checks, master table, selection steps,
    coefficients, model and test metrics. Returns each employee's probability and prediction.
    """
    employees = read_table(spark, data_dir, "employees")
    sheets = read_attendance(spark, data_dir)
    with publish_report(spark, "attrition_model", output_dir) as report:
        report.add("irregular_ids", irregular_ids, sheets, employees)
        presence = Timesheet.of(sheets).presence()
        report.add("losses", staff.master_losses, employees, presence)
        labels = {"actual": staff.has_left(), "split": staff.split()}
        master = materialize(
            staff.build_staff_master(employees, presence).withColumns(labels)
        )
        feature_cols = find_non_constant_columns(
            master.drop("employee_id", "attrition", *labels)
        )
        report.add(
            "master", master.select, "employee_id", "attrition", *feature_cols, *labels
        )

        train = master.filter(col("split") == "train").select("actual", *feature_cols)
        model = _select_model(
            report, train, vif_first_rule(max_p_value, MAX_VIF), fitting
        )
        attrition_prob = probability(col("score")).alias("probability")
        scored = materialize(
            model.score(master).select("employee_id", *labels, attrition_prob)
        )

        cutoff = _evaluate(report, scored.filter(col("split") == "test"))
        replace(model, cutoff=cutoff).store(report)
        predicted = (col("probability") >= cutoff).cast("int")
        predictions = scored.withColumns(
            {"cutoff": lit(cutoff), "predicted": predicted}
        )
        scores = report.write("scores", predictions)
    release(master, scored)
    return scores


def _select_model(
    report: Report, train: DataFrame, rule: EliminationRule, fitting: FitConfig
) -> AdditiveModel:
    """Select terms by AIC, then prune them by variance inflation factor and p-value.

    Each search starts on a local approximation of the latest fit, which scans no data, then continues
    with exact fits until it converges. High-cardinality categorical features are handled first.
    """
    spark = train.sparkSession
    dtypes = dict(train.drop("actual").dtypes)
    categorical = [
        name
        for name in dtypes
        if name in staff.CATEGORICAL_COLUMNS or dtypes[name] == "string"
    ]
    inputs = Inputs.of(
        train, [name for name in dtypes if name not in categorical], categorical
    )
    design = spread(train), inputs.terms, col("actual")

    def compute_full_model_aic(levels: Levels) -> float:
        with logistic_regression(*design, levels, fitting) as candidate:
            return candidate.fit().aic

    inputs = replace(
        inputs, levels=select_levels_by_aic(inputs.levels, compute_full_model_aic)
    )
    with logistic_regression(*design, inputs.levels, fitting) as regression:
        regression.fit()
        screened, screening_steps = stepwise_aic(regression.nearby)
        selected, selection_steps = stepwise_aic(regression, screened.terms)
        fit = prune_terms(
            regression, rule, prune_terms(regression.nearby, rule, selected.terms).terms
        )
    report.add("aic_screening", steps_table, spark, screening_steps)
    report.add("aic_steps", steps_table, spark, selection_steps)
    report.add("coefficients", fitting.coefficients, spark, fit)
    return inputs.model(spark, fit)


def _evaluate(report: Report, test: DataFrame) -> float:
    """Report test metrics and return the cutoff where sensitivity and specificity are closest."""
    report.add("test_gain_and_lift", evaluation.gain_and_lift, test, "employee_id")
    roc_future = report.add("test_roc_curve", evaluation.roc_curve, test)
    sweep = report.write("test_cutoff_sweep", evaluation.cutoff_sweep(test))
    cutoff = sweep.orderBy(desc("is_closest"), "cutoff").first().cutoff
    report.add(
        "test_confusion",
        evaluation.confusion_at,
        test,
        sorted({cutoff, DEFAULT_CUTOFF}),
    )
    report.add(
        "test_ks",
        evaluation.separation,
        roc_future.result(),
        col("threshold") >= cutoff,
    )
    return cutoff
