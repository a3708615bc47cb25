"""Batch scoring of another site's employees with a saved attrition model."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyforge.functions.sql import all_not_null
from tallyforge.models.additive import AdditiveModel, Inputs
from tallyforge.models.logistic import FitConfig, logistic_regression, probability
from tallyforge.operators.sizing import spread
from tallyforge.plans.attrition import staff
from tallyforge.plans.attrition.scorecard import CHOSEN_CUTOFF
from tallyforge.sources.reports import publish_report
from tallyforge.sources.tables import read_table, with_missing_as_null

SURVEYS = ("employee_survey", "manager_survey")


def publish_staff_model(
    employees: DataFrame,
    output_dir: str | None = None,
    fit_config: FitConfig = FitConfig(),
) -> str:
    """Fit an attrition model on all features of the complete records, save it and return its path.

    The model uses no attendance features, so it also applies to sites without badge data.
    """
    spark = employees.sparkSession
    train = with_missing_as_null(employees).dropna()
    inputs = Inputs.of(train, staff.NUMERIC_COLUMNS, staff.CATEGORICAL_COLUMNS)
    regression_args = spread(train), inputs.terms, staff.has_left(), inputs.levels
    with logistic_regression(*regression_args, fit_config) as regression:
        fit = regression.fit()
    with publish_report(spark, "staff_model", output_dir) as report:
        report.add("coefficients", fit_config.coefficients, spark, fit)
        replace(inputs.model(spark, fit), cutoff=CHOSEN_CUTOFF).store(report)
    return report.path


def score_staff(records: DataFrame, model_path: str) -> DataFrame:
    """Return each record's `status` and, if it is 'scored', its `probability` and `predicted` flag.

    Nothing is imputed: the status is 'incomplete' if a model input is null, and
    'unseen_level' if a categorical value did not appear in the training data.
    """
    model = AdditiveModel.load(records.sparkSession, model_path)
    is_complete = all_not_null(model.inputs)
    has_known_levels = col("familiar")
    status = (
        when(~is_complete, "incomplete")
        .when(~has_known_levels, "unseen_level")
        .otherwise("scored")
    )
    attrition_probability = when(
        is_complete & has_known_levels, probability(col("score"))
    )
    return model.score(records).select(
        "employee_id",
        status.alias("status"),
        attrition_probability.alias("probability"),
        (attrition_probability >= model.cutoff).cast("int").alias("predicted"),
    )


def attrition_new_staff_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save an attrition model on the first site, then score the second site's employees.

    Publishes the scores and the count of unscored records by reason.
    """
    model_path = publish_staff_model(
        read_table(spark, data_dir, "employees"), output_dir
    )
    records = with_missing_as_null(read_table(spark, data_dir, "personnel"))
    for name in SURVEYS:
        responses = read_table(spark, data_dir, name).dropDuplicates(["employee_id"])
        records = records.join(responses, "employee_id", "left")
    with publish_report(spark, "attrition_new_staff_scoring", output_dir) as report:
        scores = report.write("scores", score_staff(records, model_path))
        report.write(
            "not_scored", scores.filter("status != 'scored'").groupBy("status").count()
        )
    return scores
