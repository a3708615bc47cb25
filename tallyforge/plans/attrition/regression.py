"""A small logistic attrition model on all complete records, with two feature selection methods."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyforge.models.logistic import LogisticRegression, logistic_regression
from tallyforge.models.selection import (
    run_backward_elimination,
    vif_first_rule,
    steps_table,
    stepwise_aic,
)
from tallyforge.plans.attrition.staff import (
    NUMERIC_COLUMNS,
    read_complete_employees,
    has_left,
)
from tallyforge.sources.tables import small_table

FLAGS = {
    "single": ("marital_status", "Single"),
    "frequent_travel": ("business_travel", "Travel_Frequently"),
    "female": ("gender", "Female"),
}

# Keep only highly significant terms. Among the rest, drop collinear (high-VIF) terms first.
MAX_P_VALUE = 0.001
MAX_VIF = 2


def attrition_logit_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's coefficient, significance and VIF in the full model."""
    with _build_regression(spark, data_dir) as regression:
        return regression.fit().coefficients(spark, _terms())


def attrition_step_aic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the steps of bidirectional stepwise AIC selection, starting from the full model."""
    with _build_regression(spark, data_dir) as regression:
        _, steps = stepwise_aic(regression)
    return steps_table(spark, steps)


def attrition_backward_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's elimination round and reason, if any, and statistics from its last fit."""
    with _build_regression(spark, data_dir) as regression:
        _, results = run_backward_elimination(
            regression, vif_first_rule(MAX_P_VALUE, MAX_VIF)
        )
    rows = {
        result.term: (result.dropped_at, result.reason, *result.figures())
        for result in results
    }
    return small_table(
        spark,
        ((term, *rows.get(term, [None] * 5)) for term in _terms()),
        "term string, dropped_round int, reason string, estimate double, z_value double,"
        " vif double",
    )


def _terms() -> dict[str, Column]:
    flags = {name: col(column) == level for name, (column, level) in FLAGS.items()}
    return {name: col(name) for name in NUMERIC_COLUMNS} | flags


def _build_regression(
    spark: SparkSession, data_dir: str
) -> AbstractContextManager[LogisticRegression]:
    return logistic_regression(
        read_complete_employees(spark, data_dir), _terms(), has_left()
    )
