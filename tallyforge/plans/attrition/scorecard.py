"""Evaluation of the existing points-based attrition scorecard."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyforge.models.logistic import probability
from tallyforge.operators import evaluation
from tallyforge.plans.attrition.staff import has_left
from tallyforge.sources.tables import read_table

# Scorecard weights: base points, points per unit of each feature, and points for being single.
# 100 points equal one unit of log-odds.
BASE_POINTS = 160
POINTS_PER_UNIT = {
    "age": -4,
    "total_working_years": -3,
    "num_companies_worked": 15,
    "years_with_curr_manager": -10,
    "job_satisfaction": -40,
    "environment_satisfaction": -40,
}
SINGLE_STATUS_POINTS = 110

# The probability cutoff at which the scorecard flags an employee, and the naive baseline.
CHOSEN_CUTOFF = 0.17
DEFAULT_CUTOFF = 0.5

RATE_COLUMNS = ("sensitivity", "specificity", "accuracy")


def score_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's label, points and probability, null where an input is missing."""
    single_points = (col("marital_status") == "Single").cast(
        "long"
    ) * SINGLE_STATUS_POINTS
    feature_points = (
        col(name).cast("long") * weight for name, weight in POINTS_PER_UNIT.items()
    )
    points = sum(feature_points, single_points + BASE_POINTS)
    scored = read_table(spark, data_dir, "employees").select(
        "employee_id", has_left().alias("actual"), points.alias("points")
    )
    return scored.withColumn("probability", _points_to_probability("points"))


def attrition_confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confusion matrix counts and rates at the chosen and default cutoffs."""
    scored = score_employees(spark, data_dir)
    return _with_cutoff_percent(
        evaluation.confusion_at(scored, [CHOSEN_CUTOFF, DEFAULT_CUTOFF])
    )


def attrition_confusion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the scorecard with chance performance at the chosen and default cutoffs."""
    scored = score_employees(spark, data_dir)
    return _with_cutoff_percent(
        evaluation.confusion_report(scored, [CHOSEN_CUTOFF, DEFAULT_CUTOFF])
    )


def attrition_cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate 100 cutoffs and flag those that balance sensitivity and specificity."""
    sweep = evaluation.cutoff_sweep(score_employees(spark, data_dir))
    return sweep.select(
        "cutoff_no", "cutoff", *RATE_COLUMNS, "is_balanced", "is_closest"
    )


def attrition_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ROC curve, using each distinct points total as an inclusive threshold."""
    return evaluation.roc_curve(score_employees(spark, data_dir), "points").select(
        col("threshold").alias("points"),
        _points_to_probability("threshold").alias("probability"),
        "true_positive_rate",
        "false_positive_rate",
    )


def attrition_ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Kolmogorov-Smirnov statistic and the class separation at the chosen cutoff."""
    curve = evaluation.roc_curve(score_employees(spark, data_dir), "points")
    summary = evaluation.separation(
        curve, flagged=_points_to_probability("threshold") >= CHOSEN_CUTOFF
    )
    return summary.withColumnRenamed("ks_threshold", "ks_points").drop("auc")


def attrition_gain_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative gain and lift per decile, ranking employees by descending points."""
    deciles = evaluation.gain_and_lift(
        score_employees(spark, data_dir), "employee_id", "points"
    )
    return deciles.toDF(
        "decile", "headcount", "leavers", "cumulative_leavers", "gain", "lift"
    )


def _with_cutoff_percent(cutoff_metrics: DataFrame) -> DataFrame:
    percent = F.round(col("cutoff") * 100).cast("int").alias("cutoff_percent")
    return cutoff_metrics.select(percent, "*").drop("cutoff_no", "cutoff")


def _points_to_probability(points_col: str) -> Column:
    return probability(col(points_col) / 100)
