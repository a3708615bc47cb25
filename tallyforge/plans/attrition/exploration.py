"""Exploratory analysis of employee data: attrition rates, distributions and correlations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyforge.operators.charts import centred_histograms
from tallyforge.operators.moments import correlations
from tallyforge.operators.quantiles import box_stats, find_outliers
from tallyforge.operators.reshape import unpivot_measures, unpivot_text
from tallyforge.plans.attrition.attendance import Timesheet
from tallyforge.plans.attrition.staff import (
    BADGE_MEASURES,
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    read_complete_employees,
    has_left,
    build_staff_master,
)
from tallyforge.sources.tables import read_attendance, read_table

# Histogram bin width for each charted measure.
BIN_WIDTHS = {
    "monthly_income": 10000,
    "age": 3,
    "years_at_company": 1,
    "total_working_years": 5,
    "years_since_last_promotion": 5,
    "training_times_last_year": 1,
    "years_with_curr_manager": 1,
}
BADGE_BIN_WIDTHS = {"average_hours": 1, "total_leave": 1}

BOX_COLUMNS = (
    "lower_whisker",
    "lower_hinge",
    "median_value",
    "upper_hinge",
    "upper_whisker",
)


def attrition_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the attrition rate per level of each categorical column, and the overall rate."""
    employees = read_complete_employees(spark, data_dir).withColumn("left", has_left())
    level_counts = (
        unpivot_text(employees, CATEGORICAL_COLUMNS, ["left"])
        .groupBy("attribute", col("value").alias("attribute_value"))
        .agg(count("*").alias("headcount"), F.sum("left").alias("leavers"))
    )
    # Each employee is counted once per attribute, so summing its levels gives the overall totals.
    attribute_window = Window.partitionBy("attribute")
    overall_rate = F.sum("leavers").over(attribute_window) / F.sum("headcount").over(
        attribute_window
    )
    return level_counts.withColumns(
        {
            "attrition_rate": col("leavers") / col("headcount"),
            "overall_rate": overall_rate,
        }
    )


def employee_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the measures in `BIN_WIDTHS` over complete employee records."""
    counts = centred_histograms(read_complete_employees(spark, data_dir), BIN_WIDTHS)
    return counts.withColumnRenamed("count", "headcount")


def employee_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each employee measure over all its non-null values."""
    return _box_plots(read_table(spark, data_dir, "employees"), NUMERIC_COLUMNS)


def employee_income_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees whose income is outside the Tukey fences, with the outlier share."""
    incomes = read_table(spark, data_dir, "employees").select(
        "employee_id", "monthly_income"
    )
    return find_outliers(incomes, "monthly_income")


def employee_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the master table's measures, including badge measures."""
    variables = {name: col(name) for name in (*NUMERIC_COLUMNS, *BADGE_MEASURES)}
    pairs = correlations(_read_staff_master(spark, data_dir), variables)
    return pairs.withColumnRenamed("pair_count", "headcount")


def attendance_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of mean daily hours and days of leave from the master table."""
    counts = centred_histograms(_read_staff_master(spark, data_dir), BADGE_BIN_WIDTHS)
    return counts.withColumnRenamed("count", "headcount")


def attendance_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for leave, presence and mean daily hours by attrition status."""
    return _box_plots(_read_staff_master(spark, data_dir), BADGE_MEASURES, "attrition")


def _read_staff_master(spark: SparkSession, data_dir: str) -> DataFrame:
    presence = Timesheet.of(read_attendance(spark, data_dir)).presence()
    return build_staff_master(read_table(spark, data_dir, "employees"), presence)


def _box_plots(employees: DataFrame, measures: tuple[str, ...], *by: str) -> DataFrame:
    stats = box_stats(unpivot_measures(employees, measures, by), ["measure", *by])
    return stats.select("measure", *by, "value_count", *BOX_COLUMNS, "outliers")
