"""Employee features, their encodings, and the master table that adds attendance metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull

from tallyforge.functions.sql import all_not_null
from tallyforge.operators.encoding import z_scores
from tallyforge.operators.indicators import Indicators
from tallyforge.operators.profiling import find_non_constant_columns
from tallyforge.operators.sampling import assign_train_test
from tallyforge.plans.attrition.attendance import Timesheet
from tallyforge.sources.reports import publish_report
from tallyforge.sources.tables import read_attendance, read_table
from tallyforge.sources.workspace import materialize

CATEGORICAL_COLUMNS = (
    "business_travel",
    "department",
    "education",
    "education_field",
    "gender",
    "job_level",
    "job_role",
    "marital_status",
    "stock_option_level",
    "environment_satisfaction",
    "job_satisfaction",
    "work_life_balance",
    "job_involvement",
    "performance_rating",
)
NUMERIC_COLUMNS = (
    "age",
    "distance_from_home",
    "monthly_income",
    "num_companies_worked",
    "percent_salary_hike",
    "total_working_years",
    "training_times_last_year",
    "years_at_company",
    "years_since_last_promotion",
    "years_with_curr_manager",
)
BADGE_MEASURES = ("total_leave", "total_present", "average_hours")

TRAIN_FRACTION = 0.7
SEED = 100


def has_left() -> Column:
    """Return the attrition label: 1 if the employee has left, else 0."""
    return (col("attrition") == "Yes").cast("int")


def split() -> Column:
    """Assign 'train' or 'test' deterministically from the employee ID."""
    return assign_train_test("employee_id", TRAIN_FRACTION, SEED).alias("split")


def read_complete_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the employees table, dropping rows that contain nulls."""
    return read_table(spark, data_dir, "employees").dropna()


def build_staff_master(employees: DataFrame, presence: DataFrame) -> DataFrame:
    """Inner join complete employee records with their attendance metrics."""
    return employees.dropna().join(presence, "employee_id")


def master_losses(employees: DataFrame, presence: DataFrame) -> DataFrame:
    """Return a one-row reconciliation of records kept in and dropped from the master table."""
    is_complete = all_not_null(employees.columns).alias("complete")
    joined = employees.select("employee_id", is_complete).join(
        presence, "employee_id", "full"
    )
    is_employee = isnotnull("complete")
    has_attendance = isnotnull("total_present")
    return joined.agg(
        count_if(is_employee).alias("employees"),
        count_if(is_employee & ~has_attendance).alias("lost_without_hours"),
        count_if(has_attendance & ~col("complete")).alias("lost_to_nulls"),
        count_if(has_attendance & col("complete")).alias("kept"),
        count_if(~is_employee).alias("badge_ids_not_on_staff"),
    )


def attrition_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the master table without constant columns, along with counts of dropped records.

    Returns the master table's main columns.
    """
    employees = read_table(spark, data_dir, "employees")
    presence = Timesheet.of(read_attendance(spark, data_dir)).presence()
    with publish_report(spark, "attrition_master", output_dir) as report:
        report.add("losses", master_losses, employees, presence)
        master = materialize(build_staff_master(employees, presence))
        non_constant_columns = find_non_constant_columns(master.drop(*presence.columns))
        report.write(
            "master",
            master.select("employee_id", *non_constant_columns, *BADGE_MEASURES),
        )
    output_columns = (
        "attrition",
        "department",
        "job_satisfaction",
        "performance_rating",
    )
    return master.select(
        "employee_id", *output_columns, "total_present", "total_leave", "average_hours"
    )


def employee_dummies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish dummy-encoded categorical columns in wide format and return them in long format.

    Columns that do not fit in the `indicators` table overflow into `indicators_2` and so on.
    """
    employees = read_complete_employees(spark, data_dir)
    indicators = Indicators.dummies(employees, [*CATEGORICAL_COLUMNS, "over18"])
    active_indicators = materialize(indicators.ones(employees, "employee_id"))
    with publish_report(spark, "employee_dummies", output_dir) as report:
        for index, table in enumerate(indicators.wide_form(active_indicators), start=1):
            report.start(
                report.write, "indicators" + (f"_{index}" if index > 1 else ""), table
            )
    return indicators.long_form(active_indicators)


def employee_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the numeric columns of complete records to mean 0 and standard deviation 1."""
    employees = read_complete_employees(spark, data_dir).select(
        "employee_id", *NUMERIC_COLUMNS
    )
    return employees.withColumns(z_scores(employees, NUMERIC_COLUMNS))


def employee_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's assignment in the deterministic 70/30 train/test split."""
    return read_table(spark, data_dir, "employees").select(
        "employee_id", "attrition", split()
    )
