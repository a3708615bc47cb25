"""Load staff records from three CSV files, each with one row per employee."""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyforge.sources.delimited import read_delimited
from tallyforge.sources.schemas import SCHEMAS

# Columns from the employee and manager surveys. All other columns come from the personnel file.
EMPLOYEE_SURVEY_COLUMNS = (
    "environment_satisfaction",
    "job_satisfaction",
    "work_life_balance",
)
MANAGER_SURVEY_COLUMNS = ("job_involvement", "performance_rating")


def load_staff(
    spark: SparkSession,
    personnel_path: str,
    employee_survey_path: str,
    manager_survey_path: str,
    multiline: bool = False,
) -> DataFrame:
    """Build the employees table by inner joining the three files on employee id.

    Each file is read in parallel unless `multiline` is set to allow line breaks within fields.
    """
    schema = StructType.fromDDL(SCHEMAS["employees"])
    join_key, *attributes = schema.names
    personnel_cols = [
        name
        for name in attributes
        if name not in EMPLOYEE_SURVEY_COLUMNS + MANAGER_SURVEY_COLUMNS
    ]

    def read_csv(path: str, columns: Sequence[str]) -> DataFrame:
        file_schema = StructType([schema[name] for name in (join_key, *columns)])
        return read_delimited(spark, path, file_schema, line_breaks=multiline)

    dfs = (
        read_csv(personnel_path, personnel_cols),
        read_csv(employee_survey_path, EMPLOYEE_SURVEY_COLUMNS),
        read_csv(manager_survey_path, MANAGER_SURVEY_COLUMNS),
    )
    return functools.reduce(lambda left, right: left.join(right, join_key), dfs).select(
        *schema.names
    )
