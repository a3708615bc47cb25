"""Read badge sheets: CSV files with an unnamed ID column and one yyyy-MM-dd column per day."""

import datetime
import functools

from pyspark.sql import DataFrame, SparkSession

from tallyforge.functions.sql import quoted
from tallyforge.sources.delimited import (
    CSV_OPTIONS,
    NULL_MARKER,
    NamedFiles,
    read_named_files,
    build_strict_reader,
)
from tallyforge.sources.schemas import ATTENDANCE_KEY

ARRIVALS, DEPARTURES = "in", "out"


def parse_day_columns(sheets: DataFrame) -> dict[str, datetime.date]:
    """Map each day column to its date. Accepts names like 2016-01-04 and d_2016_01_04."""
    return {
        name: datetime.date.fromisoformat(name.removeprefix("d_").replace("_", "-"))
        for name in sheets.columns
        if name not in ATTENDANCE_KEY
    }


def read_badge_sheets(
    spark: SparkSession, files: NamedFiles, line_breaks: bool = False
) -> DataFrame:
    """Read and union badge sheets into `employee_id`, one string column per day, and `sheet`.

    Day columns keep their original headers. Sheets passed as a mapping may cover different days;
    missing day columns are filled with nulls.
    """

    def read_with_header_schema(sheet_files: NamedFiles, header_path: str) -> DataFrame:
        header = (
            spark.read.options(**CSV_OPTIONS, recursiveFileLookup=True)
            .csv(header_path)
            .columns
        )
        # Each header is validated against the schema, and an empty name is read as NULL_MARKER.
        schema = ", ".join(
            [f"{NULL_MARKER} bigint", *(f"{quoted(day)} string" for day in header[1:])]
        )
        sheets = read_named_files(
            build_strict_reader(spark, line_breaks), schema, sheet_files, "sheet"
        )
        return sheets.withColumnRenamed(NULL_MARKER, "employee_id")

    if isinstance(files, str):
        return read_with_header_schema(files, files)
    sheet_dfs = (
        read_with_header_schema({name: path}, path) for name, path in files.items()
    )
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sheet_dfs
    )
