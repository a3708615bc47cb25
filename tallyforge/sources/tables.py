"""Readers for input tables, each stored in the data directory as a file or directory of its name.

Pass "catalog:sales" instead of a directory to read the same tables from the `sales` database.
"""

import math
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyforge.functions.sql import quoted
from tallyforge.functions.text import MISSING_MARKERS
from tallyforge.sources.badge_sheets import ARRIVALS, DEPARTURES, read_badge_sheets
from tallyforge.sources.catalog import read_catalog_table
from tallyforge.sources.delimited import read_delimited, read_header
from tallyforge.sources.file_order import with_record_number
from tallyforge.sources.schemas import (
    ATTENDANCE_KEY,
    SCHEMAS,
    FREE_TEXT_TABLES,
    attendance_schema,
)
from tallyforge.sources.workspace import exists

SEPARATORS = {".csv": ",", ".tsv": "\t"}
CATALOG_PREFIX = "catalog:"
# Column that records each row's position in the source file.
LINE_NO = "line_no"

# By default, a file stream ignores new files modified more than a week before the latest file.
_MAX_FILE_AGE = "36500d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema from name.parquet, falling back to .csv or .tsv.

    Text files are reparsed on every scan, so prefer Parquet for large tables.
    """
    if (catalog_df := _read_from_catalog(spark, data_dir, name)) is not None:
        return _cast_to_schema(catalog_df, SCHEMAS[name])
    base_path = f"{data_dir}/{name}"
    line_breaks = name in FREE_TEXT_TABLES
    if not exists(spark, f"{base_path}.parquet"):
        for suffix, separator in SEPARATORS.items():
            if exists(spark, base_path + suffix):
                return read_export(
                    spark, base_path + suffix, name, separator, line_breaks
                )
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base_path}.parquet")


def read_export(
    spark: SparkSession,
    path: str,
    name: str,
    separator: str = ",",
    line_breaks: bool = True,
) -> DataFrame:
    """Read a table from delimited files, deriving a declared but missing line_no from row order."""
    first_field, *other_fields = schema = StructType.fromDDL(SCHEMAS[name])
    if first_field.name != LINE_NO or LINE_NO in read_header(spark, path, separator):
        return read_delimited(spark, path, schema, separator, line_breaks)
    records = read_delimited(
        spark, path, StructType(other_fields), separator, line_breaks
    )
    return with_record_number(records, LINE_NO)


def read_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stacked badge sheets, from attendance.parquet or else attendance_in.csv and _out.csv.

    The files name the days; the types are declared.
    """
    if (catalog_df := _read_from_catalog(spark, data_dir, "attendance")) is not None:
        return _cast_to_schema(
            catalog_df, attendance_schema(catalog_df.drop(*ATTENDANCE_KEY).columns)
        )
    path = f"{data_dir}/attendance.parquet"
    if not exists(spark, path):
        csv_paths = {
            sheet: f"{data_dir}/attendance_{sheet}.csv"
            for sheet in (ARRIVALS, DEPARTURES)
        }
        return read_badge_sheets(spark, csv_paths)
    day_columns = [
        name for name in spark.read.parquet(path).columns if name not in ATTENDANCE_KEY
    ]
    return spark.read.schema(attendance_schema(day_columns)).parquet(path)


def _read_from_catalog(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    database = str(data_dir).removeprefix(CATALOG_PREFIX)
    return (
        None if database == str(data_dir) else read_catalog_table(spark, database, name)
    )


def _cast_to_schema(df: DataFrame, schema: str) -> DataFrame:
    fields = StructType.fromDDL(schema)
    return df.select(*(df[quoted(field.name)].cast(field.dataType) for field in fields))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a stream of its existing and newly added files."""
    # The braces turn the path into a glob, so the stream also works when it is a single file.
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE)
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )


def with_missing_as_null(df: DataFrame) -> DataFrame:
    """Replace missing-value markers with null in every string column."""
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)

    def nullify_markers(name: str, dtype: str) -> str:
        return (
            f"if({name} IN ({markers}), NULL, {name}) AS {name}"
            if dtype == "string"
            else name
        )

    return df.selectExpr(
        *(nullify_markers(quoted(name), dtype) for name, dtype in df.dtypes)
    )


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, e.g. coefficients. NaN and infinity become null."""
    struct = StructType.fromDDL(schema)
    records = [
        dict(zip(struct.names, map(_non_finite_to_none, row), strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _non_finite_to_none(value: object) -> object:
    return None if isinstance(value, float) and not math.isfinite(value) else value
