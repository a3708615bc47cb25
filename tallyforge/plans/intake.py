"""Ingest delimited files that have a header row but no known schema."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, lit, when

from tallyforge.functions.sql import quoted
from tallyforge.operators.reshape import union_all
from tallyforge.sources.delimited import read_as_text
from tallyforge.sources.inference import (
    ALL_TYPES,
    NUMERIC_TYPES,
    compute_type_stats,
    inferred_type,
)
from tallyforge.sources.reports import Report, publish_report
from tallyforge.sources.tables import SEPARATORS, small_table
from tallyforge.sources.workspace import (
    glob_paths,
    materialize,
    materialize_partitioned,
    release,
)

_MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def load_unknown_files(
    spark: SparkSession,
    table_paths: Mapping[str, str],
    output_dir: str | None = None,
    types: Sequence[str] = NUMERIC_TYPES,
) -> DataFrame:
    """Load one file or directory per table, inferring column types from all valid records.

    Paths ending in .tsv are tab-separated. Empty and NA fields are read as null, and a column stays
    a string unless one of `types` fits all its values. Records whose field count differs from the
    header's are rejected and excluded from inference.

    Publishes `tables/NAME.parquet`, so `tables` can be used as a data directory, and
    `rejected/NAME` with each rejected record's source file and raw text. Returns the `columns`
    table: each column's type, null count, and min/max values or total text length.
    """
    with _concurrent_file_writers(spark), publish_report(
        spark, "load_unknown_files", output_dir
    ) as report:
        futures = [
            report.start(_load_table, report, name, path, types)
            for name, path in table_paths.items()
        ]
        return report.write("columns", union_all(future.result() for future in futures))


def load_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a directory's .csv and .tsv exports, inferring numeric, boolean, date and time types."""
    paths = glob_paths(spark, data_dir, f"*{{{','.join(SEPARATORS)}}}")
    table_paths = {PurePosixPath(path).stem: path for path in paths}
    if not table_paths or len(table_paths) < len(paths):
        raise ValueError(
            f"{data_dir} must hold exports, each of another name, not {paths}"
        )
    return load_unknown_files(spark, table_paths, output_dir, ALL_TYPES)


@contextmanager
def _concurrent_file_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily let each task write two partitions concurrently to avoid sorting its rows."""
    original_limit = spark.conf.get(_MAX_FILE_WRITERS_SETTING)
    # Spark falls back to sorting as soon as this many files are open.
    spark.conf.set(_MAX_FILE_WRITERS_SETTING, max(int(original_limit), 3))
    try:
        yield
    finally:
        spark.conf.set(_MAX_FILE_WRITERS_SETTING, original_limit)


def _load_table(
    report: Report, name: str, path: str, types: Sequence[str]
) -> DataFrame:
    """Write one table's typed rows and rejected records, and return its column profile.

    The files are parsed once; type inference and casting both read the materialized fields.
    Malformed records have their own partition, so extracting them does not scan the valid records.
    """
    separator = SEPARATORS.get(PurePosixPath(path).suffix, ",")
    parsed = read_as_text(report.spark, path, separator)
    flagged = parsed.withColumn("is_broken", isnotnull("broken"))
    records = materialize_partitioned(flagged, "is_broken")
    malformed_records = records.filter("is_broken").select("broken.*")
    observation = Observation()
    report.write(
        f"rejected/{name}",
        malformed_records.observe(observation, count("*").alias("rows")),
    )
    rejected_count = observation.get["rows"]

    valid_records = records.filter("NOT is_broken").select("fields.*")
    indexed_columns = enumerate(valid_records.columns, start=1)
    header = small_table(
        report.spark, indexed_columns, "column_no int, column_name string"
    )
    type_stats = header.join(
        compute_type_stats(valid_records, types), "column_no", "left"
    )
    is_string = inferred_type() == "string"
    is_numeric = inferred_type().isin(*NUMERIC_TYPES)
    column_profile = materialize(
        type_stats.fillna(0, ["row_count", "null_values", "text_length"]).select(
            lit(name).alias("table_name"),
            "column_name",
            "column_no",
            inferred_type().alias("inferred_type"),
            F.col("row_count").alias("accepted_rows"),
            lit(rejected_count).cast("long").alias("rejected_rows"),
            "null_values",
            *(
                when(is_numeric, F.col(stat)).alias(stat)
                for stat in ("min_value", "max_value")
            ),
            when(is_string, F.col("text_length")).alias("text_length"),
        )
    )

    column_types = dict(column_profile.select("column_name", "inferred_type").collect())
    typed_columns = (
        F.col(quoted(col)).cast(column_types[col]).alias(col)
        for col in valid_records.columns
    )
    report.write(f"tables/{name}.parquet", valid_records.select(*typed_columns))
    release(records)
    return column_profile
