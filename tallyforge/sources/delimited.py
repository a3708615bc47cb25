"""CSV and TSV readers and writers that preserve arbitrary text.

The dialect follows RFC 4180: a header row, UTF-8, and doubled quotes inside quoted fields. Spark's
defaults would trim surrounding whitespace and treat backslashes as escape characters.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    replace,
    struct,
    to_csv,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tallyforge.functions.sql import quoted
from tallyforge.operators.reshape import union_all
from tallyforge.operators.sizing import estimate_input_splits

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# The reader maps empty fields to this marker, and the marker to null.
NULL_MARKER = "NA"

# Multiline CSV files are not splittable, so the file size bounds the work of a single read task.
FILE_BYTES = 128 << 20
_SAMPLE_ROWS = 1000

# A name-to-path mapping, or a directory with Hive-style `column=name` partitions.
NamedFiles = Mapping[str, str] | str


def estimate_row_bytes(df: DataFrame) -> float:
    """Estimate the average CSV row size in bytes from the first rows."""
    lengths = (
        df.limit(_SAMPLE_ROWS).select(octet_length(to_csv(struct("*")))).toArrow()[0]
    )
    return sum(lengths.to_pylist()) / max(len(lengths), 1) + 2 * len(df.columns)


def estimate_rows_per_file(row_bytes: float) -> int:
    """Return how many rows of this size fit in `FILE_BYTES`, with a minimum of one."""
    return max(int(FILE_BYTES / row_bytes), 1)


def write_delimited(
    df: DataFrame,
    path: str,
    separator: str = ",",
    row_bytes: float | None = None,
    partition_col: str | None = None,
) -> None:
    """Write `df` to a new directory as size-limited files with a header and quoted fields.

    Pass `row_bytes` if it is known, or if computing the first rows twice would be expensive.
    """
    max_rows = estimate_rows_per_file(row_bytes or estimate_row_bytes(df))
    writer = df.write.partitionBy(partition_col) if partition_col else df.write
    writer.options(
        **CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=max_rows, sep=separator
    )
    writer.csv(path)


def build_strict_reader(spark: SparkSession, line_breaks: bool) -> DataFrameReader:
    """Build a CSV reader that fails on header or type mismatches instead of producing nulls.

    `line_breaks` enables multiline mode, in which each file is read by one task and is not split.
    """
    return spark.read.format("csv").options(
        **CSV_OPTIONS,
        multiLine=line_breaks,
        enforceSchema=False,
        mode="FAILFAST",
        nullValue=NULL_MARKER,
        emptyValue=NULL_MARKER,
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    separator: str = ",",
    line_breaks: bool = True,
) -> DataFrame:
    """Read files with an explicit schema. Empty and NA fields become null, even when quoted."""
    return build_strict_reader(spark, line_breaks).csv(path, schema, sep=separator)


def read_header(spark: SparkSession, path: str, separator: str = ",") -> list[str]:
    """Return the raw column names from the first record, or an empty list if there is none."""
    raw_df = spark.read.options(**CSV_OPTIONS).csv(
        path, header=False, multiLine=True, sep=separator
    )
    return [name or "" for name in raw_df.first() or ()]


def read_permissive(
    spark: SparkSession,
    path: str,
    schema: StructType,
    separator: str = ",",
    line_breaks: bool = True,
    check_header: bool = True,
) -> DataFrame:
    """Like `read_delimited`, but return valid records in `fields` and corrupt ones in `broken`.

    A record is corrupt if it has a type mismatch or the wrong number of fields; `broken` holds its
    source `file` and raw `text`. With `check_header`, a header mismatch still fails the read, since
    no record in that file can be trusted. Spark only validates referenced columns, so materialize
    the result before selecting from it.
    """
    corrupt_col = _deduplicate_column_names([*schema.names, "broken"])[-1]
    records = build_strict_reader(spark, line_breaks).load(
        path,
        schema=StructType([*schema, StructField(corrupt_col, StringType())]),
        sep=separator,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=corrupt_col,
        columnPruning=False,
        enforceSchema=not check_header,
    )
    raw_text = btrim(quoted(corrupt_col), lit("\r\n")).alias("text")
    corrupt_record = struct(col("_metadata.file_path").alias("file"), raw_text)
    return records.select(
        when(isnull(quoted(corrupt_col)), struct(*map(quoted, schema.names))).alias(
            "fields"
        ),
        when(isnotnull(quoted(corrupt_col)), corrupt_record).alias("broken"),
    )


def read_as_text(spark: SparkSession, path: str, separator: str = ",") -> DataFrame:
    """Call `read_permissive` with an all-string schema derived from the header.

    Blank and duplicate names get the column position as a suffix, which disables header validation.
    """
    if not (header := read_header(spark, path, separator)):
        raise ValueError(f"{path} has no header")
    names = _deduplicate_column_names(header)
    line_breaks = _requires_multiline(spark, path)
    schema = StructType([StructField(name, StringType()) for name in names])
    return read_permissive(spark, path, schema, separator, line_breaks, names == header)


def _deduplicate_column_names(header: list[str]) -> list[str]:
    unique_names: dict[str, str] = {}
    for position, name in enumerate(header, start=1):
        while not name or name.lower() in unique_names:
            name = f"{name or 'column'}_{position}"
        unique_names[name.lower()] = name
    return list(unique_names.values())


def _requires_multiline(spark: SparkSession, path: str) -> bool:
    """Return whether to use multiline mode, assuming so unless the files are large enough to split.

    Larger files are scanned for lines with an odd number of quotes (incomplete records) and for
    whitespace-only lines, which single-line mode would silently skip.
    """
    lines = spark.read.text(path)
    if estimate_input_splits(lines) <= len(lines.inputFiles()):
        return True
    quote_count = length("value") - length(replace("value", lit('"')))
    return not lines.filter(
        (quote_count % 2 == 1) | col("value").rlike(r"\A[\x00- ]++\z")
    ).isEmpty()


def read_named_files(
    reader: DataFrameReader, schema: str, files: NamedFiles, source_col: str
) -> DataFrame:
    """Read and union files that share a schema, recording each source name in `source_col`."""
    if isinstance(files, str):
        full_schema = StructType(
            [*StructType.fromDDL(schema), StructField(source_col, StringType())]
        )
        return reader.load(files, schema=full_schema).fillna({source_col: ""})
    dfs_by_name = {
        name: reader.load(path, schema=schema) for name, path in files.items()
    }
    return union_all(
        df.withColumn(source_col, lit(name)) for name, df in dfs_by_name.items()
    )
