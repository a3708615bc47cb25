"""Parse loan text columns into numbers and dates; check for constant columns and duplicate keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_format, lit, when

from tallyforge.functions.dates import correct_century, parse_month_year
from tallyforge.functions.text import first_digits, percent_points
from tallyforge.operators.profiling import repeated_keys, find_non_constant_columns
from tallyforge.sources.reports import publish_report
from tallyforge.sources.tables import read_table, small_table, with_missing_as_null

ID_COLUMNS = ("loan_id", "member_id")
DEFAULT_TITLE = "NotGiven"
# No credit line in the dataset was opened after this year, so later two-digit years mean 19yy.
LAST_CREDIT_YEAR = 2017

DEFAULTED, REPAID = "Charged Off", "Fully Paid"


def read_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loans table, converting missing-value markers to null."""
    return with_missing_as_null(read_table(spark, data_dir, "loans"))


def parse_employment_years(emp_length: Column) -> Column:
    """Extract years of employment as a string: '< 1 year' becomes '0' and '10+ years' '10'."""
    return when(emp_length.like("%<%1%"), "0").otherwise(first_digits(emp_length))


def parse_credit_line_date(month_year: Column) -> Column:
    """Parse a credit line's opening month, returning the first day of that month."""
    return correct_century(parse_month_year(month_year), LAST_CREDIT_YEAR)


def build_typed_columns() -> dict[str, Column]:
    """Return cleaning expressions keyed by output column. Percentages become fractions."""
    credit_date = parse_credit_line_date(col("earliest_cr_line"))
    return {
        "emp_title": coalesce("emp_title", lit(DEFAULT_TITLE)),
        "term_months": first_digits(col("term")).cast("int"),
        "emp_years": parse_employment_years(col("emp_length")).cast("int"),
        "int_rate": percent_points(col("int_rate")) / 100,
        "revol_util": percent_points(col("revol_util")) / 100,
        "issue_date": parse_month_year(col("issue_d")),
        "credit_date": credit_date,
        "credit_month": date_format(credit_date, "MMMM"),
    }


def build_column_retention_report(loans: DataFrame, retained: list[str]) -> DataFrame:
    """Report whether each column is in `retained`, with its original and new positions."""
    return small_table(
        loans.sparkSession,
        (
            (
                name,
                position,
                name in retained,
                retained.index(name) + 1 if name in retained else None,
            )
            for position, name in enumerate(loans.columns, start=1)
        ),
        "column_name string, source_position int, kept boolean, kept_position int",
    )


def loans_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every loan record with its terms, rates and months parsed into numbers and dates."""
    typed_columns = (expr.alias(name) for name, expr in build_typed_columns().items())
    return read_loans(spark, data_dir).select("line_no", "loan_id", *typed_columns)


def loans_drop_constant_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the loans table without constant columns and return the column retention report."""
    loans = read_loans(spark, data_dir)
    retained_columns = find_non_constant_columns(loans)
    with publish_report(spark, "loans_drop_constant_columns", output_dir) as report:
        if retained_columns:
            report.add("loans", loans.select, retained_columns)
        return report.write(
            "columns", build_column_retention_report(loans, retained_columns)
        )


def loan_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate loan and member IDs, with the line number of each ID's first duplicate."""
    return repeated_keys(read_table(spark, data_dir, "loans"), ID_COLUMNS, "line_no")
