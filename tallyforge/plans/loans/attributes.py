"""Analyze how loan attributes relate to loan status. Loans are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, month, when, year

from tallyforge.functions.dates import parse_month_year
from tallyforge.operators.charts import bar_counts
from tallyforge.operators.encoding import with_label_encoding
from tallyforge.operators.moments import correlations
from tallyforge.operators.reshape import unpivot_text
from tallyforge.plans.loans.cleaning import (
    parse_credit_line_date,
    read_loans,
    build_typed_columns,
    parse_employment_years,
)

PASSTHROUGH_COLUMNS = ("term", "grade", "sub_grade", "addr_state", "purpose")
ENCODED_COLUMNS = ("grade", "home_ownership", "verification_status", "loan_status")
CORRELATION_COLUMNS = (
    "loan_amnt",
    "term",
    "int_rate",
    "grade",
    "home_ownership",
    "annual_inc",
    "verification_status",
    "loan_status",
    "dti",
    "pub_rec",
)


def status_by_attribute(loans: DataFrame) -> DataFrame:
    """Return loan counts and shares by status within each value of nine attributes.

    Raw strings are aggregated first so that only distinct values need parsing.
    """
    raw_value = col("value")
    derived_attributes = {
        "emp_length": (
            "emp_length",
            coalesce(parse_employment_years(raw_value), raw_value),
        ),
        "issue_month": ("issue_d", month(parse_month_year(raw_value))),
        "issue_year": ("issue_d", year(parse_month_year(raw_value))),
        "credit_year": ("earliest_cr_line", year(parse_credit_line_date(raw_value))),
    }
    raw_attributes = loans.withColumns(
        {name: col(source) for name, (source, _) in derived_attributes.items()}
    )
    unpivoted = unpivot_text(
        raw_attributes, [*PASSTHROUGH_COLUMNS, *derived_attributes], ["loan_status"]
    )

    parsed_value = when(col("attribute").isin(*PASSTHROUGH_COLUMNS), raw_value)
    for name, (_, parse_expr) in derived_attributes.items():
        parsed_value = parsed_value.when(
            col("attribute") == name, parse_expr.cast("string")
        )
    value_counts = (
        unpivoted.groupBy(*unpivoted.columns).count().withColumn("value", parsed_value)
    )
    counts = bar_counts(
        value_counts, ["attribute", "value"], "loan_status", weight=col("count")
    )
    return counts.toDF(
        "attribute", "attribute_value", "loan_status", "loan_count", "status_share"
    )


def grade_breakdown(loans: DataFrame) -> DataFrame:
    """Return the loan count for each sub-grade and its share of the grade."""
    counts = bar_counts(loans, ["grade"], "sub_grade")
    return counts.withColumnsRenamed({"count": "loan_count", "share": "grade_share"})


def correlation_matrix(loans: DataFrame) -> DataFrame:
    """Compute pairwise correlations of ten attributes, using loans where both values are non-null."""
    typed_columns = build_typed_columns()
    numeric_columns = {name: col(f"{name}_code") for name in ENCODED_COLUMNS}
    numeric_columns |= {
        "term": typed_columns["term_months"],
        "int_rate": typed_columns["int_rate"],
    }
    encoded = with_label_encoding(
        loans.select("line_no", *CORRELATION_COLUMNS), ENCODED_COLUMNS, "line_no"
    )
    return correlations(
        encoded,
        {name: numeric_columns.get(name, col(name)) for name in CORRELATION_COLUMNS},
    )


def loan_grade_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loans and return each sub-grade's loan count and share of its grade."""
    return grade_breakdown(read_loans(spark, data_dir))


def loan_first_seen_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode four categorical columns as 1, 2, ... in order of first appearance."""
    loans = read_loans(spark, data_dir).select("line_no", *ENCODED_COLUMNS)
    return with_label_encoding(loans, ENCODED_COLUMNS, "line_no").drop(*ENCODED_COLUMNS)


def loan_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loans and compute pairwise correlations of ten attributes, including loan status."""
    return correlation_matrix(read_loans(spark, data_dir))
