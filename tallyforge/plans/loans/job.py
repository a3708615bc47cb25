"""End-to-end loan analysis job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyforge.operators import profiling
from tallyforge.operators.sizing import spread
from tallyforge.plans.loans import attributes, cleaning, distributions
from tallyforge.sources.reports import Report, publish_report
from tallyforge.sources.workspace import materialize, release

# Columns needed by the charts. Excludes the free-text columns that make up most of the dataset.
CHART_COLUMNS = {
    *("line_no", "emp_length", "issue_d", "earliest_cr_line"),
    *cleaning.ID_COLUMNS,
    *attributes.PASSTHROUGH_COLUMNS,
    *attributes.CORRELATION_COLUMNS,
}


def loan_default_drivers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the cleaned loans table and the data for all of its charts.

    After its first rows are sampled, the source is scanned twice: once for cleaning, and once for
    a projection shared by all charts. Returns the loan status breakdown for each attribute.
    """
    loans = cleaning.read_loans(spark, data_dir)
    constant_candidates = profiling.find_constant_candidates(loans)
    chart_data = materialize(
        loans.select(sorted(CHART_COLUMNS.union(constant_candidates)))
    )
    with publish_report(spark, "loan_default_drivers", output_dir) as report:
        report.start(
            _write_cleaned_loans, report, loans, chart_data.select(constant_candidates)
        )
        report.add("correlations", attributes.correlation_matrix, chart_data)
        report.add(
            "repeated_ids",
            profiling.repeated_keys,
            chart_data,
            cleaning.ID_COLUMNS,
            "line_no",
        )
        status_future = report.add(
            "status_by_attribute", attributes.status_by_attribute, chart_data
        )

        counts = materialize(distributions.count_loans_by_income(chart_data))
        report.add("states", distributions.state_bubbles, counts)
        incomes = distributions.IncomeScale.of(counts, weight=col("loans"))
        report.add(
            "amount_and_income_histograms",
            distributions.amount_histograms,
            chart_data,
            incomes,
        )
        report.add("dti_histogram", distributions.dti_histogram, chart_data)
        report.add("rate_amount_grid", distributions.rate_amount_grid, chart_data)
        report.add("grades", attributes.grade_breakdown, chart_data)
        report.write("dti_density", distributions.dti_density(chart_data, incomes))
    release(chart_data, counts)
    return status_future.result()


def _write_cleaned_loans(report: Report, loans: DataFrame, suspects: DataFrame) -> None:
    """Write the typed loans table, dropping the columns of `suspects` confirmed to be constant."""
    constant_columns = set(suspects.columns).difference(
        profiling.find_non_constant_columns(suspects)
    )
    retained_columns = [name for name in loans.columns if name not in constant_columns]
    typed = spread(loans, "line_no").withColumns(cleaning.build_typed_columns())
    cleaned_loans = report.write("loans", typed.drop(*constant_columns))
    report.write(
        "columns", cleaning.build_column_retention_report(loans, retained_columns)
    )
    report.write("missing_values", profiling.null_counts(cleaned_loans))
