"""Read, validate and join the company and funding tables.

Permalink casing differs between the two sources, so the join key is the lowercased permalink.
"""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lower

from tallyforge.operators.joins import lookup_join
from tallyforge.operators.profiling import candidate_keys, reconcile_keys
from tallyforge.sources.delimited import (
    estimate_row_bytes,
    read_delimited,
    write_delimited,
)
from tallyforge.sources.reports import Report, publish_report
from tallyforge.sources.schemas import SCHEMAS
from tallyforge.sources.tables import read_table, small_table, with_missing_as_null

log = logging.getLogger(__name__)

JOIN_KEY = "company_permalink"


def load_companies(spark: SparkSession, tsv_path: str) -> DataFrame:
    """Read the companies TSV file, treating empty and NA fields as null."""
    return read_delimited(spark, tsv_path, SCHEMAS["companies"], separator="\t")


def read_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the companies table, normalize missing strings to null and add the join key."""
    companies = with_missing_as_null(read_table(spark, data_dir, "companies"))
    return companies.withColumn(JOIN_KEY, lower("permalink"))


def clean_funding(funding: DataFrame) -> DataFrame:
    """Normalize missing strings to null and lowercase the company permalink join key."""
    return with_missing_as_null(funding).withColumn(JOIN_KEY, lower(JOIN_KEY))


def read_funding(spark: SparkSession, data_dir: str, *funding_types: str) -> DataFrame:
    """Read and clean the funding table, optionally filtering to `funding_types`.

    The filter is applied before cleaning to allow predicate pushdown.
    """
    funding = read_table(spark, data_dir, "funding_rounds")
    if funding_types:
        funding = funding.filter(col("funding_round_type").isin(*funding_types))
    return clean_funding(funding)


def one_sided_companies(companies: DataFrame, funding: DataFrame) -> DataFrame:
    """Count each table's distinct company keys and those missing from the other table."""
    return reconcile_keys({"companies": companies, "funding_rounds": funding}, JOIN_KEY)


def export_master(
    report: Report, companies: DataFrame, funding: DataFrame
) -> DataFrame:
    """Left-join funding rounds to company details and write them to the `master` CSV directory.

    Writes the row and column counts to `master_size`. Returns the rows read back from the export.
    """
    spark = funding.sparkSession
    path = f"{report.path}/master"
    master = lookup_join(funding, companies.drop("permalink"), [JOIN_KEY], "left")
    observation = Observation()
    row_bytes = estimate_row_bytes(funding) + estimate_row_bytes(companies)
    write_delimited(
        master.observe(observation, count("*").alias("rows")), path, row_bytes=row_bytes
    )
    shape = (observation.get["rows"], len(master.columns))
    log.info("Exported %d rows of %d columns to %s", *shape, path)
    report.write(
        "master_size", small_table(spark, [shape], "row_count bigint, column_count int")
    )
    return read_delimited(spark, path, master.schema)


def company_candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which columns of the companies table are candidate keys."""
    return candidate_keys(read_companies(spark, data_dir).drop(JOIN_KEY))


def company_key_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report join key coverage between the company and funding tables."""
    return one_sided_companies(
        read_companies(spark, data_dir), read_funding(spark, data_dir)
    )


def investment_master_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export funding rounds with company details as CSV, replacing the previous export on success.

    The CURRENT file in the job directory points to the version containing the `master` export.
    """
    with publish_report(
        spark, "investment_master_export", output_dir, spare=0
    ) as report:
        return export_master(
            report, read_companies(spark, data_dir), read_funding(spark, data_dir)
        )
