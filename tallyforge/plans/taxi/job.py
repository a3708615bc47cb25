"""End-to-end taxi supply gap job."""

from pyspark.sql import DataFrame, SparkSession

from tallyforge.operators.sizing import spread
from tallyforge.plans.taxi import requests
from tallyforge.sources.reports import publish_report
from tallyforge.sources.tables import read_table


def taxi_supply_gap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the cleaned requests and their summary tables.

    Returns time slots and pickup points ranked by unmet request count.
    """
    raw = read_table(spark, data_dir, "taxi_requests")
    with publish_report(spark, "taxi_supply_gap", output_dir) as report:
        cleaned = report.write("requests", requests.clean_requests(spread(raw)))
        counts = report.write("request_counts", requests.count_requests(cleaned))
        report.add("met_and_unmet", requests.outcomes, counts)
        report.add("hourly_status", requests.hourly_status, counts)
        report.add("status_by_pickup", requests.status_by_pickup, counts)
        return report.write("supply_gap", requests.supply_gap(counts))
