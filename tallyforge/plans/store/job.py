"""End-to-end sales analysis job."""

from pyspark.sql import DataFrame, SparkSession

from tallyforge.plans.store import sales
from tallyforge.sources.reports import publish_report
from tallyforge.sources.tables import read_table


def store_star_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the sales report tables.

    Returns shipments and profit by region for the least profitable sub-category.
    """
    orders = read_table(spark, data_dir, "store_orders")
    customers = read_table(spark, data_dir, "store_customers")
    with publish_report(spark, "store_star_report", output_dir) as report:
        totals_future = report.add(
            "sub_category_totals", sales.sub_category_totals, orders
        )
        report.add("customers_per_region", sales.customers_per_region, customers)
        report.add("units_per_product", sales.units_per_product, orders)
        report.add("atlantic_table_buyers", sales.buyers, orders, customers)

        totals = totals_future.result()
        report.add("sales_totals", sales.sales_totals, totals)
        report.add("profit_by_category", sales.profit_by_category, totals)
        least_profitable = sales.least_profitable_by_region(orders, customers, totals)
        return report.write("least_profitable_by_region", least_profitable)
