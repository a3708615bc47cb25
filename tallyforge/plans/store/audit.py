"""Audit the orders table for cardinality, missing values and duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, theta_sketch_agg, theta_sketch_estimate

from tallyforge.operators.profiling import null_counts, repeated_rows
from tallyforge.operators.reshape import union_all
from tallyforge.sources.tables import read_table

# Tables audited for duplicates, mapped to their row ID columns.
AUDITED_TABLES = {"store_orders": "row_id", "cars": "car_id"}

# Sketches of 2 ** 14 entries count exactly up to that size, and within about 1% beyond it.
SKETCH_BITS = 14


def store_orders_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per market and column to locate missing data; '*' is the all-column total."""
    return null_counts(read_table(spark, data_dir, "store_orders"), by=["market"])


def repeated_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows in the orders and cars tables."""
    return union_all(
        repeated_rows(read_table(spark, data_dir, name), id_column).select(
            lit(name).alias("table_name"), "*"
        )
        for name, id_column in AUDITED_TABLES.items()
    )


def segment_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers, orders and products per segment and market in a single scan.

    Only fixed-size sketches are shuffled. A theta sketch retains the smallest hashes, so
    duplicates and row order do not affect the estimates.
    """
    source_columns = {
        "customer_estimate": "cust_id",
        "order_estimate": "order_id",
        "product_estimate": "prod_id",
    }
    estimates = (
        theta_sketch_estimate(theta_sketch_agg(column, SKETCH_BITS)).alias(name)
        for name, column in source_columns.items()
    )
    orders = read_table(spark, data_dir, "store_orders")
    return orders.groupBy("segment", "market").agg(
        count("*").alias("line_count"), *estimates
    )
