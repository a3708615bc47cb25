"""Load the flat order export into a star schema of catalog tables and report on them.

Order lines, orders and shipments are all large and grow together. They are co-bucketed on
`order_id`, so they are shuffled once at load time and can then be joined without a shuffle.
Customers and products use lookup joins instead, because their join keys may be heavily skewed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when, zeroifnull

from tallyforge.functions.statistics import sum_or_zero
from tallyforge.operators.dimensions import commonest_values
from tallyforge.operators.joins import lookup_join, split_duplicate_candidates
from tallyforge.sources.catalog import (
    register_tables,
    choose_bucket_count,
    read_catalog_table,
    write_bucketed,
)
from tallyforge.sources.reports import publish_report
from tallyforge.sources.tables import read_table
from tallyforge.sources.workspace import materialize, materialize_step, release

FACT_TABLE = "star_order_lines"
MEASURES = ("sales_amount", "quantity", "discount", "profit", "shipping_cost")
# Maps each dimension table to its join key and the attribute the report groups by.
DIMENSIONS = {
    "star_orders": ("order_id", "order_priority"),
    "star_shipments": ("order_id", "ship_mode"),
    "star_customers": ("cust_id", "customer_region"),
    "star_products": ("prod_id", "sub_category"),
}
PRODUCT_ATTRIBUTES = ("category", "sub_category", "product_name")
ORDER_ATTRIBUTES = ("order_date", "order_priority")
SHIPMENT_ATTRIBUTES = ("ship_date", "ship_mode")
GROUP_COLUMNS = ("customer_region", "sub_category", "order_priority", "ship_mode")


def store_star_schema_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = "default",
) -> DataFrame:
    """Load the orders into star schema catalog tables and build the report from them."""
    orders = read_table(spark, data_dir, "store_orders")
    customers = read_table(spark, data_dir, "store_customers")
    load_star_schema(orders, customers, output_dir, database)
    return star_schema_report(spark, database, output_dir)


def load_star_schema(
    raw_orders: DataFrame,
    customers: DataFrame,
    output_dir: str | None = None,
    database: str = "default",
) -> str:
    """Write and register the fact table and its four dimensions, and return the output path.

    Order lines are deduplicated. Conflicting product or order attributes resolve to the most
    frequent value, and the key is recorded in the `disputed` table. The catalog is updated only
    after all writes finish. Each table scans its own columns of `raw_orders`, so prefer Parquet
    for large inputs.
    """
    spark = raw_orders.sparkSession
    num_buckets = choose_bucket_count(raw_orders)
    fact_cols = "row_id", "order_id", "cust_id", "prod_id", *MEASURES
    # Duplicates share a row_id, so only rows with a repeated ID need a shuffle to deduplicate.
    unique_rows, duplicate_candidates = split_duplicate_candidates(
        raw_orders.select(
            *fact_cols, *PRODUCT_ATTRIBUTES, *ORDER_ATTRIBUTES, *SHIPMENT_ATTRIBUTES
        ),
        "row_id",
    )
    deduplicated = materialize(duplicate_candidates.distinct())
    order_lines = unique_rows.unionByName(deduplicated)
    with publish_report(spark, "load_star_schema", output_dir) as report:

        def submit_write(table_name: str, df: DataFrame, bucket_key: str) -> None:
            report.start(
                write_bucketed,
                df,
                f"{report.path}/{table_name}",
                [bucket_key],
                num_buckets,
            )

        submit_write(FACT_TABLE, order_lines.select(*fact_cols), "order_id")
        submit_write("star_customers", customers, "cust_id")
        products_future = report.start(
            materialize_step,
            commonest_values,
            order_lines,
            "prod_id",
            PRODUCT_ATTRIBUTES,
        )
        orders = materialize_step(
            commonest_values,
            order_lines,
            "order_id",
            ORDER_ATTRIBUTES + SHIPMENT_ATTRIBUTES,
        )
        products = products_future.result()
        submit_write(
            "star_orders", orders.select("order_id", *ORDER_ATTRIBUTES), "order_id"
        )
        submit_write(
            "star_shipments",
            orders.select("order_id", *SHIPMENT_ATTRIBUTES),
            "order_id",
        )
        submit_write(
            "star_products", products.select("prod_id", *PRODUCT_ATTRIBUTES), "prod_id"
        )
        conflicts = orders.unionByName(products, allowMissingColumns=True).filter(
            "is_disputed"
        )
        report.add("disputed", conflicts.select, "order_id", "prod_id")
    release(deduplicated, orders, products)
    register_tables(spark, report.path, database)
    return report.path


def join_star_schema(spark: SparkSession, database: str = "default") -> DataFrame:
    """Left join order lines to each dimension, adding its report attribute and a match flag."""
    order_lines = read_catalog_table(spark, database, FACT_TABLE)
    for table_name, (join_key, attribute) in DIMENSIONS.items():
        match_flag = lit(True).alias(table_name)
        dimension = read_catalog_table(spark, database, table_name).select(
            join_key, attribute, match_flag
        )
        if join_key == "order_id":
            order_lines = order_lines.join(dimension, join_key, "left")
        else:
            order_lines = lookup_join(order_lines, dimension, [join_key], "left")
    return order_lines.fillna(False, list(DIMENSIONS))


def star_schema_report(
    spark: SparkSession, database: str = "default", output_dir: str | None = None
) -> DataFrame:
    """Report lines, shipments, sales and profit by region, sub-category, priority and ship mode.

    Only lines that match all four dimensions are included. The same pass produces the `losses`
    table of unmatched line counts per dimension; a line may be counted under several dimensions.
    """
    totals = materialize(
        join_star_schema(spark, database)
        .groupBy(*DIMENSIONS, *GROUP_COLUMNS)
        .agg(
            count("*").alias("order_lines"),
            count_distinct("order_id").alias("shipments"),
            *(sum_or_zero(name).alias(name) for name in ("sales_amount", "profit")),
        )
    )
    unmatched_exprs = (
        zeroifnull(F.sum(when(~col(dim), col("order_lines")))) for dim in DIMENSIONS
    )
    unmatched_counts = totals.agg(*unmatched_exprs).toDF(*DIMENSIONS)
    with publish_report(spark, "star_schema_report", output_dir) as report:
        report.add(
            "losses", unmatched_counts.unpivot, [], None, "dimension", "lost_lines"
        )
        return report.write(
            "totals", totals.filter(" AND ".join(DIMENSIONS)).drop(*DIMENSIONS)
        )
