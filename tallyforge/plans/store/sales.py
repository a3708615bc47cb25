"""Sales analytics queries over the order line and customer tables.

Regions and product categories are entered manually, so they are trimmed and upper-cased before
comparison.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    when,
)

from tallyforge.operators.joins import lookup_join
from tallyforge.operators.ordering import with_row_number, with_rank
from tallyforge.sources.tables import read_table


def sub_category_totals(orders: DataFrame) -> DataFrame:
    """Pre-aggregate line counts, sales and profit by sub-category for the profit queries.

    Grouping by the raw values first leaves only a few rows to normalise. The result has one row
    per raw spelling, so a normalised sub-category can appear more than once.
    """
    return orders.sparkSession.sql(
        """
        SELECT upper(trim(category)) AS category, upper(trim(sub_category)) AS sub_category,
               count(*) AS lines, count(sales_amount) AS priced_lines,
               sum(sales_amount) AS sales, sum(profit) AS profit
        FROM {orders} AS stored
        GROUP BY stored.category, stored.sub_category""",
        orders=orders,
    )


def sales_totals(totals: DataFrame) -> DataFrame:
    """Compute total sales and average sales per order line."""
    return totals.selectExpr(
        "sum(sales) AS total_sales",
        "try_divide(sum(sales), sum(priced_lines)) AS average_sales",
    )


def customers_per_region(customers: DataFrame) -> DataFrame:
    """Rank regions by customer count and flag the largest."""
    counts = customers.sparkSession.sql(
        "SELECT upper(trim(customer_region)) AS customer_region, count(*) AS customers"
        " FROM {customers} GROUP BY 1",
        customers=customers,
    )
    order_by = [desc("customers"), asc_nulls_last("customer_region")]
    rank = col("region_rank")
    return with_row_number(counts, order_by, "region_rank").withColumns(
        {"region_rank": rank.cast("int"), "is_largest": rank == 1}
    )


def units_per_product(orders: DataFrame) -> DataFrame:
    """Rank all products by units sold."""
    units = orders.groupBy("prod_id").agg(F.sum("quantity").alias("units"))
    return with_row_number(
        units, [desc("units"), asc_nulls_last("prod_id")], "product_rank"
    )


def buyers(
    orders: DataFrame,
    customers: DataFrame,
    region: str = "ATLANTIC",
    goods: str = "TABLES",
) -> DataFrame:
    """Rank customer names in `region` by their order line count in the `goods` sub-category."""
    purchases = orders.sparkSession.sql(
        """
        SELECT customer_name, sum(lines) AS purchases
        FROM (SELECT cust_id, count(*) AS lines FROM {orders}
              WHERE upper(trim(sub_category)) = :goods GROUP BY cust_id)
        JOIN {customers} USING (cust_id)
        WHERE upper(trim(customer_region)) = :region
        GROUP BY customer_name""",
        {"region": region, "goods": goods},
        orders=orders,
        customers=customers,
    )
    order_by = [desc("purchases"), asc_nulls_last("customer_name")]
    return with_row_number(purchases, order_by, "buyer_rank")


def profit_by_category(totals: DataFrame) -> DataFrame:
    """Roll up sales and profit to sub-category, category and store, ranking profit per grain."""
    measures = """coalesce(sum(lines), 0) AS line_count, sum(sales) AS total_sales,
        try_divide(sum(sales), sum(priced_lines)) AS average_sales, sum(profit) AS total_profit"""
    rollup = totals.sparkSession.sql(
        f"""
        SELECT 'all' AS grain, NULL AS category, NULL AS sub_category, {measures} FROM {{totals}}
        UNION ALL
        SELECT if(grouping(sub_category) = 1, 'category', 'sub_category'), category, sub_category,
               {measures}
        FROM {{totals}} GROUP BY GROUPING SETS ((category), (category, sub_category))""",
        totals=totals,
    )
    ranked = with_rank(
        rollup, [_round_to_cents("total_profit").desc()], "profit_rank", by=["grain"]
    )
    rank = when(isnotnull("total_profit"), col("profit_rank").cast("int"))
    return ranked.withColumn("profit_rank", rank)


def least_profitable_by_region(
    orders: DataFrame, customers: DataFrame, totals: DataFrame
) -> DataFrame:
    """Aggregate lines, shipments and profit by region for the least profitable sub-category."""
    order_lines = orders.sparkSession.sql(
        """
        SELECT cust_id, order_id, upper(trim(sub_category)) AS sub_category, profit
        FROM {orders}
        WHERE upper(trim(sub_category)) = (
            SELECT sub_category FROM {totals}
            WHERE sub_category IS NOT NULL AND profit IS NOT NULL
            GROUP BY sub_category ORDER BY round(sum(profit), 2), sub_category LIMIT 1)""",
        orders=orders,
        totals=totals,
    )
    regions = customers.selectExpr(
        "cust_id", "upper(trim(customer_region)) AS customer_region"
    )
    region_totals = (
        lookup_join(order_lines, regions, ["cust_id"])
        .groupBy("customer_region", "sub_category")
        .agg(
            count("*").alias("line_count"),
            count_distinct("order_id").alias("shipments"),
            F.sum("profit").alias("profit"),
        )
    )
    order_by = [_round_to_cents("profit").desc(), asc_nulls_last("customer_region")]
    ranked = with_row_number(region_totals, order_by, "profit_rank")
    return ranked.withColumn("profit_rank", col("profit_rank").cast("int"))


def _round_to_cents(col_name: str) -> Column:
    """Round an amount for comparison so floating-point summation order cannot break ties."""
    return F.round(col_name, 2)


def region_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer counts by region, with the largest region flagged."""
    return customers_per_region(read_table(spark, data_dir, "store_customers"))


def product_units_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units sold and overall rank of each product."""
    return units_per_product(read_table(spark, data_dir, "store_orders"))


def atlantic_table_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Atlantic region customers who bought tables, with their purchase counts."""
    orders = read_table(spark, data_dir, "store_orders")
    return buyers(orders, read_table(spark, data_dir, "store_customers"))


def category_profit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and profit at three grains: store, category and sub-category."""
    return profit_by_category(
        sub_category_totals(read_table(spark, data_dir, "store_orders"))
    )


def profit_line_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line with its category, numbered by descending profit."""
    order_lines = read_table(spark, data_dir, "store_orders").select(
        "row_id", "category", "profit"
    )
    ranked = with_row_number(order_lines, [desc("profit"), "row_id"], "list_position")
    return ranked.select("list_position", *order_lines.columns)
