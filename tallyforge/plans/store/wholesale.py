"""Revenue reporting over the wholesale star schema of line items, parts, orders and customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyforge.operators.joins import lookup_join
from tallyforge.sources.tables import read_table


def star_region_type_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lines, shipments and discounted revenue by customer region and product type."""
    lineitem, part, orders, customer, nation, region = (
        read_table(spark, data_dir, name)
        for name in ("lineitem", "part", "orders", "customer", "nation", "region")
    )
    # Each order has one region, so pre-aggregating by order and type gives one row per shipment
    # and avoids a distinct count. It also reduces skew from very large orders before the join.
    shipments = (
        lookup_join(
            lineitem, part.withColumnRenamed("p_partkey", "l_partkey"), ["l_partkey"]
        )
        .groupBy(col("l_orderkey").alias("o_orderkey"), "p_type")
        .agg(
            count("*").alias("line_count"),
            F.sum(col("l_extendedprice") * (1 - col("l_discount"))).alias("revenue"),
        )
    )
    customer_lookup = customer.withColumnRenamed("c_custkey", "o_custkey")
    nation_totals = (
        shipments.join(
            lookup_join(orders, customer_lookup, ["o_custkey"]), "o_orderkey"
        )
        .groupBy(col("c_nationkey").alias("n_nationkey"), "p_type")
        .agg(
            F.sum("line_count").alias("line_count"),
            count("*").alias("shipments"),
            F.sum("revenue").alias("revenue"),
        )
    )
    return (
        nation_totals.join(nation, "n_nationkey")
        .join(region.withColumnRenamed("r_regionkey", "n_regionkey"), "n_regionkey")
        .groupBy("r_name", "p_type")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("line_count", "shipments", "revenue")
            )
        )
    )
