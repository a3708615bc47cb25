import uuid

import pytest

from tallyforge.plans.attrition.plain_sql import STAFF_WAREHOUSE_REPORT
from tallyforge.plans.attrition.warehouse import (
    join_staff_tables,
    staff_warehouse_report,
)
from tallyforge.plans.store import plain_sql, warehouse
from tallyforge.plans.store.sales import region_customer_counts
from tallyforge.sources.catalog import register_tables, write_bucketed
from tallyforge.sources.reports import get_report_folder
from tallyforge.sources.tables import read_table, small_table
from tests.support import assert_same_rows, read_report_tables


@pytest.fixture
def database(spark, tmp_path) -> str:
    name = f"test_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/database'")
    return name


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staff_catalog_tables_join_without_shuffle(
    spark, rough, database, as_on_a_cluster
):
    report_df = staff_warehouse_report(spark, rough.dir, database=database)
    assert rough.check(report_df, STAFF_WAREHOUSE_REPORT) > 6
    plan = get_physical_plan(join_staff_tables(spark, database))
    assert plan.count("SortMergeJoin") == 3 and "Exchange" not in plan


def test_star_schema_matches_plain_sql_without_shuffling_on_order_id(
    spark, rough, database, tmp_path, as_on_a_cluster
):
    report_df = warehouse.store_star_schema_load(
        spark, rough.dir, str(tmp_path), database
    )
    assert rough.check(report_df, plain_sql.STORE_STAR_SCHEMA_LOAD) > 0
    assert "hashpartitioning(order_id" not in get_physical_plan(
        warehouse.join_star_schema(spark, database)
    )

    [(line_count, unmatched_customers, null_products)] = rough.rows("""
        SELECT count(*), count(*) - count(known.cust_id), count(*) - count(prod_id)
        FROM (SELECT DISTINCT * FROM store_orders)
        LEFT JOIN store_customers AS known USING (cust_id)""")
    assert spark.sql(f"SELECT * FROM {database}.star_order_lines").count() == line_count
    join_losses = read_report_tables(spark, warehouse.star_schema_report, tmp_path)[
        "losses"
    ]
    assert_same_rows(
        join_losses.values,
        zip(warehouse.DIMENSIONS, [0, 0, unmatched_customers, null_products]),
    )
    assert (
        get_report_folder(spark, "load_star_schema", str(tmp_path))
        .read("disputed")
        .count()
        > 0
    )


def test_load_drops_exact_duplicates_but_keeps_distinct_rows_with_same_id(
    spark, rough, database
):
    lines = [
        (1, "o", "Air"),
        (2, "o", "Sea"),
        (2, "o", None),
        (3, "o", "Sea"),
        (None, None, "Air"),
    ]
    schema = "row_id long, order_id string, ship_mode string"
    orders_df = small_table(
        spark, [*lines, lines[0], lines[0], lines[-1]], schema
    ).unionByName(
        read_table(spark, rough.dir, "store_orders").limit(0), allowMissingColumns=True
    )
    customers_df = read_table(spark, rough.dir, "store_customers")
    warehouse.load_star_schema(orders_df, customers_df, database=database)
    facts_df = spark.table(f"{database}.star_order_lines").select("row_id", "order_id")
    assert_same_rows(facts_df, [line[:2] for line in lines])
    assert_same_rows(spark.table(f"{database}.star_shipments"), [("o", None, "Sea")])
    assert spark.table(f"{database}.star_products").isEmpty()


def test_jobs_read_catalog_tables_and_reregistering_preserves_files(
    spark, rough, database, tmp_path
):
    customers_df = read_table(spark, rough.dir, "store_customers")
    full_dir = f"{tmp_path}/it's whole"
    empty_dir = f"{tmp_path}/nobody"
    write_bucketed(customers_df, f"{full_dir}/store_customers", ["cust_id"], 4)
    write_bucketed(
        customers_df.limit(0), f"{empty_dir}/store_customers", ["cust_id"], 2
    )
    for data_dir in (full_dir, empty_dir):
        register_tables(spark, data_dir, database)
    assert region_customer_counts(spark, f"catalog:{database}").isEmpty()

    [table_name] = register_tables(spark, full_dir, database)
    counts_df = region_customer_counts(spark, f"catalog:{database}")
    assert rough.check(counts_df, plain_sql.REGION_CUSTOMER_COUNTS) > 0

    spark.sql(f"DROP TABLE {table_name}")
    spark.range(3).write.saveAsTable(table_name)
    with pytest.raises(ValueError, match="not external"):
        register_tables(spark, full_dir, database)
    assert spark.table(table_name).count() == 3
