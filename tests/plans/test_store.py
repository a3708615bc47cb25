import numpy as np
import pandas as pd
import pytest
from pyspark.sql.types import StructType

from tallyforge.plans.store import audit, plain_sql, sales
from tallyforge.plans.store.job import store_star_report
from tallyforge.plans.store.load import load_orders
from tallyforge.plans.store.profit import store_profit_effects
from tallyforge.plans.store.wholesale import star_region_type_revenue
from tallyforge.sources.delimited import write_delimited
from tallyforge.sources.schemas import SCHEMAS
from tallyforge.sources.tables import read_table
from tests.support import assert_same_rows, name_of, read_report_tables

QUERY_CASES = [
    (sales.region_customer_counts, plain_sql.REGION_CUSTOMER_COUNTS),
    (sales.product_units_ranking, plain_sql.PRODUCT_UNITS_RANKING),
    (sales.atlantic_table_buyers, plain_sql.ATLANTIC_TABLE_BUYERS),
    (sales.category_profit_totals, plain_sql.CATEGORY_PROFIT_TOTALS),
    (sales.profit_line_listing, plain_sql.PROFIT_LINE_LISTING),
    (audit.store_orders_missing_values, plain_sql.STORE_ORDERS_MISSING_VALUES),
    (audit.repeated_rows_audit, plain_sql.REPEATED_ROWS_AUDIT),
    (star_region_type_revenue, plain_sql.STAR_REGION_TYPE_REVENUE),
]


@pytest.mark.parametrize("query, sql", QUERY_CASES, ids=name_of)
def test_query_matches_plain_sql(spark, rough, query, sql):
    assert rough.check(query(spark, rough.dir), sql) > 0


def test_job_publishes_all_report_tables(spark, rough, tmp_path):
    result_df = store_star_report(spark, rough.dir, str(tmp_path))
    assert rough.check(result_df, plain_sql.STORE_STAR_REPORT) > 0

    tables = read_report_tables(spark, store_star_report, tmp_path)
    assert set(tables) == {
        "least_profitable_by_region",
        "sub_category_totals",
        "sales_totals",
        "customers_per_region",
        "units_per_product",
        "atlantic_table_buyers",
        "profit_by_category",
    }
    expected_totals = rough.rows(
        "SELECT sum(sales_amount), avg(sales_amount) FROM store_orders"
    )
    assert_same_rows(tables["sales_totals"].values, expected_totals)
    assert not spark.catalog.tableExists("store_orders")


def test_empty_tables_have_no_duplicates_and_one_grand_total(spark, empty):
    assert empty.check(
        audit.repeated_rows_audit(spark, empty.dir), plain_sql.REPEATED_ROWS_AUDIT
    )
    totals_df = sales.category_profit_totals(spark, empty.dir)
    assert empty.check(totals_df, plain_sql.CATEGORY_PROFIT_TOTALS) == 1


def test_approximate_distinct_counts_are_within_five_percent(spark, tables):
    exact_counts = tables.rows("""
        SELECT segment, market, count(*), count(DISTINCT cust_id), count(DISTINCT order_id),
               count(DISTINCT prod_id)
        FROM store_orders GROUP BY ALL""")
    result_df = audit.segment_customers_approx(spark, tables.dir)
    estimates = {row[:2]: row for row in result_df.collect()}
    assert len(estimates) == len(exact_counts)
    for row in exact_counts:
        assert estimates[row[:2]].line_count == row[2]
        assert estimates[row[:2]][3:] == pytest.approx(row[3:], rel=0.05)


def test_load_orders_preserves_text_and_quarantines_invalid_dates(
    spark, rough, tmp_path
):
    write_delimited(
        read_table(spark, rough.dir, "store_orders"), str(tmp_path / "export")
    )
    valid_df = load_orders(spark, str(tmp_path / "export"), str(tmp_path))

    parsed_sql = (
        "SELECT *, try_strptime(order_date, '%d-%m-%Y')::DATE AS day FROM store_orders"
    )
    is_valid = "coalesce(strftime(day, '%d-%m-%Y') = order_date, false)"
    assert_same_rows(
        valid_df.select(
            "row_id", "order_date", "product_name", "postal_code", "profit"
        ),
        rough.rows(
            f"""
            SELECT row_id, day, product_name, postal_code, profit FROM ({parsed_sql}) WHERE {is_valid}"""
        ),
    )
    tables = read_report_tables(spark, load_orders, tmp_path)
    assert len(tables["orders"]) == valid_df.count()
    rejected = tables["rejected"]
    assert_same_rows(
        zip(rejected.row_id, (dates["order_date"] for dates in rejected.written_dates)),
        rough.rows(
            f"SELECT row_id, nullif(order_date, 'NA') FROM ({parsed_sql}) WHERE NOT {is_valid}"
        ),
    )


def test_load_orders_quarantines_malformed_rows_without_failing(spark, tmp_path):
    # Synthetic rows: one valid, one with a non-numeric ID, and one with too few fields.
    columns = StructType.fromDDL(SCHEMAS["store_orders"]).names
    lines = [
        f"{row_id},A,01-02-2015" + "," * (len(columns) - 3) for row_id in ("1", "two")
    ] + ["3,A"]
    (tmp_path / "orders.csv").write_text("\n".join([",".join(columns), *lines]))
    orders_df = load_orders(spark, str(tmp_path / "orders.csv"), str(tmp_path))
    assert_same_rows(orders_df.select("row_id", "order_id"), [(1, "A")])
    rejected = read_report_tables(spark, load_orders, tmp_path)["rejected"]
    assert {corrupt_record["text"] for corrupt_record in rejected.broken} == set(
        lines[1:]
    )


def test_profit_effects_match_least_squares_with_customer_dummies(
    spark, rough, tmp_path
):
    columns = "row_id, cust_id, prod_id, sales_amount, discount, profit"
    lines = rough.frame(
        f"SELECT DISTINCT {columns} FROM store_orders ORDER BY row_id"
    ).dropna()
    model_data = lines.drop(columns=["row_id", "prod_id"])
    model_data = pd.get_dummies(model_data, columns=["cust_id"], dtype=float)
    x = model_data - model_data.groupby(lines.prod_id).transform("mean")
    y = x.pop("profit")
    slopes = np.linalg.lstsq(x, y)[0]
    residuals = y - x @ slopes

    fitted = (
        store_profit_effects(spark, rough.dir, str(tmp_path))
        .orderBy("row_id")
        .toPandas()
    )
    assert_same_rows(fitted.iloc[:, :4].values, lines[fitted.columns[:4]].values)
    assert (
        np.abs(fitted.expected_profit.values - (lines.profit - residuals).values).max()
        < 1e-4
    )
    assert fitted.r_squared.unique() == pytest.approx(
        [1 - residuals.var() / lines.profit.var()]
    )

    tables = read_report_tables(spark, store_profit_effects, tmp_path)
    terms = tables["slopes"].set_index("term").loc[["sales_amount", "discount"]]
    assert terms.estimate.values == pytest.approx(slopes[:2]) and terms.converged.all()
    joined = lines.merge(tables["customer_effects"]).merge(
        tables["product_effects"], on="prod_id"
    )
    covariate_effect = joined[terms.index] @ terms.estimate
    offset = (
        fitted.expected_profit - covariate_effect - joined.effect_x - joined.effect_y
    )
    assert len(joined) == len(lines) and offset.std() < 1e-9
