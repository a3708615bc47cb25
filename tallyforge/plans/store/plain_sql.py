"""DuckDB reference queries for the store results, written for clarity rather than scale."""

STORE_STAR_REPORT = """
WITH lines AS (SELECT * REPLACE (upper(trim(sub_category, ' ')) AS sub_category) FROM store_orders),
weakest AS (
    SELECT sub_category FROM lines WHERE sub_category IS NOT NULL GROUP BY sub_category
    HAVING count(profit) > 0 ORDER BY round(sum(profit), 2), sub_category LIMIT 1),
regions AS (
    SELECT upper(trim(customer_region, ' ')) AS customer_region, sub_category,
           count(*) AS line_count, count(DISTINCT order_id) AS shipments, sum(profit) AS profit
    FROM lines JOIN weakest USING (sub_category) JOIN store_customers USING (cust_id)
    GROUP BY 1, 2)
SELECT *, row_number() OVER (ORDER BY round(profit, 2) DESC, customer_region) AS profit_rank
FROM regions
"""

REGION_CUSTOMER_COUNTS = """
SELECT *, row_number() OVER (ORDER BY customers DESC, customer_region) AS region_rank,
       region_rank = 1 AS is_largest
FROM (SELECT upper(trim(customer_region, ' ')) AS customer_region,
             count(DISTINCT cust_id) AS customers
      FROM store_customers GROUP BY 1)
"""

PRODUCT_UNITS_RANKING = """
SELECT prod_id, sum(quantity)::BIGINT AS units,
       row_number() OVER (ORDER BY sum(quantity) DESC, prod_id) AS product_rank
FROM store_orders GROUP BY prod_id
"""

ATLANTIC_TABLE_BUYERS = """
SELECT customer_name, count(*) AS purchases,
       row_number() OVER (ORDER BY count(*) DESC, customer_name) AS buyer_rank
FROM store_orders JOIN store_customers USING (cust_id)
WHERE upper(trim(sub_category, ' ')) = 'TABLES' AND upper(trim(customer_region, ' ')) = 'ATLANTIC'
GROUP BY customer_name
"""

CATEGORY_PROFIT_TOTALS = """
WITH lines AS (
    SELECT upper(trim(category, ' ')) AS category, upper(trim(sub_category, ' ')) AS sub_category,
           sales_amount, profit
    FROM store_orders),
totals AS (
    SELECT CASE grouping(category, sub_category)
               WHEN 0 THEN 'sub_category' WHEN 1 THEN 'category' ELSE 'all' END AS grain,
           category, sub_category, count(*) AS line_count, sum(sales_amount) AS total_sales,
           avg(sales_amount) AS average_sales, sum(profit) AS total_profit
    FROM lines GROUP BY ROLLUP (category, sub_category))
SELECT *, CASE WHEN total_profit IS NOT NULL
               THEN rank() OVER (PARTITION BY grain ORDER BY round(total_profit, 2) DESC)
          END AS profit_rank
FROM totals
"""

PROFIT_LINE_LISTING = """
SELECT row_number() OVER (ORDER BY profit DESC, row_id) AS list_position, row_id, category, profit
FROM store_orders
"""

STORE_ORDERS_MISSING_VALUES = """
WITH cells AS (
    UNPIVOT (SELECT market AS place, COLUMNS(*) IS NULL FROM store_orders)
    ON COLUMNS(* EXCLUDE place) INTO NAME field VALUE is_null)
SELECT place AS market, coalesce(field, '*') AS column_name, count(*) AS cells,
       count(*) FILTER (is_null) AS null_cells, avg(is_null::INT) AS null_share
FROM cells GROUP BY GROUPING SETS ((place, field), (place))
"""

_DUPLICATE_AUDIT_TEMPLATE = """
SELECT '{0}' AS table_name, coalesce(sum(copies), 0)::BIGINT AS total_rows,
       count(*) AS distinct_rows, total_rows - distinct_rows AS repeated_rows,
       count(*) FILTER (copies > 1) AS repeated_groups, coalesce(max(copies), 0) AS max_copies
FROM (SELECT *, count(*) AS copies FROM {0} GROUP BY ALL)
"""
REPEATED_ROWS_AUDIT = f"{_DUPLICATE_AUDIT_TEMPLATE.format('store_orders')} UNION ALL {_DUPLICATE_AUDIT_TEMPLATE.format('cars')}"

STAR_REGION_TYPE_REVENUE = """
SELECT r_name, p_type, count(*) AS line_count, count(DISTINCT l_orderkey) AS shipments,
       sum(l_extendedprice * (1 - l_discount)) AS revenue
FROM lineitem
JOIN part ON p_partkey = l_partkey
JOIN orders ON o_orderkey = l_orderkey
JOIN customer ON c_custkey = o_custkey
JOIN nation ON n_nationkey = c_nationkey
JOIN region ON r_regionkey = n_regionkey
GROUP BY r_name, p_type
"""

_MOST_FREQUENT_TEMPLATE = """(
    SELECT {1} FROM lines AS other WHERE other.{0} = keys.{0} AND {1} IS NOT NULL
    GROUP BY {1} ORDER BY count(*) DESC, {1} LIMIT 1) AS {1}"""
STORE_STAR_SCHEMA_LOAD = f"""
WITH lines AS (SELECT DISTINCT * FROM store_orders),
products AS (
    SELECT prod_id, {_MOST_FREQUENT_TEMPLATE.format("prod_id", "sub_category")}
    FROM (SELECT DISTINCT prod_id FROM lines) AS keys),
shipped AS (
    SELECT order_id, {_MOST_FREQUENT_TEMPLATE.format("order_id", "order_priority")},
           {_MOST_FREQUENT_TEMPLATE.format("order_id", "ship_mode")}
    FROM (SELECT DISTINCT order_id FROM lines) AS keys)
SELECT customer_region, products.sub_category, shipped.order_priority, shipped.ship_mode,
       count(*) AS order_lines, count(DISTINCT order_id) AS shipments,
       coalesce(sum(sales_amount), 0) AS sales_amount, coalesce(sum(profit), 0) AS profit
FROM lines JOIN store_customers USING (cust_id) JOIN products USING (prod_id)
           JOIN shipped USING (order_id)
GROUP BY ALL
"""
