"""DuckDB reference queries for monthly series and trends, written for clarity rather than scale."""

_DATED_LINES = r"""
SELECT DISTINCT *, date_trunc('month', try_strptime(order_date, '%d-%m-%Y'))::DATE AS month_start
FROM store_orders
WHERE regexp_full_match(order_date, '\d\d-\d\d-\d\d\d\d') AND month_start IS NOT NULL
"""

MONTHLY_SUMS = f"""
SELECT segment || '_' || market AS market_segment, month_start, count(*) AS line_count,
       sum(sales_amount) AS sales_amount, sum(quantity)::BIGINT AS quantity, sum(profit) AS profit
FROM ({_DATED_LINES})
WHERE COLUMNS(['segment', 'market', 'sales_amount', 'quantity', 'profit']) IS NOT NULL
GROUP BY 1, 2
"""

SEGMENT_MONTHLY_SERIES = f"""
SELECT market_segment, month_start, strftime(month_start, '%y-%m') AS month_key,
       row_number() OVER (PARTITION BY market_segment ORDER BY month_start) AS t,
       sales_amount, quantity, profit,
       CASE WHEN t <= 42 THEN 'train' WHEN t <= 48 THEN 'holdout' ELSE 'later' END AS phase
FROM ({MONTHLY_SUMS})
"""

SEGMENT_PROFIT_CONSISTENCY = f"""
SELECT * EXCLUDE (mean, earns), CASE WHEN earns THEN row_number() OVER (
           PARTITION BY earns ORDER BY round(profit_cv, 12), market_segment) END AS consistency_rank
FROM (SELECT market_segment, count(*) AS month_count, sum(sales_amount) AS total_sales,
             sum(quantity)::BIGINT AS total_quantity, sum(profit) AS total_profit,
             nullif(round(avg(profit) FILTER (t <= 42), 10), 0) AS mean,
             if(month_count >= 42, stddev_samp(profit) FILTER (t <= 42) / mean, NULL) AS profit_cv,
             month_count >= 42 AND mean > 0 AS earns
      FROM ({SEGMENT_MONTHLY_SERIES}) GROUP BY market_segment)
"""

_SERIES = f"""
SELECT [market_segment, measure] AS series, t, y
FROM (UNPIVOT (SELECT * REPLACE (quantity::DOUBLE AS quantity) FROM ({SEGMENT_MONTHLY_SERIES}))
      ON sales_amount, quantity INTO NAME measure VALUE y)
QUALIFY max(t) OVER (PARTITION BY series) >= 42
"""

SERIES_KPSS_TEST = f"""
WITH centred AS (
    SELECT series, t, y - avg(y) OVER own AS e, max(y) OVER own - min(y) OVER own > 1e-7 AS varies
    FROM ({_SERIES}) WHERE t <= 42 WINDOW own AS (PARTITION BY series)),
terms AS (
    SELECT series, varies, sum(e) OVER w AS drift,
           e * (e + 1.5 * lag(e, 1, 0) OVER w + lag(e, 2, 0) OVER w + 0.5 * lag(e, 3, 0) OVER w)
               AS variance
    FROM centred WINDOW w AS (PARTITION BY series ORDER BY t))
SELECT series[1] AS market_segment, series[2] AS measure,
       if(varies, sum(drift * drift) / 42 / 42 / avg(variance), NULL) AS statistic,
       CASE WHEN statistic <= 0.347 THEN 0.10
            WHEN statistic <= 0.463 THEN 0.10 - 0.05 * (statistic - 0.347) / (0.463 - 0.347)
            WHEN statistic <= 0.574 THEN 0.05 - 0.025 * (statistic - 0.463) / (0.574 - 0.463)
            WHEN statistic <= 0.739 THEN 0.025 - 0.015 * (statistic - 0.574) / (0.739 - 0.574)
            WHEN statistic > 0.739 THEN 0.01 END AS p_value
FROM terms GROUP BY series, varies
"""

# Build the `smoothed` and `trends` CTEs from `training` (series, t, y). The nine basis terms are
# orthogonalized with Gram-Schmidt, so the fit is the sum of the projections onto them.
_GRAM_SCHMIDT_CTES = ", ".join(f"""terms_{step + 1} AS (
        SELECT term, t, seen, x - if(term > {step}, axis * sum(seen * x * axis) OVER own
                                                         / sum(seen * axis * axis) OVER own, 0) AS x
        FROM (SELECT *, max(x) FILTER (term = {step}) OVER (PARTITION BY t) AS axis
              FROM terms_{step})
        WINDOW own AS (PARTITION BY term))""" for step in range(8))
_TREND_CTES = f"""
smoothed AS (
    SELECT series, t, coalesce(mean, 2 * lead(mean) OVER w - lead(mean, 2) OVER w,
                               2 * lag(mean) OVER w - lag(mean, 2) OVER w) AS smoothed
    FROM (SELECT *, (lag(y) OVER v + y + lead(y) OVER v) / 3 AS mean FROM training
          WINDOW v AS (PARTITION BY series ORDER BY t))
    WINDOW w AS (PARTITION BY series ORDER BY t)),
terms_0 AS (
    SELECT term, t, (t <= n)::INT AS seen,
           pow(t / n, term // 3) * [1, sin(t / 2), cos(t / 2)][term % 3 + 1] AS x
    FROM (SELECT max(t) AS n, unnest(range(1, max(t) + 7)) AS t FROM training),
         range(9) AS numbers (term)),
{_GRAM_SCHMIDT_CTES},
trends AS (
    SELECT series, t, sum(coefficient * x) AS trend
    FROM (SELECT series, term, sum(smoothed * x) / sum(x * x) AS coefficient
          FROM smoothed JOIN terms_8 USING (t) GROUP BY series, term)
    JOIN terms_8 USING (term) GROUP BY series, t)
"""

SERIES_DECOMPOSITION = f"""
WITH months AS ({_SERIES}), training AS (FROM months WHERE t <= 42), {_TREND_CTES}
SELECT series[1] AS market_segment, series[2] AS measure, t, y AS actual, smoothed, trend,
       y - trend AS residual
FROM trends LEFT JOIN months USING (series, t) LEFT JOIN smoothed USING (series, t)
"""

_FORECAST_TEMPLATE = f"""
WITH sold AS (
    SELECT [{{0}}, market] AS series, min(month_start) OVER () AS first_month,
           date_diff('month', first_month, month_start) + 1 AS t, sum({{1}}) AS amount
    FROM ({_DATED_LINES}) WHERE COLUMNS(['{{0}}', 'market', '{{1}}']) IS NOT NULL
    GROUP BY series, month_start),
active AS (
    SELECT series, first_month, count(*) AS active_months, (SELECT max(t) FROM sold) AS n
    FROM sold GROUP BY series, first_month HAVING count(*) >= 9),
training AS (
    SELECT series, t, coalesce(amount, 0)::DOUBLE AS y
    FROM (SELECT series, unnest(range(1, n + 1)) AS t FROM active)
    LEFT JOIN sold USING (series, t)),
{_TREND_CTES}
SELECT series[1] AS {{0}}, series[2] AS market, t - n AS months_ahead,
       (first_month + to_months((t - 1)::INT))::DATE AS month_start, active_months,
       trend AS forecast
FROM trends JOIN active USING (series) WHERE t > n
"""
PRODUCT_DEMAND_FORECAST = _FORECAST_TEMPLATE.format("prod_id", "quantity")
SEGMENT_SALES_OUTLOOK = _FORECAST_TEMPLATE.format("segment", "sales_amount")
