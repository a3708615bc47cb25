"""DuckDB reference queries for each stream's expected output once all input is processed."""

from tallyforge.plans.forecast.plain_sql import MONTHLY_SUMS
from tallyforge.plans.investments.plain_sql import COMPANIES
from tallyforge.plans.taxi.plain_sql import TAXI_REQUESTS_CLEAN

TAXI_GAP_STREAM = f"""
SELECT date_trunc('hour', requested_at) AS hour_start, pickup_point, count(*) AS requests,
       count(*) FILTER (request_status = 'Trip Completed') AS met,
       count(*) FILTER (request_status IN ('Cancelled', 'No Cars Available')) AS gap
FROM (SELECT DISTINCT * FROM ({TAXI_REQUESTS_CLEAN}))
WHERE requested_at IS NOT NULL GROUP BY ALL
"""

SEGMENT_MONTHLY_STREAM = MONTHLY_SUMS

COUNTRY_FUNDING_STREAM = f"""
SELECT country_code, nullif(nullif(funding_round_type, ''), 'NA') AS funding_round_type,
       count(*) AS rounds, coalesce(sum(raised_amount_usd), 0) AS total_usd,
       avg(raised_amount_usd) AS mean_usd
FROM (SELECT DISTINCT * FROM funding_rounds)
LEFT JOIN (SELECT DISTINCT ON (lower(permalink)) * FROM ({COMPANIES}) ORDER BY permalink)
ON lower(company_permalink) = lower(permalink)
GROUP BY 1, 2
"""
