"""DuckDB reference queries for the taxi results, written for clarity rather than scale."""

_PARSE_TIMESTAMP = r"""
CASE WHEN regexp_full_match(upper({0}), '\d\d?[/-]\d\d?[/-]\d{{4}} \d\d?:\d\d(:\d\d( [AP]M)?)?')
     THEN try_strptime(replace(upper({0}), '-', '/'),
                       ['%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S', '%d/%m/%Y %I:%M:%S %p']) END
"""

_TIME_SLOT_TEMPLATE = """
CASE WHEN {0} <= 4 THEN 'small_hours' WHEN {0} <= 8 THEN 'early_morning'
     WHEN {0} <= 12 THEN 'morning' WHEN {0} <= 17 THEN 'afternoon'
     WHEN {0} <= 20 THEN 'evening' WHEN {0} <= 23 THEN 'late_evening' END
"""

_OUTCOME_COUNTS = """
count(*) FILTER (request_status = 'Trip Completed') AS completed,
count(*) FILTER (request_status = 'Cancelled') AS cancelled,
count(*) FILTER (request_status = 'No Cars Available') AS no_cars
"""

TAXI_REQUESTS_CLEAN = f"""
SELECT request_id, pickup_point, request_status,
       {_PARSE_TIMESTAMP.format("request_timestamp")} AS requested_at,
       {_PARSE_TIMESTAMP.format("drop_timestamp")} AS dropped_at,
       day(requested_at) AS request_day, day(dropped_at) AS drop_day,
       hour(requested_at) AS request_hour, hour(dropped_at) AS drop_hour,
       {_TIME_SLOT_TEMPLATE.format("request_hour")} AS request_slot, {_TIME_SLOT_TEMPLATE.format("drop_hour")} AS drop_slot
FROM taxi_requests
"""

TAXI_HOURLY_STATUS = f"""
SELECT request_hour, {_OUTCOME_COUNTS},
       count(request_id) - completed - cancelled - no_cars AS other_status,
       (cancelled + no_cars) / nullif(count(request_id), 0) AS unmet_share
FROM range(24) AS hours (request_hour) LEFT JOIN ({TAXI_REQUESTS_CLEAN}) USING (request_hour)
GROUP BY request_hour
"""

TAXI_STATUS_BY_SLOT = f"""
SELECT request_slot AS time_slot, request_status, pickup_point, count(*) AS requests
FROM ({TAXI_REQUESTS_CLEAN}) GROUP BY ALL
"""

TAXI_SUPPLY_GAP = f"""
SELECT *, rank() OVER (ORDER BY gap DESC) AS gap_rank
FROM (SELECT request_slot AS time_slot, pickup_point, count(*) AS requests, {_OUTCOME_COUNTS},
             cancelled + no_cars AS gap
      FROM ({TAXI_REQUESTS_CLEAN}) GROUP BY 1, 2)
"""
