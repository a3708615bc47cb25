"""DuckDB reference queries for the attrition plans, written for clarity rather than scale."""

from itertools import combinations

from tallyforge.plans.attrition.staff import (
    BADGE_MEASURES,
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
)

_COMPLETE = "FROM employees WHERE COLUMNS(*) IS NOT NULL"

BADGE_CELLS = r"""
SELECT employee_id, sheet, strptime(day_column, 'd_%Y_%m_%d')::DATE AS work_day, cell,
       CASE WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(cell, '%Y-%m-%d %H:%M:%S') END AS badged_at
FROM attendance UNPIVOT INCLUDE NULLS (cell FOR day_column IN (COLUMNS('^d_')))
"""

ATTENDANCE_DAILY_HOURS = f"""
WITH cells AS (SELECT DISTINCT * FROM ({BADGE_CELLS}))
SELECT employee_id, work_day,
       round_even(date_diff('second', came.badged_at, went.badged_at) / 36, 0) / 100 AS hours_worked
FROM cells AS came JOIN cells AS went USING (employee_id, work_day)
WHERE came.sheet = 'in' AND went.sheet = 'out'
QUALIFY count(hours_worked) OVER (PARTITION BY work_day) > 0
"""

ATTENDANCE_SHEET_AUDIT = """
SELECT *, row_number() OVER (ORDER BY employee_id) AS list_position
FROM (SELECT employee_id, count(*) FILTER (sheet = 'in') AS in_rows,
             count(*) FILTER (sheet = 'out') AS out_rows,
             count(employees.employee_id) > 0 AS on_staff_list
      FROM attendance FULL JOIN employees USING (employee_id) GROUP BY 1)
WHERE NOT (on_staff_list AND in_rows = 1 AND out_rows = 1)
"""

_STAFF_MASTER = f"""
FROM ({_COMPLETE}) JOIN (
    SELECT employee_id, count(hours_worked) AS total_present,
           count(*) - total_present AS total_leave,
           sum(hours_worked::DECIMAL(18, 2))::DOUBLE / total_present AS average_hours
    FROM ({ATTENDANCE_DAILY_HOURS}) GROUP BY employee_id HAVING total_present > 0
) USING (employee_id)
"""

ATTRITION_MASTER = f"""
SELECT employee_id, attrition, department, job_satisfaction, performance_rating, total_present,
       total_leave, average_hours
FROM ({_STAFF_MASTER})
"""

_CORRELATION_TEMPLATE = """
SELECT '{0}' AS variable_a, '{1}' AS variable_b, count(*) AS headcount,
       nullif(corr({0}, {1}), 'NaN') AS correlation
FROM master
"""
EMPLOYEE_CORRELATIONS = f"""
WITH master AS ({_STAFF_MASTER})
{" UNION ALL ".join(_CORRELATION_TEMPLATE.format(*pair) for pair in combinations(NUMERIC_COLUMNS + BADGE_MEASURES, 2))}
"""

ATTRITION_BY_CATEGORY = f"""
WITH staff AS (
    SELECT attrition = 'Yes' AS has_left, COLUMNS({list(CATEGORICAL_COLUMNS)})::VARCHAR FROM ({_COMPLETE}))
SELECT attribute, attribute_value, count(*) AS headcount, count(*) FILTER (has_left) AS leavers,
       leavers / headcount AS attrition_rate, (SELECT avg(has_left::INT) FROM staff) AS overall_rate
FROM (UNPIVOT staff ON COLUMNS(* EXCLUDE has_left) INTO NAME attribute VALUE attribute_value)
GROUP BY attribute, attribute_value
"""

_HISTOGRAM_TEMPLATE = """
SELECT '{0}' AS measure, (ceil(({0} - {1} / 2) / {1}) * {1})::BIGINT AS bin_centre,
       {1} AS bin_width, count(*) AS headcount
FROM staff GROUP BY ALL
"""
EMPLOYEE_HISTOGRAMS = f"""
WITH staff AS ({_COMPLETE})
{_HISTOGRAM_TEMPLATE.format("monthly_income", 10000)} UNION ALL
{_HISTOGRAM_TEMPLATE.format("age", 3)} UNION ALL
{_HISTOGRAM_TEMPLATE.format("years_at_company", 1)} UNION ALL
{_HISTOGRAM_TEMPLATE.format("total_working_years", 5)} UNION ALL
{_HISTOGRAM_TEMPLATE.format("years_since_last_promotion", 5)} UNION ALL
{_HISTOGRAM_TEMPLATE.format("training_times_last_year", 1)} UNION ALL
{_HISTOGRAM_TEMPLATE.format("years_with_curr_manager", 1)}
"""
ATTENDANCE_HISTOGRAMS = f"""
WITH staff AS ({_STAFF_MASTER})
{_HISTOGRAM_TEMPLATE.format("average_hours", 1)} UNION ALL {_HISTOGRAM_TEMPLATE.format("total_leave", 1)}
"""

# Add each group's Tukey hinges and outlier fences to every value `x` in the `cells` table.
_BOX_FENCES = """
SELECT *, lower_hinge - 1.5 * (upper_hinge - lower_hinge) AS lower_fence,
       upper_hinge + 1.5 * (upper_hinge - lower_hinge) AS upper_fence,
       x BETWEEN lower_fence AND upper_fence AS inside
FROM (SELECT *, median(x) FILTER (place <= ceil(size / 2)) OVER own AS lower_hinge,
             median(x) FILTER (place > floor(size / 2)) OVER own AS upper_hinge
      FROM (SELECT *, row_number() OVER (PARTITION BY {0} ORDER BY x) AS place,
                   count(*) OVER (PARTITION BY {0}) AS size
            FROM cells WHERE x IS NOT NULL)
      WINDOW own AS (PARTITION BY {0}))
"""
_BOX_STATS_TEMPLATE = f"""
SELECT {{0}}, count(*) AS value_count, min(x) FILTER (inside) AS lower_whisker, lower_hinge,
       median(x) AS median_value, upper_hinge, max(x) FILTER (inside) AS upper_whisker,
       count(*) FILTER (NOT inside) AS outliers
FROM ({_BOX_FENCES}) GROUP BY ALL
"""
EMPLOYEE_BOX_STATS = f"""
WITH cells AS (
    UNPIVOT (SELECT COLUMNS({list(NUMERIC_COLUMNS)})::DOUBLE FROM employees)
    ON COLUMNS(*) INTO NAME measure VALUE x)
{_BOX_STATS_TEMPLATE.format("measure")}
"""
ATTENDANCE_BOX_STATS = f"""
WITH cells AS (
    UNPIVOT (SELECT attrition, COLUMNS({list(BADGE_MEASURES)})::DOUBLE FROM ({_STAFF_MASTER}))
    ON COLUMNS(* EXCLUDE attrition) INTO NAME measure VALUE x)
{_BOX_STATS_TEMPLATE.format("measure, attrition")}
"""
EMPLOYEE_INCOME_OUTLIERS = f"""
WITH cells AS (SELECT *, 'income' AS measure, monthly_income::DOUBLE AS x FROM employees)
SELECT employee_id, monthly_income, if(x < lower_fence, 'low', 'high') AS side, lower_fence,
       upper_fence, count(*) OVER () / size AS outlier_share
FROM ({_BOX_FENCES.format("measure")}) WHERE NOT inside
"""

_ONE_HOT_TEMPLATE = """
SELECT employee_id, if(levels = 2, '{0}', '{0}=' || level) AS feature, ({0} = level)::INT AS flag
FROM staff,
     (SELECT {0} AS level, row_number() OVER (ORDER BY {0}) AS place, count(*) OVER () AS levels
      FROM staff GROUP BY {0})
WHERE if(levels = 2, place = 1, place > 1)
"""
EMPLOYEE_DUMMIES = f"""
WITH staff AS ({_COMPLETE})
{" UNION ALL ".join(map(_ONE_HOT_TEMPLATE.format, [*CATEGORICAL_COLUMNS, "over18"]))}
"""

_Z_SCORE_TEMPLATE = (
    "({0} - avg({0}) OVER ()) / nullif(stddev_samp({0}) OVER (), 0) AS {0}"
)
EMPLOYEE_ZSCORES = f"""
SELECT employee_id, {", ".join(map(_Z_SCORE_TEMPLATE.format, NUMERIC_COLUMNS))} FROM ({_COMPLETE})
"""

_SCORED_EMPLOYEES = """
SELECT employee_id, attrition = 'Yes' AS has_left,
       160 - 4 * age - 3 * total_working_years + 15 * num_companies_worked
           - 10 * years_with_curr_manager - 40 * job_satisfaction - 40 * environment_satisfaction
           + 110 * (marital_status = 'Single')::INT AS points,
       1 / (1 + exp(-points / 100)) AS probability
FROM employees WHERE has_left IS NOT NULL AND points IS NOT NULL
"""

_CONFUSION_COUNTS = f"""
SELECT cutoffs.*,
       count(*) FILTER (probability >= cutoff AND has_left) AS true_positives,
       count(*) FILTER (probability >= cutoff AND NOT has_left) AS false_positives,
       count(*) FILTER (probability < cutoff AND NOT has_left) AS true_negatives,
       count(*) FILTER (probability < cutoff AND has_left) AS false_negatives,
       avg(((probability >= cutoff) = has_left)::INT) AS accuracy,
       avg((probability >= cutoff)::INT) FILTER (has_left) AS sensitivity,
       avg((probability < cutoff)::INT) FILTER (NOT has_left) AS specificity
FROM cutoffs LEFT JOIN ({_SCORED_EMPLOYEES}) ON true GROUP BY ALL
"""
ATTRITION_CONFUSION_METRICS = f"""
WITH cutoffs AS (
    SELECT *, cutoff_percent / 100 AS cutoff FROM unnest([17, 50]) AS t (cutoff_percent))
SELECT * EXCLUDE cutoff FROM ({_CONFUSION_COUNTS})
"""
ATTRITION_CUTOFF_SWEEP = f"""
WITH cutoffs AS (SELECT *, 0.01 + 0.79 * cutoff_no / 99 AS cutoff FROM range(100) AS t (cutoff_no))
SELECT cutoff_no, cutoff, sensitivity, specificity, accuracy,
       coalesce(apart < 0.01, false) AS is_balanced,
       apart IS NOT NULL AND row_number() OVER (ORDER BY apart, cutoff_no) = 1 AS is_closest
FROM (SELECT *, round(abs(sensitivity - specificity), 14) AS apart FROM ({_CONFUSION_COUNTS}))
"""

ATTRITION_ROC_CURVE = f"""
WITH scored AS ({_SCORED_EMPLOYEES})
SELECT threshold.*,
       avg((scored.points >= threshold.points)::INT) FILTER (has_left) AS true_positive_rate,
       avg((scored.points >= threshold.points)::INT) FILTER (NOT has_left) AS false_positive_rate
FROM (SELECT DISTINCT points, probability FROM scored) AS threshold, scored GROUP BY ALL
"""

ATTRITION_KS_STATISTIC = f"""
WITH gaps AS (
    SELECT points, round(true_positive_rate - false_positive_rate, 14) AS gap
    FROM ({ATTRITION_ROC_CURVE}))
SELECT count(*) FILTER (has_left) AS positives, count(*) FILTER (NOT has_left) AS negatives,
       (SELECT max(gap) FROM gaps) AS ks,
       (SELECT max(points) FROM gaps WHERE gap = (SELECT max(gap) FROM gaps)) AS ks_points,
       avg((probability >= 0.17)::INT) FILTER (has_left)
           - avg((probability >= 0.17)::INT) FILTER (NOT has_left) AS ks_at_cutoff
FROM ({_SCORED_EMPLOYEES})
"""

ATTRITION_GAIN_LIFT = f"""
SELECT *, (sum(leavers) OVER (ORDER BY decile))::BIGINT AS cumulative_leavers,
       100 * cumulative_leavers / nullif(sum(leavers) OVER (), 0) AS gain,
       gain / (10 * decile) AS lift
FROM (SELECT decile, count(*) AS headcount, count(*) FILTER (has_left) AS leavers
      FROM (SELECT *, ntile(10) OVER (ORDER BY points DESC, employee_id) AS decile FROM ({_SCORED_EMPLOYEES}))
      GROUP BY decile)
"""

STAFF_WAREHOUSE_REPORT = f"""
WITH hours AS (
    SELECT employee_id, avg(hours_worked) AS average_hours
    FROM ({ATTENDANCE_DAILY_HOURS}) GROUP BY employee_id)
SELECT site, nullif(nullif(department, ''), 'NA') AS department, count(*) AS staff,
       count(*) FILTER (attrition = 'Yes') AS leavers, avg(job_satisfaction) AS mean_satisfaction,
       avg(job_involvement) AS mean_involvement, avg(average_hours) AS mean_hours
FROM (SELECT 1 AS site, * FROM employees LEFT JOIN hours USING (employee_id)
      UNION ALL BY NAME
      SELECT DISTINCT 2 AS site, * FROM personnel LEFT JOIN employee_survey USING (employee_id)
                                                  LEFT JOIN manager_survey USING (employee_id))
GROUP BY 1, 2
"""
