"""DuckDB reference queries for the loan results, written for clarity rather than scale."""

from itertools import combinations

from tallyforge.sources.lookups import US_STATES

_NUMERIC_COLUMNS = """line_no, loan_id, member_id, loan_amnt, installment, annual_inc, dti, pub_rec,
    policy_code, dti_joint, tax_liens"""
_LOANS = f"SELECT {_NUMERIC_COLUMNS}, nullif(nullif(COLUMNS(* EXCLUDE ({_NUMERIC_COLUMNS})), ''), 'NA') FROM loans"

_EXTRACT_DIGITS = "nullif(regexp_extract({0}, '[0-9][0-9]?'), '')"
_EMPLOYMENT_YEARS = f"if(regexp_matches(emp_length, '(?s)<.*1'), '0', {_EXTRACT_DIGITS.format('emp_length')})"
_PARSE_PERCENT = r"""
nullif(regexp_extract(replace({0}, '%', ''), '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1), '')::DOUBLE
"""
_PARSE_MONTH = r"""
CASE WHEN regexp_full_match({0}, '[A-Za-z]{{3}}-\d\d')
     THEN try_strptime(replace({0}, '-', '-20'), '%b-%Y')::DATE END
"""
_CREDIT_DATE = f"""
(SELECT if(year(opened) > 2017, opened - INTERVAL 100 YEAR, opened)::DATE
 FROM (SELECT {_PARSE_MONTH.format("earliest_cr_line")} AS opened))
"""

LOANS_CLEAN = f"""
SELECT *, monthname(credit_date) AS credit_month
FROM (SELECT line_no, loan_id, coalesce(emp_title, 'NotGiven') AS emp_title,
             {_EXTRACT_DIGITS.format("term")}::INT AS term_months, {_EMPLOYMENT_YEARS}::INT AS emp_years,
             {_PARSE_PERCENT.format("int_rate")} / 100 AS int_rate,
             {_PARSE_PERCENT.format("revol_util")} / 100 AS revol_util,
             {_PARSE_MONTH.format("issue_d")} AS issue_date, {_CREDIT_DATE} AS credit_date
      FROM ({_LOANS}))
"""

LOAN_DEFAULT_DRIVERS = f"""
WITH attributes AS (
    SELECT loan_status, term, grade, sub_grade, addr_state, purpose,
           coalesce({_EMPLOYMENT_YEARS}, emp_length) AS emp_length,
           month({_PARSE_MONTH.format("issue_d")})::VARCHAR AS issue_month,
           year({_PARSE_MONTH.format("issue_d")})::VARCHAR AS issue_year,
           year({_CREDIT_DATE})::VARCHAR AS credit_year
    FROM ({_LOANS}))
SELECT attribute, attribute_value, loan_status, count(*) AS loan_count,
       count(*) / sum(count(*)) OVER (PARTITION BY attribute, attribute_value) AS status_share
FROM attributes
UNPIVOT INCLUDE NULLS (attribute_value FOR attribute IN (COLUMNS(* EXCLUDE loan_status)))
GROUP BY attribute, attribute_value, loan_status
"""

LOAN_GRADE_BREAKDOWN = f"""
SELECT grade, sub_grade, count(*) AS loan_count,
       count(*) / sum(count(*)) OVER (PARTITION BY grade) AS grade_share
FROM ({_LOANS}) GROUP BY grade, sub_grade
"""

LOANS_DROP_CONSTANT_COLUMNS = f"""
SELECT column_name, cid + 1 AS source_position, different > 1 AS kept,
       CASE WHEN kept THEN row_number() OVER (PARTITION BY kept ORDER BY cid) END AS kept_position
FROM (UNPIVOT (SELECT count(DISTINCT [COLUMNS(*)]) FROM ({_LOANS}))
      ON COLUMNS(*) INTO NAME column_name VALUE different)
JOIN pragma_table_info('loans') ON name = column_name
"""

LOAN_REPEATED_KEYS = """
SELECT key_column, key_value, count(*) AS occurrences, min(line_no) AS first_line,
       list(line_no ORDER BY line_no)[2] AS first_repeat_line
FROM loans UNPIVOT INCLUDE NULLS (key_value FOR key_column IN (loan_id, member_id))
GROUP BY key_column, key_value HAVING count(*) > 1
"""

LOAN_NUMERIC_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(x) AS present_values, count(*) - count(x) AS null_values,
           min(x) AS minimum, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2,
           quantile_cont(x, 0.75) AS q3, max(x) AS maximum, avg(x) AS mean_value
    FROM (SELECT {name}::DOUBLE AS x FROM loans)"""
    for name in (
        "loan_amnt installment annual_inc dti pub_rec policy_code dti_joint tax_liens".split()
    )
)

_HISTOGRAM_TEMPLATE = f"""
SELECT '{{0}}' AS measure, bin_high - 5000 AS bin_low, bin_high, loan_status, count(*) AS loan_count
FROM (SELECT unnest(generate_series(5000, floor({{1}})::BIGINT, 5000)) AS bin_high FROM loans)
JOIN ({_LOANS}) ON {{0}} <= bin_high AND ({{0}} > bin_high - 5000 OR {{0}} = 0 AND bin_high = 5000)
GROUP BY ALL
"""
LOAN_BREAK_HISTOGRAMS = f"""
{_HISTOGRAM_TEMPLATE.format("loan_amnt", "max(loan_amnt)")}
UNION ALL
{_HISTOGRAM_TEMPLATE.format("annual_inc", "quantile_cont(annual_inc, 0.99)")}
"""

LOAN_DTI_HISTOGRAM = """
WITH bins AS (
    SELECT bin_no, low + bin_no * width AS bin_centre, width
    FROM (SELECT min(dti) AS low, (max(dti) - min(dti)) / 29 AS width FROM loans),
         range(30) AS numbers (bin_no)
    WHERE width > 0 OR width = 0 AND bin_no = 0)
SELECT bin_no, bin_centre, count(dti) AS loan_count
FROM bins LEFT JOIN loans
ON width = 0 OR dti - 1e-9 > bin_centre - width / 2 AND dti - 1e-9 <= bin_centre + width / 2
GROUP BY bin_no, bin_centre
"""

LOAN_RATE_AMOUNT_GRID = f"""
SELECT floor(rate)::BIGINT AS rate_percent, floor(loan_amnt / 1000)::BIGINT * 1000 AS amount_low,
       loan_status, count(*) AS loan_count, avg(rate / 100) AS mean_rate,
       avg(loan_amnt) AS mean_amount
FROM (SELECT *, {_PARSE_PERCENT.format("int_rate")} AS rate FROM ({_LOANS}))
WHERE rate IS NOT NULL AND loan_amnt IS NOT NULL GROUP BY ALL
"""

LOAN_INCOME_BANDS = """
WITH sorted AS (SELECT list_sort(list(annual_inc)) AS x FROM loans WHERE annual_inc IS NOT NULL),
edges AS (
    SELECT band, (len(x) - 1) * band AS tenths, 1 + tenths // 10 AS i,
           x[i] + coalesce(x[i + 1] - x[i], 0) * (tenths % 10) / 10 AS high
    FROM sorted, range(11) AS bands (band)),
bands AS (SELECT band, lag(high) OVER (ORDER BY band) AS low, high FROM edges QUALIFY band > 0)
SELECT line_no, annual_inc, min(band) AS band,
       arg_min('$ ' || round_even(low, 0)::BIGINT || ' - $ ' || round_even(high, 0)::BIGINT, band)
           AS band_label
FROM loans LEFT JOIN bands ON annual_inc <= high GROUP BY line_no, annual_inc
"""

LOAN_DTI_DENSITY = f"""
WITH ratios AS (
    SELECT band, dti AS x FROM ({LOAN_INCOME_BANDS}) JOIN loans USING (line_no)
    WHERE band IS NOT NULL AND dti IS NOT NULL),
points AS (
    SELECT band, point_no, low + (high - low) * point_no / 511 AS dti, bandwidth
    FROM (SELECT band, min(x) AS low, max(x) AS high,
                 least(stddev_samp(x), (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) / 1.34)
                     * 0.9 * pow(count(*), -0.2) AS bandwidth
          FROM ratios GROUP BY band HAVING bandwidth > 0),
         range(512) AS numbers (point_no))
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density)
FROM (SELECT band, point_no, dti, bandwidth,
             avg(exp(-pow((dti - x) / bandwidth, 2) / 2) / bandwidth / sqrt(2 * pi())) AS density
      FROM points JOIN ratios USING (band) GROUP BY ALL)
"""

LOAN_STATE_BUBBLES = f"""
SELECT addr_state, state_name, longitude::DOUBLE AS longitude, latitude::DOUBLE AS latitude,
       median(annual_inc) AS median_income,
       count(*) FILTER (loan_status = 'Charged Off') AS charged_off,
       count(*) FILTER (loan_status = 'Fully Paid') AS fully_paid,
       sqrt(charged_off) AS charged_off_size, sqrt(fully_paid) AS fully_paid_size
FROM loans JOIN (VALUES {", ".join(map(str, US_STATES))})
    AS states (addr_state, state_name, longitude, latitude) USING (addr_state)
GROUP BY 1, 2, 3, 4
"""

_ENCODED_COLUMNS = ("grade", "home_ownership", "verification_status", "loan_status")
_ENCODING_TEMPLATE = (
    "if({0} IS NULL, NULL, dense_rank() OVER (ORDER BY {0}_line)) AS {0}_code"
)
_FIRST_LINE_TEMPLATE = (
    "if({0} IS NULL, NULL, min(line_no) OVER (PARTITION BY {0})) AS {0}_line"
)
LOAN_FIRST_SEEN_CODES = f"""
SELECT line_no, {", ".join(map(_ENCODING_TEMPLATE.format, _ENCODED_COLUMNS))}
FROM (SELECT *, {", ".join(map(_FIRST_LINE_TEMPLATE.format, _ENCODED_COLUMNS))} FROM ({_LOANS}))
"""

_CORRELATION_COLUMNS = (
    "loan_amnt term int_rate grade home_ownership annual_inc verification_status loan_status dti"
    " pub_rec"
).split()
_CORRELATION_TEMPLATE = """
SELECT '{0}' AS variable_a, '{1}' AS variable_b, regr_count({0}, {1})::BIGINT AS pair_count,
       nullif(corr({0}, {1}), 'NaN') AS correlation
FROM numbers
"""
LOAN_CORRELATION_MATRIX = f"""
WITH numbers AS (
    SELECT loan_amnt, annual_inc, dti, pub_rec, {_EXTRACT_DIGITS.format("term")}::INT AS term,
           {_PARSE_PERCENT.format("int_rate")} AS int_rate,
           {", ".join(f"{name}_code AS {name}" for name in _ENCODED_COLUMNS)}
    FROM ({_LOANS}) JOIN ({LOAN_FIRST_SEEN_CODES}) USING (line_no))
{" UNION ALL ".join(_CORRELATION_TEMPLATE.format(*pair) for pair in combinations(_CORRELATION_COLUMNS, 2))}
"""
