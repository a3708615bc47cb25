"""DuckDB reference queries for the investment analysis, written for clarity rather than scale."""

COMPANIES = "SELECT nullif(nullif(COLUMNS(*), ''), 'NA') FROM companies"

FUNDING = """
SELECT nullif(nullif(COLUMNS(* EXCLUDE raised_amount_usd), ''), 'NA'), raised_amount_usd
FROM funding_rounds
"""

_MASTER = f"""
SELECT *, lower(split_part(category_list, '|', 1)) AS category_key
FROM ({FUNDING}) LEFT JOIN ({COMPANIES}) ON lower(company_permalink) = lower(permalink)
"""

SECTOR_MAPPING_LONG = r"""
SELECT regexp_replace(regexp_replace(category_list, '^0([A-Za-z])', 'Na\1'),
                      '([A-Za-z])0', '\1na', 'g') AS category,
       lower(category) AS category_key, sector
FROM (UNPIVOT sector_mapping ON COLUMNS(* EXCLUDE category_list) INTO NAME sector VALUE flag)
WHERE flag != 0 AND category_list NOT IN ('', 'NA')
"""

INVESTMENT_MASTER_EXPORT = f"""
SELECT lower(company_permalink) AS company_permalink,
       * EXCLUDE (company_permalink, permalink, category_key)
FROM ({_MASTER})
"""

COMPANY_CANDIDATE_KEYS = f"""
SELECT column_name, figures[1] - figures[2] AS null_values, figures[3] AS distinct_values,
       figures[4] AS distinct_folded, figures[3] = figures[1] AS is_key,
       figures[4] = figures[1] AS is_folded_key
FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)),
                       count(DISTINCT lower(COLUMNS(*)))] FROM ({COMPANIES}))
      ON COLUMNS(*) INTO NAME column_name VALUE figures)
"""

_KEY_STATS_TEMPLATE = """
SELECT '{0}' AS side, count(*) AS total_rows, count(*) - count(company) AS null_key_rows,
       count(DISTINCT company) AS distinct_keys, count(DISTINCT stray) AS unmatched_keys,
       count(stray) AS unmatched_rows
FROM (SELECT company,
             CASE WHEN NOT EXISTS (FROM {1}_keys AS other WHERE other.company = own.company)
                  THEN company END AS stray
      FROM {0}_keys AS own)
"""
COMPANY_KEY_RECONCILIATION = f"""
WITH companies_keys AS (SELECT lower(permalink) AS company FROM ({COMPANIES})),
funding_rounds_keys AS (SELECT lower(company_permalink) AS company FROM ({FUNDING}))
{_KEY_STATS_TEMPLATE.format("companies", "funding_rounds")}
UNION ALL
{_KEY_STATS_TEMPLATE.format("funding_rounds", "companies")}
"""

FUNDING_TYPE_CHOICE = """
SELECT *, in_range AND row_number() OVER (PARTITION BY in_range
                                          ORDER BY mean_usd DESC, funding_round_type) = 1 AS chosen
FROM (SELECT funding_round_type, count(*) AS rounds, count(raised_amount_usd) AS rounds_with_amount,
             avg(raised_amount_usd) AS mean_usd,
             coalesce(mean_usd > 5e6 AND mean_usd < 15e6, false) AS in_range
      FROM funding_rounds
      WHERE funding_round_type IN ('venture', 'angel', 'seed', 'private_equity')
      GROUP BY funding_round_type)
"""

_COUNTRY_RANKING = """
SELECT country_code, total_usd, row_number() OVER (ORDER BY total_usd DESC, country_code)
           AS country_rank,
       CASE WHEN english AND row_number() OVER alike <= 3 THEN row_number() OVER alike END
           AS english_rank
FROM (SELECT country_code, sum(coalesce(raised_amount_usd, 0)) AS total_usd,
             country_code IN ('USA', 'GBR', 'IND', 'CAN', 'AUS', 'SGP', 'IRL', 'NZL', 'ZAF', 'NGA')
                 AS english
      FROM of_type WHERE country_code IS NOT NULL GROUP BY country_code
      ORDER BY total_usd DESC, country_code LIMIT 9)
WINDOW alike AS (PARTITION BY english ORDER BY total_usd DESC, country_code)
"""
TOP_FUNDED_COUNTRIES = f"""
WITH of_type AS (FROM ({_MASTER}) WHERE funding_round_type = 'venture') {_COUNTRY_RANKING}
"""

INVESTMENT_SECTOR_REPORT = f"""
WITH master AS ({_MASTER}),
of_type AS (
    FROM master WHERE funding_round_type = (
        SELECT funding_round_type FROM master
        WHERE funding_round_type IN ('venture', 'angel', 'seed', 'private_equity') GROUP BY 1
        HAVING avg(raised_amount_usd) > 5e6 AND avg(raised_amount_usd) < 15e6
        ORDER BY avg(raised_amount_usd) DESC, 1 LIMIT 1)),
matches AS (
    SELECT *, sum(raised_amount_usd) OVER (PARTITION BY country_code, sector, permalink) AS raised
    FROM of_type JOIN ({_COUNTRY_RANKING}) USING (country_code)
    JOIN ({SECTOR_MAPPING_LONG}) USING (category_key)
    WHERE english_rank IS NOT NULL AND raised_amount_usd > 5e6 AND raised_amount_usd < 15e6)
SELECT country_code,
       row_number() OVER (PARTITION BY country_code ORDER BY count(*) DESC, sector) AS sector_rank,
       sector, count(*) AS rounds, sum(raised_amount_usd) AS amount_usd,
       (sum(count(*)) OVER country)::BIGINT AS country_rounds,
       sum(sum(raised_amount_usd)) OVER country AS country_usd,
       CASE WHEN sector_rank < 3 THEN first(company_name ORDER BY raised DESC, permalink) END
           AS top_company
FROM matches GROUP BY country_code, sector
WINDOW country AS (PARTITION BY country_code) QUALIFY sector_rank <= 3
"""

ROUNDS_WITH_SECTOR_TOTALS = f"""
SELECT funding_round_permalink, country_code, sector, raised_amount_usd,
       count(*) OVER market AS sector_rounds, sum(raised_amount_usd) OVER market AS sector_usd
FROM ({_MASTER}) JOIN ({SECTOR_MAPPING_LONG}) USING (category_key)
WHERE funding_round_type = 'venture' AND raised_amount_usd > 5e6 AND raised_amount_usd < 15e6
  AND country_code IS NOT NULL
WINDOW market AS (PARTITION BY country_code, sector)
"""

UNMAPPED_CATEGORIES = f"""
SELECT primary_category, count(*) AS company_count,
       count(*) / (SELECT count(*) FROM companies) AS company_share
FROM (SELECT lower(string_split(category_list, '|')[1]) AS primary_category FROM ({COMPANIES}))
ANTI JOIN ({SECTOR_MAPPING_LONG}) ON category_key = primary_category
GROUP BY primary_category
"""

CATEGORY_FUNDING_TOTALS = f"""
WITH listings AS (
    SELECT DISTINCT company, permalink, trim(lower(piece), ' ') AS category
    FROM (SELECT row_number() OVER () AS company, * FROM ({COMPANIES})),
         unnest(string_split(category_list, '|')) AS pieces (piece))
SELECT category, count(DISTINCT company) AS company_count, count(company_permalink) AS rounds,
       coalesce(sum(raised_amount_usd), 0) AS amount_usd
FROM listings LEFT JOIN ({FUNDING}) ON lower(company_permalink) = lower(permalink)
WHERE category != '' GROUP BY category
"""

ELIGIBLE_COUNTRIES_FROM_LIST = rf"""
WITH entries AS (
    SELECT trim(lower(piece), ' ') AS entry, count(*) AS mentions
    FROM country_lists, unnest(regexp_split_to_array(page_text, '[,\r\n]|  +')) AS t (piece)
    GROUP BY entry HAVING entry != ''),
codes AS (
    SELECT DISTINCT trim(lower(country_name), ' ') AS entry, country_code FROM country_lists
    WHERE country_code IS NOT NULL),
ranked AS (
    SELECT country_code, sum(coalesce(raised_amount_usd, 0)) AS total_usd,
           row_number() OVER (ORDER BY total_usd DESC, country_code)::INT AS country_rank
    FROM ({_MASTER}) WHERE funding_round_type = 'venture' AND country_code IS NOT NULL
    GROUP BY country_code)
SELECT entry, country_code, mentions, total_usd, country_rank,
       coalesce(country_rank <= 9, false) AND dense_rank() OVER (ORDER BY country_rank) <= 3
           AS is_chosen
FROM entries LEFT JOIN codes USING (entry) LEFT JOIN ranked USING (country_code)
"""

_WORDS = r"list_distinct(regexp_extract_all(lower(text), '[\pL\p{Nd}]+'))"
# Cross-join `entries` (text, mentions) with `names` (text, code) to compare every pair.
_NAME_RESOLUTION = f"""
WITH sought AS (SELECT *, {_WORDS} AS words FROM entries),
known AS (SELECT code, {_WORDS} AS theirs FROM names WHERE code IS NOT NULL AND len(theirs) > 0),
best AS (
    SELECT text, code,
           len(list_intersect(words, theirs)) / len(list_distinct(words || theirs)) AS similarity
    FROM sought, known WHERE similarity >= 0.5
    QUALIFY similarity = max(similarity) OVER (PARTITION BY text))
SELECT text, mentions, similarity,
       coalesce(list(DISTINCT code ORDER BY code) FILTER (code IS NOT NULL), []) AS codes,
       ['unmatched', 'matched', 'ambiguous'][least(len(codes), 2) + 1] AS status,
       if(len(codes) = 1, codes[1], NULL) AS only_code
FROM sought LEFT JOIN best USING (text) GROUP BY text, mentions, similarity
"""

COUNTRY_NAME_RESOLUTION = rf"""
WITH pieces AS (
    SELECT trim(lower(unnest(regexp_split_to_array(page_text, '[\r\n]|  +'))), ' ') AS text
    FROM country_lists),
entries AS (SELECT text, count(*) AS mentions FROM pieces WHERE len({_WORDS}) > 0 GROUP BY text),
names AS (SELECT country_name AS text, country_code AS code FROM country_lists)
FROM ({_NAME_RESOLUTION}) AS resolved(entry, mentions, similarity, candidate_codes, status, country_code)
"""

UNKNOWN_COMPANY_KEY_MATCHES = f"""
WITH names AS (
    SELECT lower(permalink) AS text, permalink AS code FROM companies
    WHERE permalink NOT IN ('', 'NA')),
entries AS (
    SELECT lower(company_permalink) AS text, count(*) AS mentions FROM funding_rounds
    WHERE company_permalink NOT IN ('', 'NA') AND text NOT IN (SELECT text FROM names) GROUP BY ALL)
FROM ({_NAME_RESOLUTION}) AS resolved(company_permalink, rounds, similarity, candidates, status, permalink)
"""
