"""DuckDB reference queries for the film reports, written for clarity rather than scale."""

FILM_BOARD = """
SELECT 'last' AS section, (row_number() OVER (ORDER BY line_no))::VARCHAR AS item, movie,
       tcollection AS amount
FROM (FROM films ORDER BY line_no DESC LIMIT 10)
UNION ALL
SELECT 'top', (row_number() OVER best)::VARCHAR, movie, tcollection
FROM films WHERE tcollection IS NOT NULL
WINDOW best AS (ORDER BY tcollection DESC, line_no) QUALIFY row_number() OVER best <= 2
UNION ALL
SELECT 'record', period, movie, takings
FROM (UNPIVOT films ON COLUMNS('collection') INTO NAME period VALUE takings)
QUALIFY row_number() OVER (PARTITION BY period ORDER BY takings DESC, line_no) = 1
UNION ALL
SELECT 'lead', lead_actor, NULL, coalesce(sum(tcollection), 0)
FROM (VALUES ('Orvanel'), ('Teskil'), ('Brumadi')) AS featured (lead_actor)
LEFT JOIN films USING (lead_actor) GROUP BY lead_actor
UNION ALL
SELECT 'verdict', verdict, NULL, count(*) FROM films WHERE verdict IS NOT NULL GROUP BY verdict
UNION ALL
SELECT 'missing', coalesce(field, 'all'), NULL, sum(gaps)::DOUBLE
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM films)
      ON COLUMNS(*) INTO NAME field VALUE gaps)
GROUP BY ROLLUP (field)
"""

FILM_LEAD_VERDICTS = """
SELECT * EXCLUDE titles, titles[1] AS best_movie, titles[2] AS second_movie
FROM (
    SELECT lead_actor, count(*) AS film_count,
           count(*) FILTER (verdict = 'Flop') AS flops,
           count(*) FILTER (verdict = 'Average') AS averages,
           count(*) FILTER (verdict = 'Hit') AS hits,
           count(*) FILTER (verdict = 'Super Hit') AS super_hits,
           coalesce(sum(tcollection), 0) AS total_collection,
           list(movie ORDER BY tcollection DESC, line_no) FILTER (tcollection IS NOT NULL) AS titles
    FROM films WHERE lead_actor IS NOT NULL GROUP BY lead_actor)
"""
