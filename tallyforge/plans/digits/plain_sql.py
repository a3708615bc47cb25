"""DuckDB reference queries for the image summaries, written for clarity rather than scale."""

DIGIT_PIXEL_SUMMARY = """
SELECT source_file, pixel_no, count(*) - count(x) AS null_values, min(x) AS minimum,
       max(x) AS maximum, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2,
       quantile_cont(x, 0.75) AS q3, avg(x) AS mean_value
FROM (SELECT source_file, unnest(range(1, 785)) AS pixel_no, unnest(pixels[:784]) AS x
      FROM digit_images)
GROUP BY source_file, pixel_no
"""

DIGIT_FILE_OVERVIEW = """
SELECT source_file, count(*) AS images,
       count(*) - count(*) FILTER (
           label BETWEEN 0 AND 9 AND len(pixels) = 784
           AND len(list_filter(pixels, lambda x: x BETWEEN 0 AND 255)) = 784) AS invalid_images,
       count(*) - count(label) AS missing_labels,
       sum(784 - coalesce(list_count(pixels[:784]), 0))::BIGINT AS missing_pixels,
       min(list_min(pixels)) AS min_pixel, max(list_max(pixels)) AS max_pixel
FROM digit_images GROUP BY source_file
"""
