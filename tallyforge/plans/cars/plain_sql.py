"""DuckDB reference queries for the car plans, written for clarity rather than scale."""

CARS_CLEAN = """
SELECT DISTINCT car_id,
       CASE WHEN word = 'torvela' THEN 'torvella' WHEN word = 'qindaro' THEN 'quindaro'
            WHEN word = 'mesbrook' THEN 'mezbrook'
            WHEN word IN ('wr', 'wokenritt') THEN 'wolkenritt'
            ELSE nullif(word, '') END AS make,
       (symboling <= 0)::INT AS is_safe,
       CASE fueltype WHEN 'diesel' THEN 1 WHEN 'gas' THEN 0 END AS is_diesel,
       CASE aspiration WHEN 'std' THEN 1 WHEN 'turbo' THEN 0 END AS is_standard,
       CASE doornumber WHEN 'four' THEN 1 WHEN 'two' THEN 0 END AS is_four_door,
       CASE enginelocation WHEN 'front' THEN 1 WHEN 'rear' THEN 0 END AS is_front_engine,
       price
FROM (SELECT *, split_part(ltrim(replace(lower(car_name), '-', ' '), ' '), ' ', 1) AS word
      FROM cars)
"""

_LEVELS_TEMPLATE = "list_sort(list_distinct(list({0}))) AS {0}_levels"
_ONE_HOT_TEMPLATE = (
    "list_transform({0}_levels, lambda level: (level IS NOT DISTINCT FROM {0})::INT)"
)
_CATEGORICAL_COLUMNS = (
    "carbody",
    "drivewheel",
    "enginetype",
    "cylindernumber",
    "fuelsystem",
)
CAR_ONE_HOT = f"""
SELECT DISTINCT car_id, {" || ".join(map(_ONE_HOT_TEMPLATE.format, _CATEGORICAL_COLUMNS))} AS indicators
FROM cars, (SELECT {", ".join(map(_LEVELS_TEMPLATE.format, _CATEGORICAL_COLUMNS))} FROM cars)
"""
