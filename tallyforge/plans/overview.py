"""Profile the schemas and null counts of the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyforge.operators.profiling import profile_schema
from tallyforge.operators.reshape import union_all
from tallyforge.sources.tables import read_table

# Tables with only scalar columns; badge sheets and images are profiled separately.
FLAT_TABLES = (
    "store_orders",
    "store_customers",
    "films",
    "companies",
    "funding_rounds",
    "sector_mapping",
    "taxi_requests",
    "loans",
    "employees",
    "cars",
)

# DuckDB reference query that the tests compare against.
INPUT_TABLE_OVERVIEW = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, cid + 1 AS position, column_name,
           CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(type) END
               AS data_type,
           row_count, row_count - filled AS null_cells
    FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM {name})
          ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE filled)
    JOIN pragma_table_info('{name}') ON name = column_name""" for name in FLAT_TABLES)


def input_table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, type, row count and null count of each column in the flat inputs."""
    return union_all(
        profile_schema(read_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in FLAT_TABLES
    )
