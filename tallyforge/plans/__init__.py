"""Analysis pipelines, one package per domain.

Functions that take `(spark, data_dir)` read their tables from a data directory and implement one
query. Each package's `job` module runs the full analysis and publishes its tables, and its
`plain_sql` module provides equivalent DuckDB queries that the tests use as a reference.
"""
