"""Helpers for comparing Spark results with independently computed reference results."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from numbers import Number
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tallyforge.sources.reports import get_report_folder


class Tables:
    """A folder of Parquet tables, each registered as a DuckDB view."""

    def __init__(self, folder: Path):
        self.dir = str(folder)
        self.duckdb = duckdb.connect()
        for path in folder.glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            self.duckdb.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")

    def rows(self, sql: str) -> list[tuple]:
        return self.duckdb.sql(sql).fetchall()

    def frame(self, sql: str) -> pd.DataFrame:
        return self.duckdb.sql(sql).df()

    def variant(self, folder: Path, **queries: str) -> "Tables":
        """Write each named query's result to `folder` as Parquet and return its `Tables`."""
        folder.mkdir(exist_ok=True)
        for name, sql in queries.items():
            self.duckdb.sql(f"COPY ({sql}) TO '{folder / name}.parquet'")
        return Tables(folder)

    def check(self, result: DataFrame, sql: str) -> int:
        """Assert that `result` matches the query's columns and rows, and return the row count."""
        expected = self.duckdb.sql(sql)
        assert result.columns == expected.columns
        rows = result.collect()
        assert_same_rows(rows, expected.fetchall())
        return len(rows)


def name_of(value: object) -> str:
    """Return a pytest parameter ID: the function name, or "sql" for values without a name."""
    return getattr(value, "__name__", "sql")


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-7,
) -> None:
    """Assert that the rows match in any order, comparing floats within a tolerance."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} is not {expected_row}"


def _sort_key(value: object) -> tuple:
    if isinstance(value, list | tuple):
        return 3, tuple(map(_sort_key, value))
    if isinstance(value, Number):
        return 1, round(float(value) + 1.234e-7, 4)
    return (0, "") if value is None else (2, str(value))


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(
            _values_match(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, Number):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance / 100)
    return a == b


def assert_train_split_ratio(split: pd.Series) -> None:
    """Assert that the training fraction is within four standard errors of 70%."""
    assert abs((split == "train").sum() - 0.7 * len(split)) <= 4 * math.sqrt(
        0.21 * len(split)
    )


def read_report_tables(
    spark: SparkSession, job: Callable, output_dir: Path
) -> dict[str, pd.DataFrame]:
    """Read the Parquet tables in a job's current report into pandas, keyed by table name."""
    version_dir = Path(
        get_report_folder(spark, job.__name__, str(output_dir)).current_path()
    )
    table_dirs = (
        path for path in version_dir.iterdir() if any(path.glob("**/*.parquet"))
    )
    return {path.name: pd.read_parquet(path) for path in table_dirs}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
