"""Helpers for comparing a DataFrame with DuckDB results over the same Parquet tables."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from crewledger.sources.schemas import SCHEMAS

_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "varchar[]": "array<string>",
    "date[]": "array<date>",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory database with a view for each source table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    """Run a SQL query against the source tables in ``data_dir`` and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the query result, ignoring row order."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        types = [str(dtype).lower() for dtype in expected.types]
        schema = list(
            zip(expected.columns, (_SPARK_TYPES.get(dtype, dtype) for dtype in types))
        )
        assert actual.dtypes == schema, f"{actual.dtypes} instead of {schema}"
        assert_same_rows(actual.collect(), expected.fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two lists of rows are equal, ignoring order and comparing floats approximately."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        )
        assert rows_match, f"{tuple(actual_row)} instead of {tuple(expected_row)}"


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on ``df``, it shows the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _same_value(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs
