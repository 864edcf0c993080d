"""Helpers to compare results as multisets of rows and run the SQL definitions in DuckDB."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from fareweather.definitions import load_sql_definition
from fareweather.sources.raw import SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each raw table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def get_reference_frame(data_dir: str, name: str):
    """Return the result of a SQL definition as a pandas DataFrame."""
    with connect(data_dir) as connection:
        return connection.sql(load_sql_definition(name)).df()


def get_reference_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Return ``columns`` of a SQL definition's result; unlike in pandas, nulls do not become NaN."""
    with connect(data_dir) as connection:
        return connection.sql(load_sql_definition(name)).select(*columns).fetchall()


def _sort_key(row: Sequence) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    rounded_floats = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
    return exact_values, rounded_floats, [value is None for value in row]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match in any order, including duplicates, with a tolerance for floats."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that the schema and rows match those of ``statement`` run against ``data_dir``."""
    with connect(data_dir) as connection:
        expected = connection.sql(statement)
        expected_types = [
            _SPARK_TYPES.get(str(data_type), str(data_type).lower())
            for data_type in expected.types
        ]
        assert result_df.dtypes == list(
            zip(expected.columns, expected_types, strict=True)
        )
        assert_same_rows(result_df, expected.fetchall())


def assert_matches_definition(result_df: DataFrame, data_dir: str, name: str) -> None:
    assert_matches_sql(result_df, data_dir, load_sql_definition(name))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
