"""Helpers for comparing Spark results with equivalent DuckDB queries."""

import math
from datetime import UTC, datetime
from pathlib import Path
from types import ModuleType
from typing import Any

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type


def queries_with_sql(*modules: ModuleType) -> list:
    """Return pytest parameters pairing each query function with its ``<NAME>_SQL`` constant."""
    return [
        pytest.param(getattr(module, name[:-4].lower()), sql, id=name[:-4].lower())
        for module in modules
        for name, sql in vars(module).items()
        if name.endswith("_SQL")
    ]


def run_duckdb(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, ignoring row order."""
    expected = run_duckdb(sql, data_dir)
    expected_dtypes = [
        (field.name, from_arrow_type(field.type).simpleString())
        for field in expected.schema
    ]
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"{actual_df.dtypes} != {expected_dtypes}"
    assert_same_rows(actual_df.toArrow(), expected)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that rows match in any order, comparing doubles to nine digits."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = (
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return sorted(zip(*columns), key=_row_sort_key)


def _normalize_value(value: Any) -> Any:
    return value.astimezone(UTC).isoformat() if isinstance(value, datetime) else value


def _row_sort_key(row: tuple) -> tuple[str, list[str]]:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [
        f"{value + 0.0:.8e}" for value in row if isinstance(value, float)
    ]


def _values_match(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=2e-9)
    return actual == expected
