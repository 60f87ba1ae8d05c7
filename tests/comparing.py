"""Helpers for comparing results as multisets of rows and running the SQL definitions in DuckDB."""

import math
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from aftercast.definitions import build_sql_definition

TOLERANCE = 1e-9


def plain(value):
    """Normalize a value by converting structs and lists to tuples, and timezone-aware timestamps to naive UTC."""
    if isinstance(value, dict):
        return tuple(map(plain, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(plain, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _flatten(value) -> list:
    return (
        [leaf for element in value for leaf in _flatten(element)]
        if isinstance(value, tuple)
        else [value]
    )


def _row_sort_key(row: tuple) -> tuple:
    """Return a sort key with non-float values first, so that floating-point error does not affect row order."""
    leaves = _flatten(row)
    exact_values = [repr(leaf) for leaf in leaves if not isinstance(leaf, float)]
    return exact_values, [
        round(leaf + 1e-8, 6) if isinstance(leaf, float) else -math.inf
        for leaf in leaves
    ]


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable[tuple], *columns: str
) -> list[tuple]:
    """Collect a result as sorted, normalized tuples, optionally selecting ``columns`` from a DataFrame."""
    if isinstance(result, DataFrame):
        selected_df = result.select(*columns) if columns else result
        result = selected_df.toDF(
            *[f"column_{index}" for index in range(len(selected_df.columns))]
        ).toArrow()
    return sorted(
        map(plain, result.to_pylist() if isinstance(result, pa.Table) else result),
        key=_row_sort_key,
    )


def _is_close(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that both results have the same rows, including duplicates, in any order and within float tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_duckdb_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(table_path / "*.parquet" if table_path.is_dir() else table_path)
            ).create_view(table_path.stem)
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(query_name: str, data_dir: str) -> pa.Table:
    """Run a query's SQL definition in DuckDB and return the result."""
    return run_duckdb_sql(build_sql_definition(query_name), data_dir)


def assert_matches_definition(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns and rows as the result of the query's SQL definition."""
    expected = run_sql_definition(query_name, data_dir)
    assert df.columns == expected.column_names
    assert_same_rows(df, expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive (AQE) plan once ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()
