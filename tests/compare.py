"""Compare a job's result with its SQL definition or with expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from homesift.catalog import Job, get_sql_definition, with_shared_ctes

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def run_sql(
    sql: str, data_dir: str | Path
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query and return its schema, using Spark type names, and its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        result = connection.sql(sql)
        dtypes = [str(dtype).lower() for dtype in result.types]
        return (
            list(
                zip(
                    result.columns, [_SPARK_TYPES.get(dtype, dtype) for dtype in dtypes]
                )
            ),
            result.fetchall(),
        )


def select(query: str, data_dir: str | Path) -> list[tuple]:
    """Return the rows of a DuckDB query that may reference the shared CTEs, such as ``homes`` or ``cleaned``."""
    return run_sql(with_shared_ctes(query), data_dir)[1]


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal, ignoring order. Only floats may differ, by the relative ``tolerance``."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert (
        result_df.dtypes == expected_dtypes
    ), f"got columns {result_df.dtypes}, expected {expected_dtypes}"
    assert_same_rows(result_df.collect(), expected_rows)


def assert_matches_definition(
    result_df: DataFrame, job: Job, data_dir: str | Path
) -> None:
    assert_matches_sql(result_df, get_sql_definition(job), data_dir)


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-12)
    return a == b


def _row_sort_key(row: tuple) -> tuple:
    """Sort by the non-float values first, so that floating-point error cannot pair up the wrong rows."""
    exact_key = [
        (
            (0, "")
            if value is None
            else (1, "") if isinstance(value, float) else (2, value)
        )
        for value in row
    ]
    return exact_key, [value for value in row if isinstance(value, float)]
