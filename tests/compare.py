"""Helpers for comparing results, ignoring row order and floating-point error."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from nightsky.sources.schemas import INPUT_TABLES


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    f"{path}/*.parquet" if path.is_dir() else str(path)
                ).create_view(name)
        return pa.table(connection.sql(sql).arrow())


def to_dicts(result: DataFrame | pa.Table | list[dict]) -> list[dict]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else result


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(
        (tuple(row) for row in df.select(*columns or df.columns).collect()),
        key=_sort_key,
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual, expected = to_dicts(actual), to_dicts(expected)
    assert len(actual) == len(expected)
    if not expected:
        return
    assert set(actual[0]) == set(expected[0])
    is_inexact = {
        name: any(isinstance(row[name], float | list) for row in expected)
        for name in expected[0]
    }
    columns = sorted(is_inexact, key=is_inexact.get)

    def sort_rows(rows: list[dict]) -> list[dict]:
        return sorted(rows, key=lambda row: _sort_key([row[name] for name in columns]))

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        mismatched = [
            name
            for name in columns
            if not _is_close(actual_row[name], expected_row[name], tolerance)
        ]
        assert not mismatched, f"{mismatched} differ:\n{actual_row}\n{expected_row}"


def _sort_key(value):
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    return (
        (0, 0)
        if value is None
        else (1, round(value, 5) if isinstance(value, float) else value)
    )


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-13, abs_tol=tolerance)
    return actual == expected
