"""Helpers for comparing Spark results with DuckDB reference results."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from leadspring.expected_sql import load_expected_sql


def run_duckdb_query(source: str | Path, query: str) -> pa.Table:
    """Run ``query`` in DuckDB with the Parquet tables in ``source`` registered as views."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(source).glob("*.parquet"):
            if path.stem in query:
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return conn.sql(query).to_arrow_table()


def run_reference_sql(source: str | Path, job_name: str) -> pa.Table:
    """Run the library's reference SQL for ``job_name`` and return the result."""
    return run_duckdb_query(source, load_expected_sql(job_name))


def to_records(data: DataFrame | pa.Table) -> list[dict]:
    """Return rows as dictionaries, with timestamps in UTC regardless of the system time zone."""
    return _as_arrow(data).to_pylist()


def column(data: DataFrame | pa.Table, name: str) -> list:
    """Return the values of one column in row order."""
    return _as_arrow(data)[name].to_pylist()


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as tuples, sorted deterministically by value."""

    def sort_key(row: tuple) -> list:
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [
            (type(value).__name__, value if value is not None else 0)
            for value in floats_last
        ]

    return sorted((tuple(record.values()) for record in to_records(data)), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
        return left == right

    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"found {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(
    result: DataFrame | pa.Table, job_name: str, source: str | Path
) -> None:
    """Assert that column names, types and rows match the reference SQL for ``job_name``."""
    actual = _as_arrow(result)
    expected = run_reference_sql(source, job_name)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on ``df``, this is the final AQE plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def _as_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data if isinstance(data, pa.Table) else data.toArrow()
