"""Helpers shared by the tests."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame

from basketweave.sources.tables import SCHEMAS, table_path


def load_duckdb_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def plain(value: Any) -> Any:
    """Recursively convert rows, structs and lists to tuples."""
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value


def collect_rows(df: DataFrame) -> list[tuple]:
    return [plain(row) for row in df.collect()]


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _values_equal(a: Any, b: Any) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b and type(a) is type(b)


def assert_same_rows(actual: DataFrame | Iterable, expected: Iterable) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a relative tolerance of 1e-9."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else map(plain, actual),
        key=_sort_key,
    )
    expected_rows = sorted(map(plain, expected), key=_sort_key)
    for a, b in zip(actual_rows, expected_rows):
        assert len(a) == len(b) and all(
            map(_values_equal, a, b)
        ), f"got {a}, expected {b}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def read_report(report_dir: Path) -> str:
    """Read a report's part files and concatenate them in file name order."""
    return "".join(
        part.read_bytes().decode() for part in sorted(report_dir.glob("part-*"))
    )


def write_file(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
