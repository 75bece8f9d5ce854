"""Helpers for comparing Spark results with expected rows or DuckDB output, ignoring row order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB, registering the referenced Parquet tables in ``data_dir`` as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the result as tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_rows_equal(
    result: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that rows match, including duplicates. Floats use a tolerance because summation order can vary."""
    actual = to_sorted_rows(result)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for ours, theirs in zip(actual, expected):
        assert ours == theirs or _close(
            ours, theirs
        ), f"{ours} != {theirs} ({len(actual)}, {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, column types and rows match the DuckDB result for ``sql``."""
    actual = result.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert_rows_equal(actual, to_sorted_rows(expected))


def _close(ours: Any, theirs: Any) -> bool:
    if isinstance(ours, float) and isinstance(theirs, int | float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(ours, list | tuple) and isinstance(theirs, list | tuple):
        return len(ours) == len(theirs) and all(map(_close, ours, theirs))
    return ours == theirs


def _sort_key(row: tuple) -> tuple:
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return (
        non_float_values,
        [value is None for value in row],
        [value for value in row if isinstance(value, float)],
    )
