"""Compare Spark results with DuckDB's or with plain Python rows."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from skylattice.sources.schemas import TABLE_SCHEMAS


def plain(value: object) -> object:
    """Recursively convert rows, lists and structs to tuples."""
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value


def collect_rows(df: DataFrame) -> list[tuple]:
    return [plain(row) for row in df.collect()]


def _sort_key(value: object) -> tuple:
    if isinstance(value, tuple):
        return (1, tuple(map(_sort_key, value)))
    return (0,) if value is None else (1, value)


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-15)
    return left == right


def assert_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    *,
    ordered: bool = False,
) -> None:
    """Assert that rows match, including duplicates, with a 1e-9 relative tolerance for floats."""
    actual = (
        collect_rows(actual)
        if isinstance(actual, DataFrame)
        else list(map(plain, actual))
    )
    expected = list(map(plain, expected))
    if not ordered:
        actual.sort(key=_sort_key)
        expected.sort(key=_sort_key)
    for index, (got, want) in enumerate(zip(actual, expected)):
        assert got == want or _is_close(
            got, want
        ), f"row {index}: {got} instead of {want}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that schema and rows match ``sql`` in DuckDB, in order if the query is sorted."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert result.schema.simpleString() == expected_schema.simpleString()
    actual, expected = (
        zip(*table.to_pydict().values()) for table in (result.toArrow(), expected)
    )
    assert_rows(
        actual, expected, ordered=bool(re.search(r"^ORDER BY", sql, re.MULTILINE))
    )
