"""Helpers for comparing Spark results with other DataFrames, plain Python rows and DuckDB results."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.making import Txn


def rows_of(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Convert a table to a list of tuples, with timestamps as timezone-aware datetimes."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def run_sql(tables_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for path in Path(tables_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def _sort_key(row: tuple) -> tuple:
    non_floats = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    floats = [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]
    return [isinstance(value, float) for value in row], non_floats, floats


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Assert that the rows are equal as multisets, or as lists if `ordered`.

    Floats are compared with a tolerance because rounding depends on summation order.
    """
    actual = rows_of(actual)
    expected = rows_of(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for left, right in zip(actual, expected):
        assert left == right or (
            len(left) == len(right) and all(map(_values_match, left, right))
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    result: DataFrame, tables_dir: str, sql: str, ordered: bool = False
) -> None:
    """Assert that `result` has the same column names, types and rows as the DuckDB query over the same tables."""
    actual = result.toArrow()
    expected = run_sql(tables_dir, sql)
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(actual, expected, ordered)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "instant" if getattr(field.type, "tz", None) else str(field.type))
        for field in table.schema
    ]


def read_input(tables_dir: str, name: str = "stored_transactions") -> list[Txn]:
    return [
        Txn(**row)
        for row in pq.read_table(Path(tables_dir, f"{name}.parquet")).to_pylist()
    ]


def is_finite(amount: float | None) -> bool:
    return amount is not None and math.isfinite(amount)


def physical_plan(result: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        result.explain("formatted")
    return output.getvalue()


def downstream_operators(plan: str, operator: str) -> list[str]:
    """Return the operators downstream of `operator` in a physical plan, from its parent up to the root."""
    ancestors: list[tuple[int, str]] = []
    for indent, text in re.findall(
        r"^([ :+*-]+)(\w.*)$", plan.split("\n\n")[0], re.MULTILINE
    ):
        ancestors = [(depth, name) for depth, name in ancestors if depth < len(indent)]
        if text.startswith(operator):
            return [name for _, name in reversed(ancestors)]
        ancestors.append((len(indent), text))
    raise AssertionError(f"no {operator!r} in {plan}")
