"""Helpers for comparing Spark results with their SQL definitions."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfcast.sql_definitions import sql_definition


def run_sql(input_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` on DuckDB, with a view for each table in ``input_dir``."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def get_expected_rows(input_dir: str, result_name: str) -> pa.Table:
    """Run the SQL definition of ``result_name`` and return its rows."""
    return run_sql(input_dir, sql_definition(result_name))


def to_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the values of ``columns`` (default: all columns) as sorted tuples."""
    table = _as_arrow(data)
    column_names = columns or table.column_names
    sorted_table = table.select(column_names).sort_by(
        [(name, "ascending") for name in column_names]
    )
    return [tuple(row.values()) for row in sorted_table.to_pylist()]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a small tolerance."""
    actual = _as_arrow(actual)
    expected = _as_arrow(expected)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns, strict=True
    ):
        if pa.types.is_list(actual_col.type):
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            left, right = next(
                (left, right) for left, right in row_pairs if left[name] != right[name]
            )
            raise AssertionError(f"{name} differs: {left} != {right}")


def _as_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [
        (
            field.name,
            (
                pa.list_(field.type.value_type)
                if pa.types.is_list(field.type)
                else field.type
            ),
        )
        for field in table.schema
    ]


def _sort_table(table: pa.Table) -> pa.Table:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_keys])
