"""Helpers for comparing results with DuckDB SQL, ignoring row order and floating-point error."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame


def run_duckdb_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'"
            )
        return pa.table(connection.sql(sql))


def approx_rows(rows: list[tuple]) -> list[tuple]:
    """Wrap floats in ``pytest.approx`` with a 1e-9 tolerance. Other values must match exactly."""

    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-9, abs=1e-9)
            if isinstance(value, float)
            else value
        )

    return [tuple(map(approx_if_float, row)) for row in rows]


def _normalize_column(column: pa.ChunkedArray) -> pa.ChunkedArray:
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.timestamp("us"))
    if pa.types.is_large_string(column.type) or pa.types.is_string_view(column.type):
        return column.cast(pa.string())
    return column


def in_order(table: pa.Table | DataFrame) -> pa.Table:
    """Sort by all columns, float64 columns last, and normalize timestamps to naive UTC."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    columns = {name: _normalize_column(table[name]) for name in table.column_names}
    sort_keys = {
        name: column for name, column in columns.items() if column.type != pa.float64()
    }
    for name, column in columns.items():
        sort_keys.setdefault(
            name, pc.round(column, 6) if column.type == pa.float64() else column
        )
    indices = pc.sort_indices(
        pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
    )
    return pa.table(columns).take(indices)


def assert_same_table(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that schemas and rows match. Null and NaN are treated as distinct values."""
    actual = in_order(actual)
    expected = in_order(expected)
    assert actual.schema == expected.schema, f"{actual.schema} != {expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if left.type == pa.float64():
            assert left.is_null().equals(right.is_null()), f"the nulls of {name} differ"
            np.testing.assert_allclose(left, right, rtol=1e-9, atol=1e-9, err_msg=name)
        else:
            assert left.equals(right), f"{name} differs"
