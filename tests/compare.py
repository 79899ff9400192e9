"""Helpers for comparing Spark and DuckDB results over the same input tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitchpace.queries.catalog import plain_sql
from pitchpace.queries.inputs import INPUT_SCHEMAS


def compute_expected_table(
    query_name: str, input_dir: str, **table_overrides: pa.Table
) -> pa.Table:
    """Run the named reference SQL query in DuckDB, optionally overriding input tables."""
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            path = Path(input_dir, f"{table_name}.parquet")
            if table_name in table_overrides:
                connection.register(table_name, table_overrides[table_name])
            else:
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).to_view(table_name)
        return connection.sql(plain_sql(query_name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Only float64 has a tolerance."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    fields_doubles_last = sorted(
        actual.schema, key=lambda field: field.type == pa.float64()
    )
    sort_keys = [(field.name, "ascending") for field in fields_doubles_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if field.type == pa.float64():
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-11, atol=1e-11, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            mismatch = next(
                pair for pair in pairs if pair[0][field.name] != pair[1][field.name]
            )
            raise AssertionError(f"{field.name} differs: {mismatch}")


def _to_arrow(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    utc_fields = [
        (name, pa.timestamp("us", "UTC") if pa.types.is_timestamp(dtype) else dtype)
        for name, dtype in _get_column_types(table)
    ]
    return table.cast(pa.schema(utc_fields))


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]
