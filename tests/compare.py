"""Helpers for comparing Spark results with DuckDB queries over the same files."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from factorloom.sources.schemas import LANDING_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each landing table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in LANDING_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = (
                sorted(map(str, path.glob("*.parquet")))
                if path.is_dir()
                else [str(path)]
            )
            if files:
                connection.execute(f"CREATE VIEW {name} AS FROM read_parquet({files})")
        return pa.table(connection.sql(sql))


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-12
) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order.

    Floats are compared within a tolerance, but nulls must match exactly.
    """
    assert actual.column_names == expected.column_names
    assert [str(dtype) for dtype in actual.schema.types] == [
        str(dtype) for dtype in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    non_float_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending") for name in non_float_columns or actual.column_names
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if name in non_float_columns:
            assert actual_col.equals(expected_col), f"column {name} differs"
        else:
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of column {name} differ"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-10,
                atol=tolerance,
                err_msg=name,
            )
