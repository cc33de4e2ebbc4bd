"""Helpers for comparing Spark results with reference SQL queries."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            # Use a table rather than a view: Parquet statistics would hide NaN from a filter.
            if path.stem in sql:
                connection.execute(f"CREATE TABLE {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan as a tree string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual, expected = _canonicalize(actual), _canonicalize(expected)
    assert actual.schema.types == expected.schema.types
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        assert left.is_null().equals(right.is_null()), f"nulls differ in {name}"
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(left, right, rtol=1e-8, atol=1e-10, err_msg=name)
        else:
            assert left.equals(right), f"values differ in {name}"


def _canonicalize(table: pa.Table) -> pa.Table:
    """Flatten arrays into columns, then sort by the non-float columns and the rounded floats."""
    columns = {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_list(column.type):
            max_length = pc.max(pc.list_value_length(column)).as_py() or 0
            columns |= {
                f"{name}_{i}": pc.list_element(column, i) for i in range(max_length)
            }
        else:
            columns[name] = column
    rounded_floats = {
        n: pc.round(c, 6) for n, c in columns.items() if pa.types.is_floating(c.type)
    }
    sort_keys = pa.table(
        {n: c for n, c in columns.items() if n not in rounded_floats} | rounded_floats
    )
    order = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    return pa.table(columns).take(order)
