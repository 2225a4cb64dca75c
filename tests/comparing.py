"""Helpers for comparing Spark results with each other and with reference SQL results."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cabyield.sources.extracts import EXTRACT_TABLES
from cabyield.sql_twins import with_shared_views


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against an extract's tables and return the result."""
    with duckdb.connect() as connection:
        for table in EXTRACT_TABLES:
            path = Path(data_dir, f"{table}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(statement).to_arrow_table()


def select(statement: str, data_dir: str) -> pd.DataFrame:
    """Query the input for a brute-force check. The statement may use the shared reference SQL views."""
    return run_sql(with_shared_views(statement), data_dir).to_pandas()


def rows(df: DataFrame, *exprs: str) -> list[tuple]:
    """Collect the rows, or the given SQL expressions, as tuples sorted ascending with nulls first."""
    selected_df = df.selectExpr(*exprs) if exprs else df
    records = zip(*(column.to_pylist() for column in selected_df.toArrow().columns))
    return sorted(
        records, key=lambda record: [(value is not None, value) for value in record]
    )


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames have the same column names, types and rows, ignoring row order."""
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that a DataFrame matches a SQL result in column names, types and rows, ignoring row order."""
    assert_same_table(actual.toArrow(), run_sql(statement, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables are equal, ignoring row order and allowing a small floating-point tolerance."""
    assert actual.column_names == expected.column_names
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), f"values differ in {name}"


def _sort_table(table: pa.Table) -> pa.Table:
    flattened = pa.table(
        [
            pc.binary_join(column, ",") if pa.types.is_list(column.type) else column
            for column in table.columns
        ],
        table.column_names,
    )
    sort_fields = sorted(
        flattened.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return flattened.sort_by([(field.name, "ascending") for field in sort_fields])
