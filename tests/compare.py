"""Helpers for comparing Spark results with DuckDB results and with each other, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillcast.sources.tables import SCHEMAS, get_table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in an in-process DuckDB, with the raw tables registered as views."""
    with duckdb.connect(config={"memory_limit": "4GB"}) as conn:
        for name in SCHEMAS:
            path = Path(get_table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
        return pa.table(conn.sql(sql))


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as the output of ``sql``."""
    assert_same_table(result.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames are equal, ignoring column and row order."""
    assert sorted(actual.columns) == sorted(expected.columns)
    assert_same_table(actual.select(*expected.columns).toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal up to floating-point summation error. Null and NaN are distinct."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in expected.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(right.type):
            assert left.is_null().equals(right.is_null()), f"nulls of {name} differ"
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-7, err_msg=name
            )
        else:
            assert left.equals(
                right
            ), f"{name} differs: {left.combine_chunks().diff(right.combine_chunks())[:400]}"


def _sort_table(table: pa.Table) -> pa.Table:
    exact_cols = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    float_cols = [
        pc.round(column, 6)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {str(index): column for index, column in enumerate(exact_cols + float_cols)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
