"""Helpers for comparing results regardless of row order."""

from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.rows import ALL_FEEDS


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each row. Single-column rows are unwrapped to scalars."""
    selected_df = df.select(*columns) if columns else df
    return Counter(
        row[0] if len(row) == 1 else tuple(row) for row in selected_df.collect()
    )


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect the given columns into a dict indexed by ``key``, which must be unique."""
    rows = df.select(key, *columns).collect()
    assert len({row[0] for row in rows}) == len(rows), f"{key} is not unique"
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def connect_duckdb(extracts_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each extract."""
    connection = duckdb.connect()
    for feed in ALL_FEEDS:
        path = Path(extracts_dir) / f"{feed.name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {feed.name} AS FROM '{files}'")
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, with a float tolerance for summation order."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_cols = [
        column.name for column in actual.schema if pa.types.is_floating(column.type)
    ]
    exact_cols = [name for name in actual.schema.names if name not in float_cols]
    order_by = ", ".join([*exact_cols, *(f"round({name}, 6)" for name in float_cols)])
    actual, expected = (
        duckdb.from_arrow(table).order(order_by).to_arrow_table()
        for table in (actual, expected)
    )
    for name in exact_cols:
        assert actual[name].equals(expected[name]), name
    for name in float_cols:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name], expected[name], 1e-9, 1e-9, err_msg=name
        )
