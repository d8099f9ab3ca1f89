"""Comparing results as unordered tables."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from presswatch.schemas import TABLE_SCHEMAS


def connect(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with a view of each table in the folder."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in TABLE_SCHEMAS:
        path = Path(folder, f"{table}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def query(folder: str | Path, sql: str) -> pa.Table:
    """The result of a DuckDB statement over the tables in a folder."""
    return connect(folder).sql(sql).to_arrow_table()


def to_arrow_table(rows: DataFrame | pd.DataFrame | pa.Table) -> pa.Table:
    """Any kind of frame as an Arrow table."""
    if isinstance(rows, pd.DataFrame):
        return pa.Table.from_pandas(rows, preserve_index=False)
    return rows if isinstance(rows, pa.Table) else rows.toArrow()


def _flatten_values(column: pa.ChunkedArray) -> pa.Array:
    values = column.combine_chunks()
    return values.flatten() if pa.types.is_list(values.type) else values


def assert_same_rows(
    actual, expected, key: Sequence[str] | None = None, check_types: bool = False
) -> None:
    """Both have the same columns and rows in any order. Doubles may differ by rounding, but null is never NaN."""
    actual, expected = to_arrow_table(actual), to_arrow_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    inexact = [
        f.name
        for f in actual.schema
        if pa.types.is_floating(f.type) or pa.types.is_list(f.type)
    ]
    exact = [name for name in actual.column_names if name not in inexact]
    doubles = [f.name for f in actual.schema if pa.types.is_floating(f.type)]
    order = [(name, "ascending") for name in key or exact + doubles]
    actual, expected = actual.sort_by(order), expected.sort_by(order)
    for name in actual.column_names:
        got, wanted = _flatten_values(actual[name]), _flatten_values(expected[name])
        if check_types:
            assert got.type == wanted.type, name
        wanted = wanted.cast(got.type)
        if name in exact:
            assert got.equals(
                wanted
            ), f"{name}: {[pair for pair in zip(got, wanted) if pair[0] != pair[1]][:3]}"
        else:
            assert got.is_null().equals(wanted.is_null()), name
            got, wanted = got.drop_null().to_numpy(), wanted.drop_null().to_numpy()
            np.testing.assert_allclose(
                got, wanted, rtol=1e-8, atol=1e-9, equal_nan=False, err_msg=name
            )
