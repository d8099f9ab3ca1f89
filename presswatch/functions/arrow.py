"""Conversions between the Arrow tables that tasks receive and NumPy arrays."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def extend_schema(rows: DataFrame, columns: str) -> StructType:
    """The schema of `rows` followed by further columns, given as schema text."""
    return StructType(
        [*rows.schema.fields, *StructType.fromDDL(columns).fields]
    ).toNullable()


def values(table: pa.Table, column: str) -> np.ndarray:
    """A column without nulls as a vector."""
    return table[column].to_numpy()


def column_to_numpy(table: pa.Table, column: str) -> np.ndarray:
    """A column of equally shaped arrays, possibly nested, as one array whose first axis is the row."""
    level = table[column].combine_chunks()
    shape = [len(level)]
    while pa.types.is_list(level.type):
        inner = level.flatten()
        shape.append(len(inner) // max(len(level), 1))
        level = inner
    return level.to_numpy(zero_copy_only=False).reshape(shape)


def to_arrow(array: np.ndarray | pa.Array | list) -> pa.Array:
    """A column with one row per entry along the first axis; further axes become nested arrays."""
    if not isinstance(array, np.ndarray):
        return array if isinstance(array, pa.Array) else pa.array(array)
    column = pa.array(array.ravel())
    for width in reversed(array.shape[1:]):
        column = pa.ListArray.from_arrays(
            np.arange(0, len(column) + 1, width, dtype=np.int32), column
        )
    return column


def with_columns(
    table: pa.Table, /, **columns: np.ndarray | pa.Array | list
) -> pa.Table:
    """The table with further columns."""
    added = [to_arrow(column) for column in columns.values()]
    return pa.table([*table.columns, *added], names=[*table.column_names, *columns])


def repeat_first_row(
    table: pa.Table, columns: Sequence[str], count: int = 1
) -> pa.Table:
    """`count` copies of some columns of the first row, typically a group's keys."""
    return table.select(list(columns)).take(np.zeros(count, dtype=np.int64))


def ascending_sort_keys(columns: Sequence[str]) -> list[tuple[str, str]]:
    """Sort keys for `Table.sort_by`. A shuffle delivers rows in no fixed order, so tasks sort them to be repeatable."""
    return [(column, "ascending") for column in columns]
