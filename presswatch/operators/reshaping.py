"""Reshaping between wide and long formats.

Statistics over many columns are computed in long format: one small generated aggregate then handles all columns,
whereas hundreds of aggregation buffers would disable whole-stage code generation. Values are aggregated in the task
that explodes them, so the long rows are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def melt(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Unpivot to one row per input row and column, with the column's `index` and `value`."""
    return df.selectExpr(
        *keys, f"posexplode(array({', '.join(columns)})) AS (index, value)"
    )


def column_name(columns: Sequence[str]) -> Column:
    """Map the `index` produced by `melt` back to its column name."""
    return F.expr(f"array({', '.join(map(repr, columns))})[index]")


def collect_by_index(
    long_df: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Collect each field into one array per group, ordered by `index`. Expects one row per group and `index`."""
    entries = F.expr(
        f"sort_array(collect_list(struct(index, {', '.join(fields)}))) AS entries"
    )
    return (
        long_df.groupBy(*keys)
        .agg(entries)
        .selectExpr(*keys, *(f"entries.{field} AS {field}" for field in fields))
    )


def get_latest_points(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most recently written point per key and `field_name`, even if its value is null."""
    agg_exprs = F.max("point_id").alias("point_id"), F.max_by(
        "field_value", "point_id"
    ).alias("field_value")
    return points.groupBy(*keys, "field_name").agg(*agg_exprs)


def pivot_fields(
    points: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Pivot to one row per key with the most recently written value of each field, using a single shuffle."""
    return points.groupBy(*keys).agg(
        *(
            F.expr(
                f"max_by(field_value, if(field_name = '{name}', point_id, NULL)) AS {name}"
            )
            for name in fields
        )
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
