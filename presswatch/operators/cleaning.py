"""Row-level cleaning and deduplication."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from presswatch.functions.parsing import finite_or_null, parse_number


def conform_to_schema(
    df: DataFrame, schema: str, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Select and cast columns to match `schema`, ignoring case. Missing columns and failed casts become null."""
    df = df.withColumnsRenamed(dict(renames or {}))
    existing = {column.lower() for column in df.columns}
    return df.select(
        *(
            (F.col(field.name) if field.name in existing else F.lit(None))
            .try_cast(field.dataType)
            .alias(field.name)
            for field in StructType.fromDDL(schema)
        )
    )


def drop_sentinels(df: DataFrame, sentinels: Mapping[str, Sequence[str]]) -> DataFrame:
    """Drop rows where a column equals one of its sentinel values. Nulls are kept."""
    for column, values in sentinels.items():
        df = df.filter(F.col(column).isNull() | ~F.col(column).isin(*values))
    return df


def nullify_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN and infinite values with null, the only missing-value marker that downstream steps handle."""
    return df.withColumns({column: finite_or_null(column) for column in columns})


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string columns as numbers."""
    return df.withColumns({column: parse_number(column) for column in columns})


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], n: int = 1
) -> DataFrame:
    """Return the first `n` rows per key, treating null keys as equal.

    Spark applies this limit in every input partition before the shuffle (`WindowGroupLimit`), so even a heavily
    skewed key shuffles at most `n` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") <= n).drop("_place")
    )
