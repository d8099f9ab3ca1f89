"""Conversion to and from key-value store records: a string key with a list of named string fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswatch.functions.parsing import parse_number


def to_entries(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Serialize numeric columns into an `entries` array, omitting nulls. The string values round-trip exactly."""
    entries = F.array(
        *(
            F.expr(
                f"named_struct('field_name', '{name}', 'field_value', string({name}))"
            )
            for name in fields
        )
    )
    non_null_entries = F.filter(entries, lambda entry: entry["field_value"].isNotNull())
    return df.withColumn("entries", non_null_entries).drop(*fields)


def from_entries(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse `entries` into one numeric column per field, using the first entry if a name is duplicated."""
    raw_values = {
        name: F.expr(
            f"get(entries.field_value, int(array_position(entries.field_name, '{name}')) - 1)"
        )
        for name in fields
    }
    return (
        records.withColumns(raw_values)
        .withColumns({name: parse_number(name) for name in fields})
        .drop("entries")
    )
