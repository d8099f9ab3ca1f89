"""Null-safe joins, size-aware lookup joins and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presswatch.functions.times import time_bucket, to_microseconds
from presswatch.session import limit
from presswatch.sources import files
from presswatch.sources.scratch import scratch_path, materialize


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    also: Column | None = None,
) -> DataFrame:
    """Join on null-safe key equality and the optional condition `also`, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    keys_match = F.expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in right_keys.items())
    )
    joined = left.join(
        right.withColumnsRenamed(right_keys),
        keys_match if also is None else keys_match & also,
        how,
    )
    return joined.drop(*right_keys.values())


class Lookup:
    """A per-group lookup table that is materialized once and reused across joins.

    The table grows with the number of groups, so its stored size determines the join strategy: a small table is
    broadcast to avoid a shuffle; a large one uses a shuffle join, where adaptive query execution (AQE) handles skew.
    """

    def __init__(self, summary: DataFrame, keys: Sequence[str]):
        spark = summary.sparkSession
        path = scratch_path(spark)
        self.keys = keys
        self.table = materialize(summary, path)
        size_bytes = files.size_in_bytes(spark, path)
        max_rows = limit(spark, "maxBroadcastRows")
        # Rows with distinct keys take at least one bit each, so very small tables can skip the row count.
        within_byte_limit = size_bytes <= limit(spark, "maxBroadcastBytes")
        self.is_small = within_byte_limit and (
            8 * size_bytes <= max_rows or self.table.count() <= max_rows
        )

    def attach(
        self, df: DataFrame, how: str = "inner", also: Column | None = None
    ) -> DataFrame:
        """Join the lookup table onto `df`."""
        return join_on(
            df,
            F.broadcast(self.table) if self.is_small else self.table,
            self.keys,
            how,
            also,
        )


def attach(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a single-use per-group table onto `df`; see `Lookup`."""
    return Lookup(summary, keys).attach(df, how)


def as_of_join(
    df: DataFrame,
    readings: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    reading_ts_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Left-join each row to its key's latest reading at or before `ts_col`, if it is at most `tolerance` old.

    Readings must be unique per key and timestamp. Time is split into buckets of width `tolerance`, and each reading
    is assigned to its own bucket and the next. The window therefore sorts the distinct timestamps of one bucket
    rather than a key's full history, and rows that share a timestamp are matched once.
    """
    payload_cols = [column for column in readings.columns if column not in keys]
    bucket = time_bucket(reading_ts_col, tolerance)
    candidates = readings.select(
        *keys,
        F.col(reading_ts_col).alias(ts_col),
        F.struct(*payload_cols).alias("_reading"),
        F.explode(F.array(bucket, bucket + 1)).alias("_cell"),
    )
    probes = (
        df.select(*keys, ts_col)
        .dropna(subset=ts_col)
        .distinct()
        .withColumn("_cell", time_bucket(ts_col, tolerance))
    )

    is_probe = F.col("_reading").isNull()
    window = (
        Window.partitionBy("_cell", *keys)
        .orderBy(ts_col, is_probe)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    age = F.unix_micros(ts_col) - F.unix_micros(f"_latest.{reading_ts_col}")
    matches = (
        candidates.unionByName(probes, allowMissingColumns=True)
        .withColumn("_latest", F.last("_reading", ignorenulls=True).over(window))
        .filter(is_probe & (age <= to_microseconds(tolerance)))
        .select(*keys, ts_col, "_latest.*")
    )
    return join_on(df, matches, [ts_col, *keys], "left")
