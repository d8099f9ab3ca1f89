"""Resampling, alignment and idle period detection for long time series."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswatch.functions.aggregates import TOLERANCE, mean, sample_deviation
from presswatch.operators.joins import Lookup, attach, join_on
from presswatch.operators.ordering import (
    explode_range,
    number_rows,
    find_consecutive_runs,
)
from presswatch.operators.quantiles import group_quantiles
from presswatch.operators.reshaping import union_by_name

# Supported bucket aggregations. The median is handled separately.
BUCKET_METHODS = {
    "mean": mean,
    "min": F.min,
    "max": F.max,
    "sum": F.sum,
    "std": sample_deviation,
}


def mean_by_time(
    df: DataFrame, keys: Sequence[str], time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Average rows with the same timestamp within each series."""
    return df.groupBy(*keys, time_col).agg(
        *(mean(column).alias(column) for column in columns)
    )


def align_series(
    df: DataFrame,
    keys: Sequence[str],
    series_col: str,
    value_col: str,
    aliases: Mapping[str, str],
) -> DataFrame:
    """Pivot to one row per key with the mean of each series. `aliases` maps series names to output columns."""
    means = (
        F.avg(F.when(F.col(series_col) == name, F.col(value_col))).alias(column)
        for name, column in aliases.items()
    )
    return df.filter(F.col(series_col).isin(*aliases)).groupBy(*keys).agg(*means)


def regular_index(
    numbered_df: DataFrame, keys: Sequence[str], seconds_col: str
) -> DataFrame:
    """Add a regular `series_index` and its `index_step`, using the time if evenly spaced and the position otherwise.

    `numbered_df` is the output of `number_rows`. A series is evenly spaced exactly when every timestamp lies on the
    grid between its first and last one, which can be checked without comparing adjacent rows.
    """
    step = f"(max({seconds_col}) - min({seconds_col})) div greatest(count(*) - 1, 1)"
    grids = numbered_df.groupBy(*keys).agg(
        F.min(seconds_col).alias("origin"), F.expr(f"{step} AS step")
    )
    is_regular = f"bool_and(step > 0 AND {seconds_col} = origin + position * step)"
    spacing = (
        attach(numbered_df, grids, keys)
        .groupBy(*keys)
        .agg(
            F.expr(f"{is_regular} AS evenly_spaced"),
            F.expr(f"if({is_regular}, max(step), 1) AS index_step"),
        )
    )
    return attach(numbered_df, spacing, keys).withColumn(
        "series_index", F.expr(f"if(evenly_spaced, {seconds_col}, position)")
    )


def resample(
    df: DataFrame,
    keys: Sequence[str],
    seconds_col: str,
    value_col: str,
    interval: int,
    methods: Sequence[str] = ("mean",),
) -> DataFrame:
    """Aggregate each series into buckets of `interval` seconds from its first timestamp, including empty buckets.

    Returns `bucket_start`, `n_values` and a `<method>_value` column per method (`median` or any of `BUCKET_METHODS`).
    """
    n_buckets = F.expr(
        f"(max({seconds_col}) - min({seconds_col})) div {interval} + 1 AS n_buckets"
    )
    time_ranges = Lookup(
        df.groupBy(*keys).agg(F.min(seconds_col).alias("origin"), n_buckets), keys
    )
    non_null_df = time_ranges.attach(df.filter(F.col(value_col).isNotNull()))
    bucketed_df = non_null_df.withColumn(
        "bucket", F.expr(f"({seconds_col} - origin) div {interval}")
    )

    bucket_keys = ["bucket", *keys]
    agg_exprs = [F.count("*").alias("n_values")]
    agg_exprs += [
        BUCKET_METHODS[method](value_col).alias(f"{method}_value")
        for method in methods
        if method != "median"
    ]
    if "median" in methods:
        stats = group_quantiles(bucketed_df, bucket_keys, [value_col], [0.5], agg_exprs)
        stats = stats.withColumn("median_value", F.col(f"{value_col}_quantiles")[0])
    else:
        stats = bucketed_df.groupBy(*bucket_keys).agg(*agg_exprs)
    return join_on(
        explode_range(time_ranges.table, keys, "n_buckets", "bucket"),
        stats,
        bucket_keys,
        "left",
    ).selectExpr(
        *keys,
        f"origin + bucket * {interval} AS bucket_start",
        "coalesce(n_values, 0) AS n_values",
        *(f"{method}_value" for method in methods),
    )


def find_idle_periods(
    numbered_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantile: float,
    min_length: int,
) -> DataFrame:
    """Find runs of at least `min_length` rows whose magnitude is at most the given `quantile` of the series' magnitudes.

    `numbered_df` is the output of `number_rows`. A null value or a missing position ends an idle period.
    """
    magnitude_df = numbered_df.withColumn("size", F.abs(value_col))
    with_threshold_df = attach(
        magnitude_df, group_quantiles(magnitude_df, keys, ["size"], [quantile]), keys
    )
    is_idle = F.col("size") <= F.col("size_quantiles")[0] + TOLERANCE
    return find_consecutive_runs(with_threshold_df, keys, is_idle).filter(
        F.col("length") >= min_length
    )


def find_active_intervals(
    numbered_df: DataFrame,
    idle_periods: DataFrame,
    keys: Sequence[str],
    seconds_col: str,
) -> DataFrame:
    """Return `start_pos`, `end_pos`, `start_seconds` and `end_seconds` of the active intervals around idle periods.

    An interval starts at the first row or the row after an idle period, and ends at the start of the next idle period
    or the last row. Idle period k closes interval k and opens k + 1, so boundaries can be paired by interval number
    without a window over the series.
    """
    idle_periods = number_rows(idle_periods, keys, ["first"])
    series_sizes = numbered_df.filter("position = 0").select(*keys, "group_size")
    idle_counts = idle_periods.groupBy(*keys).agg(F.count("*").alias("n_spells"))
    boundaries = union_by_name(
        [
            series_sizes.selectExpr(
                *keys, "0L AS number", "true AS opens", "0L AS position"
            ),
            idle_periods.selectExpr(
                *keys, "position AS number", "false AS opens", "first AS position"
            ),
            idle_periods.selectExpr(
                *keys,
                "position + 1 AS number",
                "true AS opens",
                "first + length AS position",
            ),
            join_on(series_sizes, idle_counts, keys, "left").selectExpr(
                *keys,
                "coalesce(n_spells, 0) AS number",
                "false AS opens",
                "group_size - 1 AS position",
            ),
        ]
    )
    return (
        attach(
            numbered_df.select(*keys, "position", seconds_col),
            boundaries,
            ["position", *keys],
        )
        .groupBy(*keys, "number")
        .agg(
            F.expr("max(position) FILTER (WHERE opens) AS start_pos"),
            F.expr("max(position) FILTER (WHERE NOT opens) AS end_pos"),
            F.expr(f"max({seconds_col}) FILTER (WHERE opens) AS start_seconds"),
            F.expr(f"max({seconds_col}) FILTER (WHERE NOT opens) AS end_seconds"),
        )
        .filter("start_pos IS NOT NULL")
        .drop("number")
    )
