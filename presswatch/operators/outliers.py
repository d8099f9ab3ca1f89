"""Outlier detection and filtering: quantile fences, tail masking, control limits and alarm thresholds."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswatch.functions.aggregates import (
    TOLERANCE,
    mean,
    round_half_even,
    sample_deviation,
)
from presswatch.operators.joins import Lookup, attach, join_on
from presswatch.operators.ordering import repartition_by_keys
from presswatch.operators.quantiles import (
    GroupQuantiles,
    group_quantiles,
    approx_quantiles,
)
from presswatch.operators.reshaping import column_name, melt
from presswatch.session import limit

FENCE_SHARES, FENCE_REACH = (0.025, 0.975), 1.5


def _out_of_bounds_sql(column: str) -> str:
    """Build a SQL predicate for values that are null or outside the joined `_<column>_lower` and `_<column>_upper`."""
    return f"NOT ({column} >= _{column}_lower - {TOLERANCE} AND {column} <= _{column}_upper + {TOLERANCE}) <=> true"


class QuantileOutlierFilter:
    """Removes extreme outliers one column at a time, computing each column's quantiles from the remaining rows.

    A row passes a step if its value is within the interquantile range, extended on each side by `multiplier` times
    its width. Quantiles are exact unless `rank_error` is set. Rows are never shuffled or rewritten: each step is one
    aggregation over the input joined to the bounds from previous steps.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        columns: Sequence[str],
        shares: tuple[float, float] = FENCE_SHARES,
        multiplier: float = FENCE_REACH,
        rank_error: float | None = None,
    ):
        self._rows = df
        self._keys = keys
        self._columns = columns
        exact_quantiles = None if rank_error else GroupQuantiles(df, keys, columns)
        self._bounds = None
        for step, column in enumerate(columns):
            masked = self._with_steps_passed(step).withColumn(
                column, F.expr(f"if(passed = {step}, {column}, NULL)")
            )
            if exact_quantiles:
                stats = exact_quantiles.of(masked, [column], shares)
            else:
                sketch = approx_quantiles(column, shares, rank_error)
                stats = masked.groupBy(*keys).agg(sketch.alias(f"{column}_quantiles"))
            low, high = (f"{column}_quantiles[{i}]" for i in (0, 1))
            margin = f"{multiplier!r}D * ({high} - {low})"
            stats = stats.selectExpr(
                "*",
                f"{low} - {margin} AS _{column}_lower",
                f"{high} + {margin} AS _{column}_upper",
            )
            self._bounds = Lookup(self._bounds.attach(stats) if step else stats, keys)

    def survivors(self) -> DataFrame:
        """Return the rows that pass every filter step."""
        n_steps = len(self._columns)
        return (
            self._with_steps_passed(n_steps)
            .filter(F.col("passed") == n_steps)
            .select(self._rows.columns)
        )

    def steps(self, label_col: str) -> DataFrame:
        """Summarize each group and step: column name (in `label_col`), quantiles, bounds, and rows in and out."""
        step_structs = (
            f"struct({step} AS step, '{column}' AS {label_col}, {column}_quantiles[0] AS q_low, "
            f"{column}_quantiles[1] AS q_high, _{column}_lower AS lower_bound, _{column}_upper AS upper_bound)"
            for step, column in enumerate(self._columns, start=1)
        )
        counts = (
            self._with_steps_passed(len(self._columns))
            .groupBy(*self._keys, "passed")
            .count()
        )
        exploded_steps = F.expr(f"inline(array({', '.join(step_structs)}))")
        steps = self._bounds.attach(counts).select(
            *self._keys, exploded_steps, "passed", "count"
        )
        return steps.groupBy(*steps.columns[:-2]).agg(
            F.expr("sum(if(passed >= step - 1, count, 0)) AS rows_in"),
            F.expr("sum(if(passed >= step, count, 0)) AS rows_kept"),
        )

    def _with_steps_passed(self, n_steps: int) -> DataFrame:
        """Add `passed`, the number of steps each row passes before its first failure, up to `n_steps`."""
        if not n_steps:
            return self._rows.withColumn("passed", F.lit(0))
        cases = " ".join(
            f"WHEN {_out_of_bounds_sql(column)} THEN {i}"
            for i, column in enumerate(self._columns[:n_steps])
        )
        return self._bounds.attach(self._rows).withColumn(
            "passed", F.expr(f"CASE {cases} ELSE {n_steps} END")
        )


def remove_quantile_outliers(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the rows that pass an exact `QuantileOutlierFilter`, using a single pass for groups that fit in a task."""

    def filter_group(group: pa.Table) -> pa.Table:
        is_inlier = np.ones(group.num_rows, dtype=bool)
        for values in (group[column].to_numpy() for column in columns):
            is_inlier &= ~np.isnan(values)
            if is_inlier.any():
                low, high = np.quantile(values[is_inlier], FENCE_SHARES)
                margin = FENCE_REACH * (high - low)
                is_inlier &= (values >= low - margin - TOLERANCE) & (
                    values <= high + margin + TOLERANCE
                )
        return group.filter(is_inlier)

    def filter_small_groups(small_df: DataFrame) -> DataFrame:
        return (
            repartition_by_keys(small_df, keys)
            .groupBy(*keys)
            .applyInArrow(filter_group, df.schema.toNullable())
        )

    large_groups = (
        df.groupBy(*keys)
        .count()
        .filter(F.col("count") > limit(df.sparkSession, "maxGroupValues"))
    )
    if large_groups.isEmpty():
        return filter_small_groups(df)
    large_keys = Lookup(large_groups.drop("count"), keys)
    large_inliers = QuantileOutlierFilter(
        large_keys.attach(df, "left_semi"), keys, columns
    ).survivors()
    return filter_small_groups(large_keys.attach(df, "left_anti")).unionByName(
        large_inliers
    )


def mask_tails(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    shares: tuple[float, float] = (0.05, 0.95),
) -> DataFrame:
    """Set values outside their group's lower and upper quantiles to null, per column. No rows are dropped."""
    bounds = (
        f"{name}_quantiles[{i}] AS _{name}_{side}"
        for name in columns
        for i, side in enumerate(("lower", "upper"))
    )
    with_bounds = attach(
        df, group_quantiles(df, keys, columns, shares).selectExpr(*keys, *bounds), keys
    )
    masked = (
        (
            f"if({_out_of_bounds_sql(name)}, NULL, {name}) AS {name}"
            if name in columns
            else name
        )
        for name in df.columns
    )
    return with_bounds.selectExpr(*masked)


def sigma_limits(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    label_col: str,
    n_sigma: float = 2.0,
) -> DataFrame:
    """Compute control limits `n_sigma` sample standard deviations from the mean, and count the values beyond each.

    Returns one row per group and column with at least two non-null values. `label_col` holds the column name.
    """
    values = melt(df, keys, columns)
    series_keys = [*keys, "index"]
    avg = mean("value")
    margin = n_sigma * sample_deviation("value")
    limits = values.groupBy(*series_keys).agg(
        F.count("value").alias("n_values"),
        (avg - margin).alias("lower_limit"),
        (avg + margin).alias("upper_limit"),
    )
    limits = Lookup(limits.filter("n_values >= 2"), series_keys)
    is_below = f"value < lower_limit - {TOLERANCE}"
    is_above = f"value > upper_limit + {TOLERANCE}"
    outlier_counts = (
        limits.attach(values)
        .filter(f"{is_below} OR {is_above}")
        .groupBy(*series_keys)
        .agg(
            F.expr(f"count_if({is_below}) AS n_below"),
            F.expr(f"count_if({is_above}) AS n_above"),
        )
    )
    with_counts = join_on(limits.table, outlier_counts, series_keys, "left").fillna(
        0, ["n_below", "n_above"]
    )
    return with_counts.withColumn("index", column_name(columns)).withColumnRenamed(
        "index", label_col
    )


def alarm_bounds(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    multiplier: float = 1.5,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute each group's `upper_bound` as Q3 + `multiplier` * IQR, rounded to a whole number."""
    quartiles = F.col(f"{value_col}_quantiles")
    bound = round_half_even(quartiles[1] + multiplier * (quartiles[1] - quartiles[0]))
    return (
        group_quantiles(df, keys, [value_col], (0.25, 0.75), also)
        .withColumn("upper_bound", bound)
        .drop(quartiles)
    )
