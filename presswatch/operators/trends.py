"""Continuous piecewise-linear trend fitting for many series at once.

A trend is defined by its levels at equally spaced knots. Spark aggregates the normal equations per series and segment,
reducing a series of any length to a small linear system that is solved in Python. Only slope changes are penalised,
so a trend never fits worse than the least-squares line.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswatch.functions.aggregates import mean
from presswatch.functions.arrow import extend_schema, column_to_numpy, with_columns
from presswatch.operators.joins import Lookup, join_on

N_SEGMENTS = 25
SMOOTHING_PENALTY = 0.1

# A point's contribution to its segment's normal equations. `near` and `far` are the left and right knot weights.
_NORMAL_EQUATION_TERMS = (
    "near * near",
    "near * far",
    "far * far",
    "near * residual",
    "far * residual",
)


def _solve_knot_levels(sums: np.ndarray, smoothing_penalty: float) -> np.ndarray:
    """Solve for the knot levels of a batch of series. `sums` is indexed by series, segment and `_NORMAL_EQUATION_TERMS`."""
    n_series, n_segments, _ = sums.shape
    left = np.arange(n_segments)
    right = np.arange(1, n_segments + 1)
    gram = np.zeros((n_series, n_segments + 1, n_segments + 1))
    rhs = np.zeros((n_series, n_segments + 1))
    gram[:, left, left] += sums[..., 0]
    gram[:, left, right] = gram[:, right, left] = sums[..., 1]
    gram[:, right, right] += sums[..., 2]
    rhs[:, left] += sums[..., 3]
    rhs[:, right] += sums[..., 4]

    second_diff = np.diff(np.eye(n_segments + 1), n=2, axis=0)
    n_points = gram.sum(axis=(1, 2), keepdims=True)
    return np.linalg.solve(
        gram + smoothing_penalty * n_points * (second_diff.T @ second_diff),
        rhs[..., None],
    )[..., 0]


def fit_trends(
    points: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    n_segments: int = N_SEGMENTS,
    smoothing_penalty: float = SMOOTHING_PENALTY,
) -> DataFrame:
    """Fit a trend to each series with values at two or more timestamps, for use with `evaluate_trend`.

    `last_time` is the timestamp of the series' last non-null value.
    """
    points = points.filter(F.col(value_col).isNotNull()).withColumn(
        "micros", F.unix_micros(time_col)
    )
    series_stats = points.groupBy(*keys).agg(
        F.min("micros").alias("origin"),
        F.expr("max(micros) - min(micros) AS span"),
        F.max(time_col).alias("last_time"),
        mean(value_col).alias("mean_level"),
        F.expr(
            f"try_divide(pow(covar_pop({value_col}, micros), 2), var_pop({value_col}) * var_pop(micros)) AS straightness"
        ),
    )
    series_stats = Lookup(series_stats.filter("span > 0"), keys)

    scaled_time = f"(micros - origin) / span * {n_segments}"
    segment_sums = (
        series_stats.attach(points)
        .withColumn(
            "piece", F.expr(f"int(least(floor({scaled_time}), {n_segments - 1}))")
        )
        .withColumns(
            {
                "far": F.expr(f"{scaled_time} - piece"),
                "residual": F.col(value_col) - F.col("mean_level"),
            }
        )
        .withColumn("near", 1 - F.col("far"))
        .groupBy(*keys, "piece")
        .agg(
            F.array(*(F.expr(f"sum({term})") for term in _NORMAL_EQUATION_TERMS)).alias(
                "sums"
            )
        )
        .groupBy(*keys)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("piece", "sums"))).alias("sums")
        )
        .withColumn(
            "sums",
            F.expr(
                f"transform(sequence(0, {n_segments - 1}), i -> nvl(sums[i], array_repeat(0D, {len(_NORMAL_EQUATION_TERMS)})))"
            ),
        )
    )

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(pa.table, batches):
            levels = _solve_knot_levels(
                column_to_numpy(table, "sums"), smoothing_penalty
            )
            yield from with_columns(
                table.drop_columns("sums"), levels=levels
            ).to_batches()

    return join_on(
        series_stats.table,
        segment_sums.mapInArrow(
            solve, extend_schema(segment_sums.drop("sums"), "levels array<double>")
        ),
        keys,
    )


def evaluate_trend(time_col: str) -> Column:
    """Evaluate the trend at `time_col` for rows joined with the output of `fit_trends`.

    Past the last observation, the final slope is damped by the R-squared of a linear fit to the series. A steady drift
    is therefore extrapolated, while a fluctuation at the end of one day is not projected across the whole next day.
    """
    n_segments = "(size(levels) - 1)"
    scaled_time = f"(unix_micros({time_col}) - origin) / span * {n_segments}"
    segment = f"int(greatest(least(floor({scaled_time}), {n_segments} - 1), 0))"
    horizon = f"greatest({scaled_time} - {n_segments}, 0)"
    damped_offset = (
        f"{scaled_time} - {segment} - (1 - least(nvl(straightness, 0), 1)) * {horizon}"
    )
    return F.expr(
        f"mean_level + levels[{segment}] + (levels[{segment} + 1] - levels[{segment}]) * ({damped_offset})"
    )
