"""Split time series into sliding windows, and aggregate window predictions back into series.

Both operations partition a series into blocks of consecutive positions. A row is replicated to an adjacent block only
if a window crosses the boundary, so long series are spread over many tasks without shuffling each row once per window.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswatch.functions.arrow import (
    extend_schema,
    column_to_numpy,
    repeat_first_row,
    values,
    with_columns,
)
from presswatch.operators.joins import join_on
from presswatch.operators.ordering import (
    explode_range,
    repartition_by_keys,
    find_consecutive_runs,
)
from presswatch.session import limit

WINDOW_SIZE = 100


def rolling_windows(
    numbered_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    index_col: str,
    size: int = WINDOW_SIZE,
    target_size: int = 1,
    step: int = 1,
    skip_missing: bool = False,
) -> DataFrame:
    """Split each series into sliding windows of `size` values, each followed by `target_size` targets.

    `numbered_df` is the output of `number_rows`; `value_col` may be an array column for multiple features. Returns
    `window_start`, `inputs`, `targets`, and the `index_col` of the first input and first target as `start_index` and
    `target_index`. With `skip_missing`, no window contains a null, and the stride restarts after each null.
    """
    span = size + target_size
    block_size = max(limit(numbered_df.sparkSession, "blockRows"), span)
    block_keys = ["block", *keys]
    block_ids = F.expr(
        f"sequence(greatest(position - {span - 1}, 0) div {block_size}, position div {block_size})"
    )
    point = F.struct(
        "position", F.col(value_col).alias("value"), F.col(index_col).alias("index")
    )
    blocks = (
        repartition_by_keys(
            numbered_df.select(
                *keys, point.alias("point"), F.explode(block_ids).alias("block")
            ),
            block_keys,
        )
        .groupBy(*block_keys)
        .agg(F.sort_array(F.collect_list("point")).alias("points"))
        .selectExpr(
            *block_keys,
            f"block * {block_size} AS origin",
            "points.value AS values",
            "points.index AS indexes",
        )
    )

    if skip_missing:
        non_null_runs = find_consecutive_runs(
            numbered_df, keys, F.col(value_col).isNotNull()
        ).filter(f"length >= {span}")
        strides = explode_range(
            non_null_runs,
            [*keys, "first"],
            f"((length - {span}) div {step} + 1)",
            "stride",
        )
        window_starts = (
            strides.selectExpr(*keys, f"first + stride * {step} AS start")
            .groupBy(F.expr(f"start div {block_size} AS block"), *keys)
            .agg(F.collect_list("start").alias("starts"))
        )
        blocks = join_on(blocks, window_starts, block_keys)
    else:
        candidate_starts = f"sequence(origin, origin + size(values) - {span})"
        blocks = blocks.filter(f"size(values) >= {span}")
        blocks = blocks.withColumn(
            "starts", F.expr(f"filter({candidate_starts}, start -> start % {step} = 0)")
        )

    offset = "int(window_start - origin)"
    return blocks.withColumn("window_start", F.explode("starts")).selectExpr(
        *keys,
        "window_start",
        f"indexes[{offset}] AS start_index",
        f"get(indexes, {offset} + {size}) AS target_index",
        f"slice(values, {offset} + 1, {size}) AS inputs",
        f"slice(values, {offset} + {size + 1}, {target_size}) AS targets",
    )


def unroll_windows(
    windows: DataFrame,
    keys: Sequence[str],
    predictions_col: str,
    size: int = WINDOW_SIZE,
    trim_start: bool = True,
) -> DataFrame:
    """Return the median and count of the predictions for each `position`.

    Element j of the `predictions_col` array predicts position `window_start + j`. Arrays must be complete, and a series
    must have at most one window per start. `trim_start` drops the first `size - 1` positions, which few windows cover.
    """
    block_size = max(limit(windows.sparkSession, "blockRows"), size)

    def aggregate_block(table: pa.Table) -> pa.Table:
        block_start = table["block"][0].as_py() * block_size
        lags = np.arange(size)
        predictions = np.full((block_size + 2 * size, size), np.nan)
        predictions[
            values(table, "window_start")[:, None] - block_start + size + lags, lags
        ] = column_to_numpy(table, predictions_col)
        predictions = np.sort(predictions[size:-size], axis=1)
        counts = size - np.isnan(predictions).sum(axis=1, dtype=np.int32)
        offsets = np.flatnonzero(counts)
        medians = (
            predictions[offsets, (counts[offsets] - 1) // 2]
            + predictions[offsets, counts[offsets] // 2]
        ) / 2
        key_table = repeat_first_row(table, keys, len(offsets))
        return with_columns(
            key_table,
            position=block_start + offsets,
            n_predictions=counts[offsets],
            prediction=medians,
        )

    block_ids = F.expr(
        f"sequence(window_start div {block_size}, (window_start + {size - 1}) div {block_size})"
    )
    replicated_windows = windows.select(
        *keys, "window_start", predictions_col, F.explode(block_ids).alias("block")
    )
    schema = extend_schema(
        windows.select(*keys), "position bigint, n_predictions int, prediction double"
    )
    aggregated = (
        repartition_by_keys(replicated_windows, ["block", *keys])
        .groupBy("block", *keys)
        .applyInArrow(aggregate_block, schema)
    )
    return (
        aggregated.filter(F.col("position") >= size - 1) if trim_start else aggregated
    )
