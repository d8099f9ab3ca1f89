"""Row numbers, running totals and consecutive runs within ordered groups of any size.

A window partitioned by group would sort a skewed group in a single task. Instead, rows are range-partitioned on the
group keys and sort columns together, splitting each group into balanced *segments* regardless of its values. The
window over a group then processes only one summary row per segment, and a group has at most one segment per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presswatch.operators.joins import attach
from presswatch.sources.scratch import materialize


def _shuffle_partitions(spark: SparkSession) -> int:
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def choose_num_partitions(spark: SparkSession, n_groups: int, per_core: int = 2) -> int:
    """Choose the partition count for a frequently repeated step over groups of bounded size.

    Every task, even an empty one, sends about 10 kB of metrics to the driver, so each core gets at most `per_core`.
    """
    return max(
        1,
        min(
            n_groups,
            per_core * spark.sparkContext.defaultParallelism,
            _shuffle_partitions(spark),
        ),
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], n_partitions: int | None = None
) -> DataFrame:
    """Repartition by `keys` with an explicit partition count, so AQE does not coalesce compute-heavy work."""
    return df.repartition(n_partitions or _shuffle_partitions(df.sparkSession), *keys)


def repartition_round_robin(
    df: DataFrame,
    keys: Sequence[str],
    index_col: str,
    output_col: str,
    n_partitions: int,
) -> DataFrame:
    """Distribute each group across partitions round-robin by `index_col`, adding the partition id as `output_col`."""
    partition_id = (
        F.pmod(F.xxhash64(*keys), F.lit(n_partitions)) + F.col(index_col)
    ) % n_partitions
    return df.withColumn(output_col, partition_id.cast("int")).repartitionById(
        n_partitions, output_col
    )


def explode_range(
    df: DataFrame,
    keys: Sequence[str],
    count: str,
    output_col: str,
    chunk: int = 4096,
    n_partitions: int | None = None,
) -> DataFrame:
    """Repeat each row `count` times, numbered from 0 in `output_col`. Long ranges are split across tasks."""
    starts = F.expr(f"explode(sequence(0L, {count} - 1, {chunk}))")
    chunks = repartition_by_keys(
        df.filter(f"{count} > 0").withColumn("_start", starts),
        [*keys, "_start"],
        n_partitions,
    )
    indices = F.expr(f"explode(sequence(_start, least(_start + {chunk}, {count}) - 1))")
    return chunks.withColumn(output_col, indices).drop("_start")


def _assign_segments(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add `segment` and a consecutive `_serial` within it. Materialized, as each evaluation resamples range bounds."""
    ordered = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    return materialize(
        ordered.withColumns(
            {
                "segment": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based `position` in its group, the `group_size` and its `segment`.

    The `order_by` columns must uniquely identify a row within its group.
    """
    segmented = _assign_segments(df, keys, order_by)
    group_window = Window.partitionBy(*keys)
    rows_before = F.sum("_size").over(group_window.orderBy("segment")) - F.col("_size")
    offsets = (
        segmented.groupBy(*keys, "segment")
        .agg(F.count("*").alias("_size"), F.min("_serial").alias("first_serial"))
        .select(
            *keys,
            "segment",
            (rows_before - F.col("first_serial")).alias("_offset"),
            F.sum("_size").over(group_window).alias("group_size"),
        )
    )
    joined = attach(segmented, offsets, [*keys, "segment"])
    return joined.withColumn("position", F.col("_serial") + F.col("_offset")).drop(
        "_serial", "_offset"
    )


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of `value_col` within each group, including the current row."""
    segmented = _assign_segments(df, keys, order_by)
    prior_total = F.sum("total").over(
        Window.partitionBy(*keys).orderBy("segment")
    ) - F.col("total")
    totals = segmented.groupBy(*keys, "segment").agg(F.sum(value_col).alias("total"))
    joined = attach(
        segmented,
        totals.select(*keys, "segment", prior_total.alias("_carry")),
        [*keys, "segment"],
    )
    segment_cumsum = F.sum(value_col).over(
        Window.partitionBy(*keys, "segment").orderBy("_serial")
    )
    return joined.withColumn(output_col, segment_cumsum + F.col("_carry")).drop(
        "segment", "_serial", "_carry"
    )


def find_consecutive_runs(
    numbered_df: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    """Return the `first` position and `length` of each maximal run of rows matching `condition` (gaps and islands).

    `numbered_df` must come from `number_rows`. Runs are found per segment; only a segment's first and last runs can
    cross a segment boundary, so only those are compared across the group.
    """
    segment_window = Window.partitionBy(*keys, "segment")
    segment_runs = (
        numbered_df.filter(condition)
        .withColumn(
            "skipped",
            F.col("position") - F.row_number().over(segment_window.orderBy("position")),
        )
        .groupBy(*keys, "segment", "skipped")
        .agg(F.min("position").alias("first"), F.count("*").alias("length"))
    )
    start = F.col("first")
    interior_id = F.when(
        (start > F.min(start).over(segment_window))
        & (start < F.max(start).over(segment_window)),
        start,
    )
    cumulative_length = F.sum("length").over(
        Window.partitionBy(*keys, "inner").orderBy(start)
    )
    return (
        segment_runs.withColumn("inner", interior_id)
        .withColumn("skipped", start + F.col("length") - cumulative_length)
        .groupBy(*keys, "inner", "skipped")
        .agg(F.min(start).alias("first"), F.sum("length").alias("length"))
        .drop("inner", "skipped")
    )
