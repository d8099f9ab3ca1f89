"""Covariance scores, which measure how strongly a shot's reconstruction errors align with those of its group.

With centered errors e and their sample covariance C, the score of row i is the mean of |e(i)' C e(j)| over all rows j.
Substituting v = C^(1/2) e turns each term into |v(i) . v(j)|. For vectors that all lie on one side of the hyperplane
normal to v(i), the terms sum to |v(i) . sum of the vectors|. Both the exact and approximate methods use this to
aggregate vectors with similar directions into a single vector.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswatch.functions.aggregates import TOLERANCE
from presswatch.functions.arrow import extend_schema, column_to_numpy, with_columns
from presswatch.functions.vectors import dot, sum_over
from presswatch.operators.joins import attach
from presswatch.operators.moments import PrincipalAxes
from presswatch.operators.ordering import repartition_by_keys
from presswatch.operators.shards import Shards
from presswatch.operators.tiles import TileTree, leaves_of
from presswatch.session import limit
from presswatch.sources.scratch import materialize

_PRODUCTS_PER_STEP = 1 << 16
_LEAF_ROWS = 128
# Scores scale with the fourth power of the errors, so this corresponds to rounding noise of 1e-12 in the errors.
_NOISE_FLOOR = 1e-48


def _with_vectors(
    df: DataFrame, keys: Sequence[str], error_col: str, size: int
) -> DataFrame:
    """Add `vector`, scaled so group sums give means. The sign is arbitrary, so `vector[0]` is made non-negative."""
    rotated = PrincipalAxes(df, keys, error_col, size).transform(df, size)
    exprs = (
        f"if(coordinates[0] < 0, -1, 1) * coordinates[{i}] * sqrt(variances[{i}] / n_rows)"
        for i in range(size)
    )
    return rotated.selectExpr(*df.columns, f"array({', '.join(exprs)}) AS vector")


def _absolute_sums(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    batch_size = max(1, _PRODUCTS_PER_STEP // len(vectors))
    transposed = np.ascontiguousarray(vectors.T)
    batches = (
        queries[start : start + batch_size]
        for start in range(0, len(queries), batch_size)
    )
    return np.concatenate([np.abs(batch @ transposed).sum(axis=1) for batch in batches])


def _tile_sums(queries: np.ndarray, tile: pa.Table) -> np.ndarray:
    """Sum each query's absolute dot products over a tile, row by row only in leaves that its hyperplane intersects."""
    vectors = column_to_numpy(tile, "vector")
    directions = column_to_numpy(tile, "direction")
    abs_queries = np.abs(queries)
    total = np.zeros(len(queries))
    for leaf in leaves_of(directions, _LEAF_ROWS):
        low = directions[leaf].min(axis=0)
        high = directions[leaf].max(axis=0)
        sums = np.abs(queries @ vectors[leaf].sum(axis=0))
        if (
            intersects := np.abs(queries @ (high + low)) < abs_queries @ (high - low)
        ).any():
            sums[intersects] = _absolute_sums(queries[intersects], vectors[leaf])
        total += sums
    return total


def covariance_scores(
    df: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    error_col: str,
    size: int,
) -> DataFrame:
    """Compute the exact `covariance_score` per combination of `keys` and `id_cols`. Scans `df` more than once.

    Rows are tiled by direction. A node whose bounding box does not intersect the hyperplane contributes a single dot
    product; only the few intersected leaves are summed row by row.
    """
    row_key = [*id_cols, *keys]
    norm = F.sqrt(dot("vector", "vector", size))
    vectors = _with_vectors(
        df.select(*row_key, error_col), keys, error_col, size
    ).withColumn("length", norm)
    direction = F.expr("transform(vector, x -> if(length > 0, x / length, 0))")
    directions = vectors.select(*row_key, "vector", direction.alias("direction"))
    tree = TileTree(directions, keys, id_cols, "direction", size, summed="vector")
    schema = extend_schema(df.select(*row_key), "part double")

    def sum_tile(queries: pa.Table, tile: pa.Table) -> pa.Table:
        return with_columns(
            queries.select(row_key),
            part=_tile_sums(
                column_to_numpy(queries, "vector"), tile.sort_by("_ticket")
            ),
        )

    if not tree.depth:
        sums = (
            repartition_by_keys(tree.points, keys)
            .groupBy(*keys)
            .applyInArrow(lambda tile: sum_tile(tile, tile), schema)
        )
        return sums.withColumnRenamed("part", "covariance_score")
    offset = sum_over("vector[{i}] * (high[{i}] + low[{i}])", size)
    extent = sum_over("abs(vector[{i}]) * (high[{i}] - low[{i}])", size)
    intersected, pruned = tree.descend(
        tree.points.drop("direction"), F.abs(offset) < extent
    )
    pruned_sums = pruned.select(
        *row_key, F.abs(dot("vector", "total", size)).alias("part")
    )
    partial_sums = tree.visit(intersected, sum_tile, schema).unionByName(pruned_sums)
    return partial_sums.groupBy(*row_key).agg(F.sum("part").alias("covariance_score"))


def estimate_covariance_scores(
    df: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    error_col: str,
    size: int,
    resolution: int = 4,
) -> DataFrame:
    """Add an approximate `covariance_score` in linear time. Scans `df` more than once.

    All vectors are summed into a fixed grid of at most `size * (2 * resolution + 1) ** (size - 1)` directions. Only
    cells that intersect a row's hyperplane are underestimated, and their terms are small anyway. Every row is
    included, so rare, extreme errors that sampling would miss keep their full weight.
    """
    vectors = _with_vectors(df, keys, error_col, size)
    pivot = F.expr(
        "if(array_max(vector) >= -array_min(vector), array_max(vector), array_min(vector))"
    )
    # The square root makes the grid finest along the principal axes, where directions are concentrated.
    cell = f"transform(vector, x -> floor({resolution} * sign(x / pivot) * sqrt(abs(x / pivot))))"
    total = F.array(*(F.expr(f"sum(vector[{i}] * sign(pivot))") for i in range(size)))
    cell_totals = (
        vectors.withColumn("pivot", pivot)
        .groupBy(*keys, F.expr(f"if(pivot = 0, NULL, {cell}) AS cell"))
        .agg(total.alias("total"))
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("total")).alias("totals"))
    )
    input_cols = df.columns

    def score_shard(shard: pa.Table, group: pa.Table) -> pa.Table:
        scores = _absolute_sums(
            column_to_numpy(shard, "vector"), column_to_numpy(group, "totals")[0]
        )
        return with_columns(shard.select(input_cols), covariance_score=scores)

    shards = Shards(vectors, keys, id_cols, limit(df.sparkSession, "scoringShardRows"))
    return shards.apply(
        cell_totals, score_shard, extend_schema(df, "covariance_score double")
    )


def normalise_scores(
    df: DataFrame, keys: Sequence[str], score_col: str = "covariance_score"
) -> DataFrame:
    """Add `score_standard` (absolute z-score) and `score_minmax` per group; both are 0 if the score is constant."""
    df = materialize(df)
    stats = df.groupBy(*keys).agg(
        F.struct(
            F.min(score_col).alias("low"),
            F.max(score_col).alias("high"),
            F.avg(score_col).alias("mean"),
            F.stddev_pop(score_col).alias("std"),
        ).alias("_s")
    )
    has_variance = f"_s.high - _s.low > {TOLERANCE} * _s.high + {_NOISE_FLOOR}"
    score_exprs = {
        "score_standard": F.expr(
            f"if({has_variance}, abs({score_col} - _s.mean) / _s.std, 0)"
        ),
        "score_minmax": F.expr(
            f"if({has_variance}, ({score_col} - _s.low) / (_s.high - _s.low), 0)"
        ),
    }
    return attach(df, stats, keys).withColumns(score_exprs).drop("_s")
