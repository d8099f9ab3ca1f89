"""Exact top-k search by integer inner product.

Queries and candidates are hash-partitioned by id into blocks of bounded size, so duplicate vectors do not cause skew.
Each pair of blocks runs one dual-tree search (see `cover_tree`) that returns k rows per query, and Spark merges the
results. Pruning is effective on clustered or low-dimensional vectors; on unstructured ones, nearly all pairs are
scored.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presswatch.functions.arrow import values
from presswatch.llm.corpus import deduplicate_by_id
from presswatch.llm.cover_tree import NO_SCORE, DualTreeSearch
from presswatch.llm.staging import materialise
from presswatch.operators.ordering import repartition_by_keys

_TILE_KEYS = ("query_block", "candidate_block")


def quantise(embedding: Column, scale: int) -> Column:
    """Quantise each component x to floor(scale * x). Return null if any component is null or non-finite."""
    components = embedding.cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    return F.when(is_finite, F.transform(components, lambda x: F.floor(scale * x)))


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's vectors to a matrix, zero-padded to a common width."""
    columns = [table["vector"].combine_chunks() for table in tables]
    lengths = [column.value_lengths().to_numpy() for column in columns]
    width = max(row_lengths.max() for row_lengths in lengths)
    matrices = [np.zeros((len(column), width), np.int64) for column in columns]
    for matrix, column, row_lengths in zip(matrices, columns, lengths):
        matrix[np.arange(width) < row_lengths[:, None]] = column.flatten().to_numpy()
    return matrices


def search_top_k(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = 8192
) -> DataFrame:
    """Return up to `k` highest-scoring candidates per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need `vec_id` and an integer array `vector`. A query never matches the candidate with the same id, and
    ties go to the smaller id. Rows with a null id, vector or component are dropped, and shorter vectors are
    zero-padded. Scores must fit in 64 bits. `block_rows` controls task size and does not affect the result.
    """

    def prepare_vectors(df: DataFrame) -> tuple[DataFrame, int]:
        vectors = df.select("vec_id", F.col("vector").cast("array<long>"))
        valid_df = deduplicate_by_id(
            materialise(vectors.filter(F.forall("vector", lambda x: x.isNotNull()))),
            "vec_id",
        )
        return valid_df, max(math.ceil(valid_df.count() / block_rows), 1)

    def assign_tiles(
        df: DataFrame, block_col: str, n_blocks: int, other_col: str, n_other: int
    ) -> DataFrame:
        blocks = df.withColumn(
            block_col, F.pmod(F.xxhash64("vec_id"), n_blocks).cast("int")
        )
        return repartition_by_keys(
            blocks.withColumn(
                other_col, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))
            ),
            _TILE_KEYS,
        )

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        if not len(query_table) or not len(candidate_table):
            return pa.table(
                dict.fromkeys(("query_id", "vec_id", "score"), np.zeros(0, np.int64))
            )
        candidate_table = candidate_table.sort_by("vec_id")
        query_ids = values(query_table, "vec_id")
        candidate_ids = values(candidate_table, "vec_id")
        self_indices = np.where(
            np.isin(query_ids, candidate_ids),
            np.searchsorted(candidate_ids, query_ids),
            -1,
        )
        result = DualTreeSearch(
            *_to_padded_matrices(query_table, candidate_table), k, self_indices
        )
        matches = np.nonzero(result.scores != NO_SCORE)
        best_ids = candidate_ids[result.best[matches]]
        return pa.table(
            {
                "query_id": query_ids[matches[0]],
                "vec_id": best_ids,
                "score": result.scores[matches],
            }
        )

    (queries, n_query_blocks), (candidates, n_candidate_blocks) = prepare_vectors(
        queries
    ), prepare_vectors(candidates)
    tiled_queries = assign_tiles(
        queries, "query_block", n_query_blocks, "candidate_block", n_candidate_blocks
    )
    tiled_candidates = assign_tiles(
        candidates, "candidate_block", n_candidate_blocks, "query_block", n_query_blocks
    )
    tiles = tiled_queries.groupBy(*_TILE_KEYS).cogroup(
        tiled_candidates.groupBy(*_TILE_KEYS)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        tiles.applyInArrow(search_tile, "query_id long, vec_id long, score long")
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
    )
