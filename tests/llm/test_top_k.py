"""Test dual-tree top-k search against brute-force pairwise scoring."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from presswatch.llm import queries, queries_sql
from presswatch.llm.cover_tree import CoverTree, DualTreeSearch
from presswatch.llm.top_k import quantise, search_top_k
from tests.compare import assert_same_rows
from tests.llm.corpora import query_corpus


def make_clustered_points(n_points, n_dims):
    rng = np.random.default_rng(0)
    return rng.integers(-1000, 1000, (40, n_dims))[
        rng.integers(0, 40, n_points)
    ] + rng.integers(-20, 20, (n_points, n_dims))


POINT_SETS = {
    "clustered": make_clustered_points(1500, 24),
    "uniform": np.random.default_rng(1).integers(-99, 99, (700, 64)),
    "many ties": np.random.default_rng(2).integers(-1, 2, (900, 3)),
    "all equal": np.full((100, 4), 7),
    "beyond doubles": (1 << 30) + np.random.default_rng(3).integers(0, 3, (200, 4)),
    "of every scale": np.array([[(-2) ** (i % 30), i] for i in range(300)]),
}


@pytest.mark.parametrize("points", POINT_SETS.values(), ids=POINT_SETS)
def test_dual_tree_search_matches_brute_force(points):
    query_indices = np.arange(0, len(points), 3)
    scores = points[query_indices] @ points.T
    scores[np.arange(len(query_indices)), query_indices] = scores.min() - 1
    expected_indices = np.argsort(-scores, axis=1, kind="stable")[:, :5]
    result = DualTreeSearch(points[query_indices], points, 5, query_indices)
    np.testing.assert_array_equal(result.best, expected_indices)
    np.testing.assert_array_equal(
        result.scores, np.take_along_axis(scores, expected_indices, axis=1)
    )


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree(make_clustered_points(800, 6))
    for node in np.flatnonzero(tree.child_count)[:, None]:
        children = tree.children(node)
        assert sorted(tree.members(children)) == sorted(tree.members(node))
        assert (tree.centres[children[0]] == tree.centres[node]).all()
        max_distance = np.linalg.norm(
            tree.points[tree.members(node)] - tree.centres[node], axis=1
        ).max()
        assert max_distance == pytest.approx(tree.radius[node[0]])
        child_distances = np.linalg.norm(
            tree.centres[children][:, None] - tree.centres[children], axis=2
        )
        assert (
            child_distances[np.triu_indices(len(children), 1)].min()
            > tree.radius[children].max()
        )


def test_prunes_most_pairs_on_clustered_data():
    points = make_clustered_points(8000, 32)
    assert (
        DualTreeSearch(points[:1000], points, 5, np.arange(1000)).scored_pairs
        < 0.15 * 1000 * 8000
    )


def test_search_with_small_blocks_matches_sql(plain, tight):
    expected = query_corpus(plain.folder, queries_sql.NEAREST_EMBEDDINGS)
    assert_same_rows(
        queries.nearest_embeddings(plain.spark, plain.folder),
        expected,
        check_types=True,
    )
    embeddings_df = tight.read.parquet(f"{plain.folder}/embeddings.parquet")
    vectors_df = embeddings_df.withColumn("vector", quantise(F.col("embedding"), 256))
    assert_same_rows(
        search_top_k(vectors_df.filter("vec_id % 50 = 0"), vectors_df, 5, block_rows=7),
        expected,
    )


def test_skips_invalid_vectors_and_pads_short_vectors(spark):
    invalid_rows = [
        (3, None),
        (4, [1.0, None]),
        (5, [math.nan, 1.0]),
        (6, [-math.inf]),
        (None, [1.0, 1.0]),
    ]
    rows = [
        (0, [1.0, -0.4]),
        (0, [1.0, -0.4]),
        (1, [2.0]),
        (2, []),
        (7, [2.0, 0.0, 9.0]),
        *invalid_rows,
    ]
    embeddings_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<float>"
    ).withColumn("score", F.lit("x"))
    vectors_df = embeddings_df.withColumn("vector", quantise(F.col("embedding"), 2))
    result_df = search_top_k(vectors_df.filter("vec_id IN (0, 5)"), vectors_df, 5)
    assert sorted(result_df.collect()) == [(0, 1, 1, 8), (0, 2, 7, 8), (0, 3, 2, 0)]
    assert search_top_k(vectors_df, vectors_df.limit(0), 5).collect() == []
