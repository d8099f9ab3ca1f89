"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from presswatch.llm import jaccard, queries, queries_sql
from presswatch.llm.components import connected_components
from presswatch.llm.jaccard import JaccardJoin
from presswatch.llm.token_sets import candidate_pairs, sort_by_global_order
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    query_corpus,
    make_documents,
    generate_text,
)


def mutate_text(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["the", "of", f"new{seed}"])
    return " ".join(words)


def edge_case_texts():
    base = generate_text(0, 120)
    other_base = generate_text(1, 120)
    numbered_words = [f"w{i}" for i in range(400)]
    yield from EDGE_CASE_TEXTS * 2
    yield from (
        "ONE",
        "a b c d",
        "A\tb  c D",
        "a b c d e",
        "É b",
        "é b",
        "x " * 9,
        "x " * 5,
        "x " * 4,
    )
    yield from (mutate_text(base, seed, seed % 6) for seed in range(60))
    yield from (mutate_text(other_base, seed, 1 + seed % 3) for seed in range(100, 140))
    yield from (
        " ".join(numbered_words[start : start + 60])
        for start in random.Random(0).sample(range(0, 150, 5), 30)
    )
    yield from (
        " ".join(numbered_words[300 : 300 + size]) for size in (8, 9, 11, 44, 54, 67)
    )
    yield from (
        f"{generate_text(2, 80)} {generate_text(seed, seed % 25)}"
        for seed in range(200, 240)
    )
    yield from (generate_text(3, 20_000), mutate_text(generate_text(3, 20_000), 0, 300))


def brute_force_similar_pairs(texts, percent):
    word_lists = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in word_lists
    ]
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(range(len(shingle_sets)), 2)
    )
    pairs = (
        (a, b, overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        for a, b, overlap in overlaps
        if overlap
    )
    return shingle_sets, [
        (a, b, overlap, union)
        for a, b, overlap, union in pairs
        if 100 * overlap >= percent * union
    ]


def reference_connected_components(n_nodes, edges):
    roots = list(range(n_nodes))
    for src, dst, *_ in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = [low if root == high else root for root in roots]
    return roots


@pytest.mark.parametrize(
    "join",
    [JaccardJoin(), JaccardJoin(percent=55, orders=2, block_tokens=2000)],
    ids=str,
)
def test_components_match_brute_force(tight, join):
    texts = list(edge_case_texts())
    shingle_sets, edges = brute_force_similar_pairs(texts, join.percent)
    documents = make_documents(
        tight, [*texts, texts[30], texts[31]], doc_id=[*range(len(texts)), 30, None]
    )
    rows = by_id(join.components(documents))
    assert [row["n_shingles"] for row in rows] == list(map(len, shingle_sets))
    assert [row["component_id"] for row in rows] == reference_connected_components(
        len(texts), edges
    )


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    texts = list(edge_case_texts())
    shingle_sets, edges = brute_force_similar_pairs(texts, 80)
    pairs, members = JaccardJoin(block_tokens=3000).pairs(make_documents(spark, texts))
    representatives = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    assert [row["representative"] for row in by_id(members)] == representatives
    assert sorted(pairs.collect()) == [
        edge for edge in edges if {*edge[:2]} <= {*representatives}
    ]


def test_clusters_near_duplicates_without_pairwise_verification(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "verified_pairs", None)
    texts = [
        generate_text(0, 120),
        *(mutate_text(generate_text(0, 120), seed, 2) for seed in range(1500)),
    ]
    assert {
        row["component_id"]
        for row in by_id(JaccardJoin().components(make_documents(spark, texts)))
    } == {0}


def test_each_additional_token_order_prunes_more_candidates():
    rng = np.random.default_rng(0)
    token_sets = [rng.choice(120, 40, replace=False) for _ in range(80)]
    frequencies = np.bincount(np.concatenate(token_sets))

    def count_candidates(n_orders):
        prefixes = [
            [
                sort_by_global_order(tokens, frequencies[tokens], order)[:9]
                for order in range(n_orders)
            ]
            for tokens in token_sets
        ]
        block = pa.table({"doc_id": range(80), "size": [40] * 80, "prefixes": prefixes})
        return candidate_pairs(block, block, 80).sum()

    assert count_candidates(1) > count_candidates(2) > count_candidates(3)


def test_long_chain_and_star_form_two_components(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (500, 500),
    ]
    actual = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert actual == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 400), 999], 100
    )


def test_empty_input_has_no_components(spark):
    assert by_id(JaccardJoin().components(make_documents(spark, []))) == []


def test_near_duplicate_groups_match_sql_on_sample_data(plain):
    expected = query_corpus(plain.folder, queries_sql.NEAR_DUPLICATE_GROUPS)
    assert_same_rows(
        queries.near_duplicate_groups(plain.spark, plain.folder),
        expected,
        check_types=True,
    )
