"""Tests that budget fitting matches an exhaustive search and that source mixes meet their targets."""

from itertools import product

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from presswatch.llm import queries
from presswatch.llm.mixing import fit_budget, mix_sources
from tests.llm.corpora import EDGE_CASE_TEXTS, by_id, make_documents, split_words


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 5), max_size=4),
    st.integers(0, 400),
)
def test_fit_budget_finds_closest_subset_sum(counts_by_length, budget):
    lengths = np.array(list(counts_by_length), np.int64)
    counts = np.array(list(counts_by_length.values()), np.int64)
    subset_sums = (
        int(lengths @ np.array(choice))
        for choice in product(*(range(count + 1) for count in counts))
    )
    selected_counts = fit_budget(lengths, counts, budget)
    assert ((selected_counts >= 0) & (selected_counts <= counts)).all()
    assert lengths @ selected_counts == min(
        subset_sums, key=lambda total: (abs(total - budget), total)
    )


def test_large_budget_is_met_exactly_without_length_bias():
    lengths = np.arange(1, 20_000)
    counts = 10**10 // lengths
    budget = int(lengths @ counts) // 3
    selected_counts = fit_budget(lengths, counts, budget)
    assert lengths @ selected_counts == budget
    np.testing.assert_allclose(selected_counts / counts, 1 / 3, rtol=1e-3)


def redistributed_targets(sizes):
    weights = np.resize([3.0, 1.0, 2.0], len(sizes))
    targets = np.zeros(len(sizes))
    for _ in sizes:
        uncapped_weights = weights * (targets < 2 * sizes)
        remaining_budget = 1.5 * sizes.sum() - targets.sum()
        targets = np.minimum(
            targets + remaining_budget * uncapped_weights / uncapped_weights.sum(),
            2 * sizes,
        )
    return targets


def test_production_mix_meets_redistributed_targets_and_is_deterministic(spark, tight):
    rng = np.random.default_rng(0)
    source_names = ["", "Z", "a", "hot", "é", "￿", "😀", None]
    sources = [
        *rng.choice(source_names, 600, p=[0.02, 0.1, 0.05, 0.5, 0.1, 0.03, 0.15, 0.05]),
        *["a"] * 9,
        "wordless",
    ]
    texts = [
        *("w " * size for size in rng.choice([7, 7, 7, 1, 12, 30, 55], 600)),
        *EDGE_CASE_TEXTS,
        "w " * 900,
        None,
    ]
    columns = {
        "source": [*sources, sources[0], "a"],
        "doc_id": [*range(len(texts)), 0, None],
    }
    rows = by_id(
        queries.plan_mix(make_documents(spark, [*texts, texts[0], "lost"], **columns))
    )
    assert rows == by_id(
        queries.plan_mix(make_documents(tight, texts, source=sources).repartition(3))
    )

    mix = pd.DataFrame(rows)
    assert mix["size"].tolist() == [len(split_words(text)) for text in texts]
    assert (
        mix.copies.between(0, 2).all() and (mix.taken == mix.copies * mix["size"]).all()
    )
    totals = mix.groupby("source", dropna=False).agg(
        {"size": "sum", "taken": "sum", "target": "max"}
    )
    np.testing.assert_allclose(
        totals.target, redistributed_targets(totals["size"].to_numpy())
    )
    np.testing.assert_allclose(totals.taken, totals.target, atol=1)


def test_sampling_depends_on_seed_and_excludes_unweighted_sources(spark):
    documents = make_documents(spark, ["w w"] * 100, source=["in"] * 80 + ["out"] * 20)
    weights = spark.createDataFrame([("in", 1.0)], "source string, weight double")
    first, second = (
        [
            row["copies"]
            for row in by_id(mix_sources(documents, weights, 0.4, seed=seed))
        ]
        for seed in (1, 2)
    )
    assert first != second and sum(first) == sum(first[:80]) == sum(second) == 40


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no words"])
def test_mix_handles_empty_input(spark, texts):
    rows = by_id(
        queries.plan_mix(make_documents(spark, texts, source=[None] * len(texts)))
    )
    assert [(row["target"], row["taken"]) for row in rows] == [(0, 0)] * len(texts)
