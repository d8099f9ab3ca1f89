"""Mix sources by target weight, meeting each source's word budget with a subset sum over document lengths.

Each source is repeated in full as many times as its target allows. To fill the remainder, a bounded knapsack over the
document length histogram decides how many documents of each length to take, and a seeded ordering selects them. A
source of n words has at most sqrt(2n) + 1 distinct lengths, so its single planning task stays small even under skew.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswatch.functions.arrow import extend_schema, values, with_columns
from presswatch.llm.corpus import deduplicate_by_id, text_or_empty, split_words
from presswatch.operators.joins import join_on
from presswatch.operators.ordering import number_rows
from presswatch.sources.scratch import materialize

# Word budget reserved for the knapsack solver. Any excess is first allocated proportionally across all lengths.
KNAPSACK_WORDS = 1 << 16


def cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `pattern`, ordering sources by code point with nulls last."""
    sources = (
        documents.select(F.col("source").cast("string"))
        .distinct()
        .withColumn("unnamed", F.isnull("source"))
    )
    ranked = number_rows(sources, [], ["unnamed", "source"])
    weight = F.get(
        F.lit([float(value) for value in pattern]),
        (F.col("position") % len(pattern)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


def _allocate_word_budget(
    sources: DataFrame, total_share: float, max_repeats: int
) -> DataFrame:
    """Allocate the word budget by weight, iteratively capping sources and redistributing the excess."""
    weight = F.col("weight")
    cap = max_repeats * F.col("source_size")
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (cap <= words_per_weight * weight)
        num_capped, remaining, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            total_share * F.sum("source_size")
            - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(cap.cast("double"), words_per_weight * weight)
            )
        words_per_weight = remaining / uncapped_weight
        prev_num_capped = num_capped


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Allocate the same fraction of documents at each length, rounding so that no further document fits the budget."""
    fractional_counts = counts * (budget / (lengths @ counts))
    allocation = np.floor(fractional_counts).astype(np.int64)
    remaining = budget - int(lengths @ allocation)
    by_remainder = np.argsort(allocation - fractional_counts, kind="stable")
    for max_increment in (1, budget):
        for index in by_remainder:
            increment = max(
                min(
                    max_increment,
                    counts[index] - allocation[index],
                    remaining // lengths[index],
                ),
                0,
            )
            allocation[index] += increment
            remaining -= increment * lengths[index]
    return allocation


def _binary_split(count: int) -> Iterator[int]:
    """Yield sizes 1, 2, 4, ... and a remainder, whose subset sums cover every integer from 0 to `count`."""
    size = 1
    while count > 0:
        yield min(size, count)
        count, size = count - size, 2 * size


def _knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return the per-length document counts whose word total is closest to `budget`. Ties go to the lower total."""
    capacity = 2 * budget
    max_counts = np.minimum(counts, capacity // lengths)
    order = np.random.default_rng(seed).permutation(len(lengths))
    items = [
        (index, size) for index in order for size in _binary_split(max_counts[index])
    ]
    reachable = np.zeros(capacity + 1, bool)
    last_item = np.zeros(capacity + 1, np.int32)
    reachable[0] = True
    for item_id, (index, size) in enumerate(items):
        if reachable[budget]:
            break
        item_words = size * lengths[index]
        new_sums = (
            np.flatnonzero(reachable[:-item_words] & ~reachable[item_words:])
            + item_words
        )
        reachable[new_sums], last_item[new_sums] = True, item_id

    sums = np.flatnonzero(reachable)
    remaining = sums[np.argmin(np.abs(sums - budget))]
    allocation = np.zeros_like(counts)
    while remaining:
        index, size = items[last_item[remaining]]
        allocation[index] += size
        remaining -= size * lengths[index]
    return allocation


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each positive length to select, up to `counts`, to total about `budget` words."""
    initial = (
        _allocate_proportionally(lengths, counts, budget - KNAPSACK_WORDS)
        if budget > KNAPSACK_WORDS
        else np.zeros_like(counts)
    )
    return initial + _knapsack(
        lengths, counts - initial, budget - int(lengths @ initial), seed
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_repeats: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Compute how many `copies` of each document, from 0 to `max_repeats`, to include in the mix.

    The total budget is `total_share` times the corpus word count. `weights` maps each `source` to a `weight`. Sources
    without a positive weight get no budget, and null is treated as a regular source. Each target is capped at
    `max_repeats` times the source size, and the excess is redistributed to the other sources by weight.

    Returns `doc_id`, `source`, `size` (in words), `source_size`, `target`, `copies` and `taken` (words contributed).
    A text without words has size 0 and is only included in full passes over its source. Documents of equal length are
    selected by a hash of `seed` and `doc_id`, so results are deterministic.
    """
    size = F.size(split_words(text_or_empty())).cast("long").alias("size")
    doc_sizes = deduplicate_by_id(
        materialize(documents.select("doc_id", F.col("source").cast("string"), size))
    )
    histogram = materialize(doc_sizes.groupBy("source", "size").count())
    totals = histogram.groupBy("source").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    sources = materialize(
        join_on(totals, positive_weights, ["source"], "left").fillna({"weight": 0.0})
    )
    targets = join_on(
        histogram, _allocate_word_budget(sources, total_share, max_repeats), ["source"]
    )

    def plan_quotas(table: pa.Table) -> pa.Table:
        table = table.sort_by("size")
        lengths = values(table, "size")
        counts = values(table, "count")
        passes, remainder = divmod(
            round(table["target"][0].as_py()), max(table["source_size"][0].as_py(), 1)
        )
        quota = np.zeros_like(counts)
        quota[lengths > 0] = fit_budget(
            lengths[lengths > 0], counts[lengths > 0], remainder, seed
        )
        return with_columns(table, passes=np.full_like(counts, passes), quota=quota)

    quotas = materialize(
        targets.groupBy("source").applyInArrow(
            plan_quotas, extend_schema(targets, "passes long, quota long")
        )
    )
    hashed_docs = doc_sizes.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
    ranked = join_on(
        number_rows(hashed_docs, ["source", "size"], ["draw", "doc_id"]),
        quotas,
        ["source", "size"],
    )
    copies = F.col("passes") + (F.col("position") < F.col("quota")).cast("long")
    doc_copies = ranked.select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
    )
    return doc_copies.withColumn("taken", F.col("copies") * F.col("size"))
