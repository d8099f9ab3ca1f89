"""Exact Jaccard self-join over word shingles, using prefix filtering under multiple global token orderings.

Under any global ordering, two sets can meet the threshold only if their prefixes share a token. The rarest-first
ordering assigns documents to one bucket per prefix token; a candidate pair is verified only if its prefixes also
overlap under every other ordering. Shingles are compared as 64-bit hashes.

The join avoids enumerating all pairs in a bucket:

1. Identical sets are deduplicated, and sets with too many unshared shingles to match anything are pruned.
2. Each remaining document picks the most typical document in its buckets (highest mean shared-token frequency) as its
   *leader* and is compared only with it. This connects a near-duplicate cluster of any size in linear time.
3. The remaining candidates in a bucket are compared in size-bounded blocks, which emit only spanning edges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswatch.llm.components import connected_components
from presswatch.llm.corpus import map_texts, texts_by_id
from presswatch.llm.staging import materialise
from presswatch.llm.token_sets import (
    sort_by_global_order,
    shingle_set,
    spanning_links,
    verified_pairs,
)
from presswatch.operators.joins import attach
from presswatch.operators.ordering import repartition_by_keys
from presswatch.sources.scratch import scratch_path, scratch_scope

# Each document counts as at least this many tokens, which also limits the number of documents per block.
_MIN_WEIGHT = 256


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    return [
        shingle_set(text, width) for text in texts.cast(pa.large_binary()).to_pylist()
    ]


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose shingle sets satisfy 100 * intersection >= `percent` * union.

    Text is split on ASCII whitespace, with A-Z lowercased, and a shingle is `width` words. A shorter text produces a
    single shingle of all its words. A null text or one without words has no shingles and matches nothing. `orders`
    (number of token orderings) and `block_tokens` (tokens per side in a task) affect performance, never the result.
    """

    percent: int = 80
    width: int = 5
    orders: int = 3
    block_tokens: int = 1 << 17

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.width, self.orders, self.block_tokens) < 1
        ):
            raise ValueError(
                "The percentage must lie between 1 and 100, and the other settings must be positive."
            )

    def components(self, documents: DataFrame) -> DataFrame:
        """Return each document's `doc_id`, `n_shingles` and `component_id` (lowest ID in its connected component)."""
        members, sets = self._index(documents)
        postings = self._postings(sets)
        groups = self._groups(postings, sets, follows=self._is_linked_to_leader())
        leader_edges = groups.filter("group.connected").select("doc_id", "group.leader")
        block_edges = self._compare(
            postings, sets, groups, spanning_links, "doc_id long, other_id long"
        )
        roots = connected_components(leader_edges.union(block_edges)).withColumnRenamed(
            "node", "representative"
        )
        component = F.coalesce("component", "representative").alias("component_id")
        return members.join(roots, "representative", "left").select(
            "doc_id", "n_shingles", component
        )

    def pairs(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of distinct sets and a mapping from documents to their representatives.

        Pairs have `doc_id` < `other_id`, `n_shared` and `n_union`; their count can grow quadratically among
        near-duplicates. The mapping has each `doc_id`, its `n_shingles` and the `representative` of its shingle set.
        """
        members, sets = self._index(documents)
        postings = self._postings(sets)
        groups = self._groups(postings, sets, follows=F.lit(False))
        columns = "doc_id long, other_id long, n_shared long, n_union long"
        matches = self._compare(postings, sets, groups, lambda edges: edges, columns)
        id_cols = "doc_id", "other_id"
        return (
            matches.withColumns(
                {"doc_id": F.least(*id_cols), "other_id": F.greatest(*id_cols)}
            ),
            members,
        )

    def _reaches_threshold(
        self, overlap: Column, size: Column, other_size: Column
    ) -> Column:
        return 100 * overlap.cast("long") >= self.percent * (
            size + other_size - overlap
        )

    def _index(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each document's representative and the ordered sets of representatives that could have a match."""
        spark = documents.sparkSession
        texts = texts_by_id(documents)
        width = self.width
        member_path, candidate_path, set_path = (scratch_path(spark) for _ in range(3))
        # The probe samples a set's tokens up to a hash cutoff: slightly more than the fraction a match may be missing.
        probe_limit = (min(110 - self.percent, 100) << 64) // 100 - (1 << 63) - 1

        def fingerprint(batch: pa.Array) -> Iterable:
            sets = _build_shingle_sets(batch, width)
            return zip(
                *(
                    (
                        len(hashes),
                        xxhash.xxh3_128_digest(hashes),
                        hashes[hashes <= probe_limit],
                    )
                    for hashes in sets
                )
            )

        with scratch_scope(spark):
            probes = materialise(
                map_texts(
                    texts,
                    fingerprint,
                    "n_shingles long, digest binary, probe array<long>",
                )
            )
            digests = (
                probes.filter("n_shingles > 0")
                .groupBy("digest")
                .agg(F.min("doc_id"), F.count("*"))
            )
            joined = attach(
                probes,
                digests.toDF("digest", "first", "copies").filter("copies > 1"),
                ["digest"],
                "left",
            )
            representative = F.coalesce("first", "doc_id").alias("representative")
            members = materialise(
                joined.select("doc_id", "n_shingles", representative), member_path
            )
            duplicates = members.filter("doc_id != representative").select("doc_id")
            candidates = materialise(
                self._hopeful(attach(probes, duplicates, ["doc_id"], "anti")),
                candidate_path,
            )
        with scratch_scope(spark):
            candidate_texts = attach(texts, candidates, ["doc_id"], "semi")
            tokens = materialise(
                map_texts(
                    candidate_texts,
                    lambda batch: [_build_shingle_sets(batch, width)],
                    "tokens array<long>",
                )
            )
            return members, materialise(self._ordered_sets(tokens), set_path)

    def _hopeful(self, probes: DataFrame) -> DataFrame:
        """Return the IDs of sets that can still meet the threshold after discounting their unshared probe tokens."""
        doc_tokens = probes.select("doc_id", F.explode("probe").alias("token"))
        doc_freqs = doc_tokens.groupBy("token").agg(
            F.count("*").alias("holders"), F.min("doc_id").alias("doc_id")
        )
        unshared_counts = doc_freqs.filter("holders = 1").groupBy("doc_id").count()
        max_overlap = F.col("n_shingles") - F.coalesce("count", F.lit(0))
        can_match = self._reaches_threshold(
            max_overlap, F.col("n_shingles"), max_overlap
        )
        return (
            probes.join(unshared_counts, "doc_id", "left")
            .filter(can_match & (max_overlap > 0))
            .select("doc_id")
        )

    def _ordered_sets(self, sets: DataFrame) -> DataFrame:
        """Return each candidate set's `size`, shared `tokens`, `typicality` and `prefixes` under each ordering."""
        doc_tokens = sets.select("doc_id", F.explode("tokens").alias("token"))
        doc_freqs = materialise(doc_tokens.groupBy("token").count().filter("count > 1"))
        shared = (
            doc_tokens.join(doc_freqs, "token")
            .groupBy("doc_id")
            .agg(F.collect_list(F.struct("token", "count")))
        )
        sizes = sets.select("doc_id", F.size("tokens").cast("long").alias("size"))
        candidates = sizes.join(shared.toDF("doc_id", "shared"), "doc_id")
        candidates = candidates.filter(
            self._reaches_threshold(F.size("shared"), F.col("size"), F.size("shared"))
        )
        percent, orders = self.percent, range(self.orders)

        def summarise_set(
            size: int, tokens: np.ndarray, counts: np.ndarray
        ) -> tuple[list[np.ndarray], float]:
            # Unshared tokens sort first in every ordering, so they count towards the prefix without being stored.
            prefix_length = len(tokens) - (percent * size + 99) // 100 + 1
            prefixes = [
                sort_by_global_order(tokens, counts, order)[:prefix_length]
                for order in orders
            ]
            return prefixes, counts.sum() / size

        def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                tokens, counts = (
                    [row.values.to_numpy() for row in batch[name]]
                    for name in ("tokens", "counts")
                )
                prefixes, typicality = zip(
                    *map(summarise_set, batch["size"].to_pylist(), tokens, counts)
                )
                result = batch.drop_columns("counts").append_column(
                    "typicality", pa.array(typicality)
                )
                yield result.append_column(
                    "prefixes", pa.array(prefixes, pa.list_(pa.list_(pa.int64())))
                )

        schema = "doc_id long, size long, tokens array<long>, typicality double, prefixes array<array<long>>"
        inputs = candidates.selectExpr(
            "doc_id", "size", "shared.token AS tokens", "shared.count AS counts"
        )
        return inputs.mapInArrow(map_batches, schema)

    def _postings(self, sets: DataFrame) -> DataFrame:
        """Build an inverted index of the rarest-first prefix tokens that could start a match.

        Returns `token`, `doc_id` and `best`, the most typical document in the token's bucket.
        """
        entries = sets.select(
            "doc_id",
            "size",
            F.struct("typicality", F.col("doc_id").alias("leader")).alias("standing"),
            F.size("tokens").alias("n_shared"),
            F.posexplode(F.col("prefixes")[0]).alias("position", "token"),
        )
        buckets = entries.groupBy("token").agg(
            F.count("*").alias("holders"),
            F.min("size").alias("smallest"),
            F.max("standing").alias("best"),
        )
        # Positional filter: if this is the first token two sets share, only it and later tokens can overlap.
        can_match = self._reaches_threshold(
            F.col("n_shared") - F.col("position"), F.col("size"), F.col("smallest")
        )
        postings = entries.join(
            materialise(buckets.filter("holders > 1")), "token"
        ).filter(can_match)
        return materialise(postings.select("token", "doc_id", "best"))

    def _is_linked_to_leader(self) -> Column:
        prefixes_overlap = F.zip_with(
            "prefixes",
            "led.prefixes",
            lambda left, right: F.arrays_overlap(left, right),
        )
        overlap = F.size(F.array_intersect("tokens", "led.tokens"))
        is_similar = self._reaches_threshold(overlap, F.col("size"), F.col("led.size"))
        return (F.col("doc_id") == F.col("leader")) | (
            F.array_min(prefixes_overlap) & is_similar
        )

    def _groups(
        self, postings: DataFrame, sets: DataFrame, follows: Column
    ) -> DataFrame:
        """Return each document's `weight` and `group`: its `leader` and whether the two are known to be `connected`."""
        leaders = postings.groupBy("doc_id").agg(
            F.max("best")["leader"].alias("leader")
        )
        leader_sets = sets.select(
            F.col("doc_id").alias("leader"),
            F.struct("size", "tokens", "prefixes").alias("led"),
        )
        group = F.struct("leader", follows.alias("connected")).alias("group")
        weight = F.greatest(F.size("tokens"), F.lit(_MIN_WEIGHT)).alias("weight")
        return materialise(
            leaders.join(sets, "doc_id")
            .join(leader_sets, "leader")
            .select("doc_id", group, weight)
        )

    def _compare(
        self,
        postings: DataFrame,
        sets: DataFrame,
        groups: DataFrame,
        output_fn: Callable,
        columns: str,
    ) -> DataFrame:
        """Compare, in blocks, documents that share a bucket and are not already connected through the same leader."""
        grouped = postings.select("token", "doc_id").join(groups, "doc_id")
        bucket_groups = grouped.select(
            "token", F.col("group").alias("other")
        ).distinct()
        unresolved = grouped.join(bucket_groups, "token").filter(
            "group != other OR NOT group.connected"
        )
        candidates = materialise(
            unresolved.select("doc_id", "weight", "group", "other").distinct()
        )
        num_blocks = F.ceil(F.sum("weight") / self.block_tokens).alias("blocks")
        block_counts = materialise(candidates.groupBy("group", "other").agg(num_blocks))
        block = F.struct(
            F.col("group"),
            F.pmod(F.xxhash64("doc_id"), F.col("blocks")).alias("number"),
        )
        other_block = F.struct(F.col("other").alias("group"), F.col("number"))
        tile_rows = (
            candidates.join(block_counts, ["group", "other"])
            .join(
                block_counts.toDF("other", "group", "other_blocks"), ["group", "other"]
            )
            .withColumn(
                "number", F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1))
            )
            .withColumns(
                {"is_left": block <= other_block, "is_right": block >= other_block}
            )
            .select(
                "doc_id",
                F.sort_array(F.array(block, other_block)).cast("string").alias("tile"),
                "is_left",
                "is_right",
            )
        )
        percent = self.percent

        def compare(tile: pa.Table) -> pa.Table:
            left = tile.filter(tile["is_left"])
            right = tile.filter(tile["is_right"])
            if not len(left) or not len(right):
                left = right = tile.slice(0, 1)
            edges = verified_pairs(left, right, percent)
            is_self_join = len(left) + len(right) > len(tile)
            return output_fn(
                edges.filter(pc.less(edges["doc_id"], edges["other_id"]))
                if is_self_join
                else edges
            )

        return (
            repartition_by_keys(tile_rows.join(sets, "doc_id"), ["tile"])
            .groupBy("tile")
            .applyInArrow(compare, columns)
        )
