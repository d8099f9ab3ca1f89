"""Dual-tree maximum inner product search using cover trees over a query block and a candidate block.

If a query is within distance a of its node's centre p, and a candidate is within distance b of its node's centre r,
their score is at most dot(p, r) + a|r| + b|p| + ab (Curtin and Ram, "Dual-tree fast exact max-kernel search", 2014).
A node pair is pruned when this upper bound is below the lowest k-th best score of any query in the query node.
"""

from __future__ import annotations

import numpy as np

from presswatch.llm.ragged import ragged_indices

NO_SCORE = np.iinfo(np.int64).min

_SCALE_BASE = 1.3
_LEAF_SIZE = 16
_SCORES_PER_BATCH = 1 << 20


class CoverTree:
    """A cover tree stored as parallel arrays with one entry per node. Node 0 is the root.

    A node's child centres are points more than `radius / _SCALE_BASE` apart, and each child covers its points within
    that distance. The first child shares its parent's centre. A node's points are `order[first:stop]`, and `radius`
    is their maximum distance from the centre. Nodes with at most `_LEAF_SIZE` points or a zero radius are leaves.
    """

    def __init__(self, points: np.ndarray):
        self.points = points.astype(np.float64)
        self.order = np.arange(len(points))
        nodes = [
            (0, len(points), np.linalg.norm(self.points - self.points[0], axis=1).max())
        ]
        child_spans = []
        for start, stop, radius in nodes:
            children = (
                self._split(start, stop, radius)
                if stop - start > _LEAF_SIZE and radius > 0
                else []
            )
            child_spans.append((len(nodes), len(children)))
            nodes += children
        self.first, self.stop, self.radius = map(np.array, zip(*nodes))
        self.first_child, self.child_count = map(np.array, zip(*child_spans))
        self.centres = self.points[self.order[self.first]]
        self.norms = np.linalg.norm(self.centres, axis=1)

    def _split(
        self, start: int, stop: int, radius: float
    ) -> list[tuple[int, int, float]]:
        """Greedily split a node at the next scale, making each child contiguous in `order` with its centre first."""
        members = self.order[start:stop].copy()
        points = self.points[members] - self.points[members[0]]
        sq_norms = np.einsum("ij,ij->i", points, points)
        uncovered = np.ones(len(members), bool)
        children = []
        for centre in range(len(members)):
            if uncovered[centre]:
                in_radius = (
                    sq_norms - 2 * (points @ points[centre])
                    <= (radius / _SCALE_BASE) ** 2 - sq_norms[centre]
                )
                covered = np.flatnonzero(uncovered & in_radius)
                uncovered[covered] = False
                self.order[start : start + len(covered)] = members[covered]
                max_dist = (
                    np.linalg.norm(points[covered] - points[centre], axis=1).max()
                    if len(covered) > 1
                    else 0.0
                )
                children.append((start, start + len(covered), max_dist))
                start += len(covered)
        return children

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of all children of the given nodes."""
        node_idx, offsets = ragged_indices(self.child_count[nodes])
        return self.first_child[nodes][node_idx] + offsets

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of all points under the given nodes."""
        node_idx, offsets = ragged_indices(self.stop[nodes] - self.first[nodes])
        return self.order[self.first[nodes][node_idx] + offsets]


class DualTreeSearch:
    """Finds the top `k` candidates per query, storing row indices in `best` and exact integer scores in `scores`.

    Ties go to the lower candidate index. `excluded[q]` is the candidate to exclude for query q, or -1 for none.
    Unfilled result slots have `NO_SCORE`. `scored_pairs` counts the point pairs that were not pruned.
    """

    def __init__(
        self, queries: np.ndarray, candidates: np.ndarray, k: int, excluded: np.ndarray
    ):
        self._queries = CoverTree(queries)
        self._candidates = CoverTree(candidates)
        trees = self._queries, self._candidates
        score_bound = np.prod(
            [np.linalg.norm(tree.points, axis=1).max() for tree in trees]
        )
        if score_bound >= 2.0**63:
            raise OverflowError("These vectors' inner products may not fit 64 bits.")
        # float64 matrix products are much faster, and exact as long as every partial sum fits in the mantissa.
        self._operands = (
            [tree.points for tree in trees]
            if score_bound < 2.0**52
            else [queries, candidates]
        )
        self._rounding = 1e-9 * score_bound
        self._excluded = excluded
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.best = np.zeros((len(queries), k), np.int64)
        self.scored_pairs = 0
        root = np.zeros(1, np.int64)
        self._visit(root, root)

    def _worst(self, query_nodes: np.ndarray) -> np.ndarray:
        """Return each node's pruning threshold: the lowest current k-th best score among its queries."""
        sizes = self._queries.stop[query_nodes] - self._queries.first[query_nodes]
        return np.minimum.reduceat(
            self.scores[self._queries.members(query_nodes), -1],
            np.cumsum(sizes) - sizes,
        )

    def _visit(self, query_nodes: np.ndarray, cand_nodes: np.ndarray) -> None:
        """Expand disjoint query nodes down to the scale of the sibling `cand_nodes`, then search those candidates."""
        queries = self._queries
        candidates = self._candidates
        radii = candidates.radius[cand_nodes]
        while (
            to_expand := (queries.radius[query_nodes] > radii.max())
            & (queries.child_count[query_nodes] > 0)
        ).any():
            query_nodes = np.concatenate(
                [query_nodes[~to_expand], queries.children(query_nodes[to_expand])]
            )
        for batch in np.array_split(
            query_nodes,
            min(
                len(query_nodes),
                1 + len(query_nodes) * len(cand_nodes) // _SCORES_PER_BATCH,
            ),
        ):
            centre_scores = queries.centres[batch] @ candidates.centres[cand_nodes].T
            slack = (
                np.outer(queries.radius[batch], candidates.norms[cand_nodes] + radii)
                + self._rounding
            )
            bounds = centre_scores + slack + np.outer(queries.norms[batch], radii)
            # Visit each query node's most promising candidate node first to raise the pruning threshold for the rest.
            # Leaves are scored in whole blocks, so each leaf is assigned to the same pass for all query nodes.
            in_first_pass = centre_scores.argmax(axis=1)[:, None] == np.arange(
                len(cand_nodes)
            )
            in_first_pass |= in_first_pass.any(axis=0) & (
                candidates.child_count[cand_nodes] == 0
            )
            self._descend(batch, cand_nodes, np.where(in_first_pass, bounds, -np.inf))
            self._descend(batch, cand_nodes, np.where(in_first_pass, -np.inf, bounds))

    def _descend(
        self, query_nodes: np.ndarray, cand_nodes: np.ndarray, bounds: np.ndarray
    ) -> None:
        is_leaf = self._candidates.child_count[cand_nodes] == 0
        unpruned = bounds >= self._worst(query_nodes)[:, None]
        if (leaf_pairs := unpruned & is_leaf).any():
            columns = self._candidates.members(cand_nodes[leaf_pairs.any(axis=0)])
            rows = self._queries.members(query_nodes[leaf_pairs.any(axis=1)])
            for batch in np.array_split(
                rows, min(len(rows), 1 + len(rows) * len(columns) // _SCORES_PER_BATCH)
            ):
                self._score(batch, columns)
        for index in np.flatnonzero(unpruned.any(axis=0) & ~is_leaf):
            if (still_unpruned := bounds[:, index] >= self._worst(query_nodes)).any():
                self._visit(
                    query_nodes[still_unpruned],
                    self._candidates.children(cand_nodes[[index]]),
                )

    def _score(self, rows: np.ndarray, columns: np.ndarray) -> None:
        """Score queries (`rows`) against candidates (`columns`) and merge qualifying scores into each query's top k."""
        self.scored_pairs += len(rows) * len(columns)
        k = self.scores.shape[1]
        scores = (self._operands[0][rows] @ self._operands[1][columns].T).astype(
            np.int64
        )
        row, column = np.nonzero(
            (scores >= self.scores[rows, -1:]) & (columns != self._excluded[rows, None])
        )
        updated_ids = np.unique(rows[row])
        query_ids = np.concatenate([np.repeat(updated_ids, k), rows[row]])
        merged_scores = np.concatenate(
            [self.scores[updated_ids].ravel(), scores[row, column]]
        )
        cand_ids = np.concatenate([self.best[updated_ids].ravel(), columns[column]])
        order = np.lexsort((cand_ids, ~merged_scores, query_ids))
        top_k = order[
            np.searchsorted(query_ids[order], updated_ids)[:, None] + np.arange(k)
        ]
        self.scores[updated_ids], self.best[updated_ids] = (
            merged_scores[top_k],
            cand_ids[top_k],
        )
