"""Task-level helpers for the Jaccard similarity join: build token sets, sort them and compare blocks of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from presswatch.functions.arrow import values

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TOKENS_PER_BATCH = 4096


def shingle_set(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct word shingles.

    A non-blank text with fewer than `shingle_size` words produces a single shingle.
    """
    words = text.lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    n_shingles = max(len(words) - shingle_size + 1, min(len(words), 1))
    shingles = np.zeros(n_shingles, np.uint64)
    for shift in range(min(shingle_size, len(words))):
        shingles = shingles * _HASH_MULTIPLIER + word_hashes[shift : shift + n_shingles]
    tokens = np.sort(shingles.view(np.int64))
    return np.concatenate([tokens[:1], tokens[1:][tokens[1:] != tokens[:-1]]])


def sort_by_global_order(
    tokens: np.ndarray, frequencies: np.ndarray, order: int
) -> np.ndarray:
    """Sort tokens by one of several global orderings shared by all documents.

    Order 0 sorts by ascending document frequency. Every other order scales each token's frequency by a pseudo-random
    factor from 1 to 8 and uses a different tie-breaker, so prefixes vary but still avoid very common tokens.
    """
    hashes = tokens.view(np.uint64) + np.uint64(order)
    for _ in range(2):
        hashes = (hashes ^ hashes >> np.uint64(32)) * _HASH_MULTIPLIER
    scale_factors = 1 + (hashes >> np.uint64(61)).view(np.int64) if order else 1
    return tokens[np.lexsort((hashes, frequencies * scale_factors))]


def intersection_sizes(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the token sets in `left` and `right`."""
    sides = [side.combine_chunks() for side in (left, right)]
    tokens = [side.flatten() for side in sides]
    shared_tokens = pc.unique(tokens[0].filter(pc.is_in(tokens[0], tokens[1])))
    token_indices = [
        pc.index_in(side_tokens, shared_tokens).fill_null(-1).to_numpy()
        for side_tokens in tokens
    ]
    row_indices = [
        np.repeat(np.arange(len(side)), side.value_lengths()) for side in sides
    ]
    counts = np.zeros((len(left), len(right)), np.int64)
    for batch_start in range(0, len(shared_tokens), _TOKENS_PER_BATCH):
        batch_size = min(_TOKENS_PER_BATCH, len(shared_tokens) - batch_start)
        indicator_matrices = [
            np.zeros((len(side), batch_size), np.float32) for side in sides
        ]
        for matrix, columns, rows in zip(
            indicator_matrices, token_indices, row_indices
        ):
            in_batch = (columns >= batch_start) & (columns < batch_start + batch_size)
            matrix[rows[in_batch], columns[in_batch] - batch_start] = 1
        counts += (indicator_matrices[0] @ indicator_matrices[1].T).astype(np.int64)
    return counts


def candidate_pairs(left: pa.Table, right: pa.Table, threshold_pct: int) -> np.ndarray:
    """Return a mask of the pairs that pass the size filter and every ordering's prefix filter, excluding self-pairs."""
    sizes = values(left, "size")[:, None], values(right, "size")
    mask = 100 * np.minimum(*sizes) >= threshold_pct * np.maximum(*sizes)
    mask &= values(left, "doc_id")[:, None] != values(right, "doc_id")
    for order in range(len(left["prefixes"][0])):
        if mask.any():
            mask &= (
                intersection_sizes(
                    *(
                        pc.list_element(side["prefixes"], order)
                        for side in (left, right)
                    )
                )
                > 0
            )
    return mask


def verified_pairs(left: pa.Table, right: pa.Table, threshold_pct: int) -> pa.Table:
    """Return the candidate pairs that meet the Jaccard threshold, with their intersection and union sizes."""
    is_candidate = candidate_pairs(left, right, threshold_pct)
    rows = np.flatnonzero(is_candidate.any(axis=1))
    columns = np.flatnonzero(is_candidate.any(axis=0))
    left, right = left.take(rows), right.take(columns)
    n_shared = intersection_sizes(left["tokens"], right["tokens"])
    n_union = values(left, "size")[:, None] + values(right, "size") - n_shared
    matches = np.nonzero(
        is_candidate[np.ix_(rows, columns)]
        & (100 * n_shared >= threshold_pct * n_union)
    )
    ids = {
        "doc_id": values(left, "doc_id")[matches[0]],
        "other_id": values(right, "doc_id")[matches[1]],
    }
    return pa.table({**ids, "n_shared": n_shared[matches], "n_union": n_union[matches]})


def spanning_links(pairs: pa.Table) -> pa.Table:
    """Reduce `pairs` to a forest that links each non-root document to the smallest id in its connected component."""
    ids, edges = np.unique(
        [values(pairs, "doc_id"), values(pairs, "other_id")], return_inverse=True
    )
    edges = edges.reshape(2, -1)
    roots = np.arange(len(ids))
    while (roots[edges[0]] != roots[edges[1]]).any():
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_non_root = ids != ids[roots]
    return pa.table({"doc_id": ids[is_non_root], "other_id": ids[roots][is_non_root]})
