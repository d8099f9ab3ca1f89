"""Find maximal repeats in a batch of short byte strings using an enhanced suffix array.

Suffixes with a common prefix form an interval of the suffix array. These intervals nest as a tree, which is traversed
in one pass with a stack (Abouelhoda et al., "Replacing suffix trees with enhanced suffix arrays", 2004). An interval's
longest common prefix (LCP) cannot be extended to the right. It is a maximal repeat if the bytes preceding its suffixes
also differ, in which case the interval lists all its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from presswatch.llm.ragged import ragged_indices


class SuffixArray(NamedTuple):
    """Sorted suffixes: the string index, offset, length and preceding byte of each, and its LCP with the previous."""

    string: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    left: np.ndarray
    lcp: np.ndarray


class Occurrences(NamedTuple):
    """One entry per occurrence of a repeat. Entries in the same `group` are contiguous."""

    group: np.ndarray
    string: np.ndarray
    offset: np.ndarray
    length: np.ndarray


def build_suffix_array(
    data: np.ndarray, offsets: np.ndarray, suffix_counts: np.ndarray
) -> SuffixArray:
    """Build a suffix array from the longest `suffix_counts` suffixes of each string concatenated in `data`."""
    string_lengths = np.diff(offsets)
    key_width = int(string_lengths.max()) + 4
    padded = np.zeros(
        (len(string_lengths), key_width + int(suffix_counts.max())), np.uint8
    )
    padded[np.arange(padded.shape[1]) < string_lengths[:, None]] = data
    string_ids, starts = ragged_indices(suffix_counts)
    suffix_lengths = string_lengths[string_ids] - starts
    keys = sliding_window_view(padded, key_width, axis=1)[string_ids, starts]
    # End each sort key with the suffix length to distinguish zero bytes in the text from padding.
    keys[:, -4:] = suffix_lengths.astype(">u4").view(np.uint8).reshape(-1, 4)
    order = np.argsort(keys.view(f"V{key_width}").ravel(), kind="stable")
    keys = keys[order]
    string_ids = string_ids[order]
    starts = starts[order]
    suffix_lengths = suffix_lengths[order]

    mismatches = keys[1:] != keys[:-1]
    mismatches[:, -1] = True
    lcp = np.minimum(
        mismatches.argmax(axis=1), np.minimum(suffix_lengths[1:], suffix_lengths[:-1])
    )
    # A repeat cannot extend past the start of a string, so treat each string as preceded by a unique sentinel.
    left_symbols = np.where(
        starts > 0, padded[string_ids, starts - 1], 256 + string_ids
    )
    return SuffixArray(
        string_ids, starts, suffix_lengths, left_symbols, np.concatenate([[0], lcp])
    )


def lcp_intervals(lcp: list[int]) -> Iterator[tuple[int, int, int]]:
    """Yield the start index, stop index and prefix length of each node of the LCP interval tree, in post-order."""
    stack = [(0, 0)]
    for index, depth in enumerate([*lcp[1:], 0], 1):
        start = index - 1
        while depth < stack[-1][0]:
            node_depth, start = stack.pop()
            yield start, index, node_depth
        if depth > stack[-1][0]:
            stack.append((depth, start))


def maximal_repeats(
    suffixes: SuffixArray, string_counts: np.ndarray, min_length: int
) -> Occurrences:
    """Return all occurrences of maximal repeats of at least `min_length` bytes.

    `string_counts` gives the number of identical copies that each string represents.
    """
    lcp = np.where(suffixes.lcp >= min_length, suffixes.lcp, 0)
    left_changes = np.concatenate(
        [[False], suffixes.left[1:] != suffixes.left[:-1]]
    ) & (lcp > 0)
    # Skip subtrees whose suffixes all have the same preceding byte, as they contain no maximal repeat.
    subtree_ids = np.cumsum(lcp == 0)
    candidates = np.flatnonzero(np.bincount(subtree_ids, left_changes)[subtree_ids] > 0)
    start, stop, depth = (
        np.array(list(lcp_intervals(lcp[candidates].tolist())), np.int64)
        .reshape(-1, 3)
        .T
    )
    cumulative_changes = np.cumsum(left_changes[candidates])
    is_left_diverse = cumulative_changes[stop - 1] > cumulative_changes[start]

    # A duplicated string is itself a repeat. Its node is a leaf unless the string is a prefix of another suffix.
    is_leaf = suffixes.length > np.maximum(lcp, np.append(lcp[1:], 0))
    leaves = np.flatnonzero(
        is_leaf & (suffixes.offset == 0) & (string_counts[suffixes.string] > 1)
    )
    group, position = ragged_indices(
        np.concatenate([(stop - start)[is_left_diverse], np.ones_like(leaves)])
    )
    suffix_indices = (
        np.concatenate([candidates[start[is_left_diverse]], leaves])[group] + position
    )
    repeat_lengths = np.concatenate([depth[is_left_diverse], suffixes.length[leaves]])
    return Occurrences(
        group,
        suffixes.string[suffix_indices],
        suffixes.offset[suffix_indices],
        repeat_lengths[group],
    )
