"""Content-defined text segmentation: identical byte windows get the same anchor regardless of position.

A window's anchor is the substring, a third of its length, that starts at its lowest-hashing eight bytes (a minimizer:
Roberts et al., 2004). A *segment* is a run of consecutive windows in a text that share an anchor, so every window
belongs to exactly one segment, and a segment is less than twice as long as a window.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

MIN_WINDOW = 8

_SLICE_WINDOWS = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _find_minimizers(data: np.ndarray, n_candidates: int, n_windows: int) -> np.ndarray:
    """Return the position in `data` of the lowest-hashing 8-byte sequence among each window's first `n_candidates`."""
    keys = (
        np.ndarray(n_windows + n_candidates - 1, "<u8", data, strides=(1,))
        * _HASH_MULTIPLIER
    )
    keys &= ~_POSITION_MASK
    keys |= np.arange(len(keys), dtype=np.uint64)
    span = 1
    while span < n_candidates:
        step = min(span, n_candidates - span)
        keys = np.minimum(keys[:-step], keys[step:])
        span += step
    return (keys & _POSITION_MASK).view(np.int64)


def split_segments(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Segment the texts concatenated in `data` and return each segment's text index, start, length and anchor hash."""
    anchor_length = max(window // 3, MIN_WINDOW)
    multipliers = np.random.PCG64(0).random_raw(anchor_length)
    n_windows = len(data) - window + 1
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for first_window in range(0, n_windows, _SLICE_WINDOWS):
        # Overlap the previous chunk by one window to detect segments that continue across the boundary.
        chunk_start = max(first_window - 1, 0)
        chunk = data[chunk_start : first_window + _SLICE_WINDOWS + window - 1]
        minimizers = _find_minimizers(
            chunk, window - anchor_length + 1, len(chunk) - window + 1
        )
        change_points = np.flatnonzero(
            np.concatenate([[first_window == 0], minimizers[1:] != minimizers[:-1]])
        )
        starts.append(change_points + chunk_start)
        anchors.append(
            sliding_window_view(chunk, anchor_length)[minimizers[change_points]]
            @ multipliers
        )
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors).view(np.int64)

    boundaries = np.sort(np.concatenate([starts, offsets]))
    splits = boundaries[:-1]
    rows = np.searchsorted(offsets[:-1], splits, "right") - 1
    counts = np.minimum(boundaries[1:], offsets[rows + 1] - window + 1) - splits
    splits = splits[counts > 0]
    rows = rows[counts > 0]
    counts = counts[counts > 0]
    return (
        rows,
        splits - offsets[rows],
        counts + window - 1,
        anchors[np.searchsorted(starts, splits, "right") - 1],
    )
