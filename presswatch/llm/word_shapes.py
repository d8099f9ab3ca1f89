"""Tokenise a batch of texts and extract word shape features from each token's context.

A token is a run of letters, a run of digits, a newline or any other single symbol. Its shape encodes its letter case,
digit count or the symbol itself, and whether it directly follows the previous token. A few cue words have dedicated
shapes.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from presswatch.llm.ragged import lengths_to_offsets

# Words of at most eight ASCII letters that signal PII or a non-sensitive number. Words on the same line share a shape.
CUE_WORDS = (
    "mr mrs ms miss dr prof herr frau madame mme monsieur sra",
    "name named signed contact patient customer",
    "street road avenue lane drive square strasse",
    "phone tel call mobile fax telefon",
    "ssn passport",
    "version release build isbn order invoice",
)
PUNCTUATION = "\n@.-+()_:/,=%"

_SPACE, _MARK, _DIGIT, _LOWER, _UPPER = range(5)
_MAX_DIGITS = 20
_FIRST_DIGIT_SHAPE = len(PUNCTUATION) + 1
_FIRST_LETTER_SHAPE = _FIRST_DIGIT_SHAPE + _MAX_DIGITS
_FIRST_CUE_SHAPE = _FIRST_LETTER_SHAPE + 8
_N_SHAPES = 2 * (_FIRST_CUE_SHAPE + len(CUE_WORDS))

# Offsets, relative to each token, of its shape unigram features and of the centres of its hashed trigram features.
_UNIGRAM_OFFSETS = (-2, -1, 0, 1, 2)
_TRIGRAM_OFFSETS = (-3, -1, 1, 3)
_TRIGRAM_BUCKETS = 8191
_CONTEXT_RADIUS = 4
FEATURE_COUNT = (
    len(_UNIGRAM_OFFSETS) * _N_SHAPES + len(_TRIGRAM_OFFSETS) * _TRIGRAM_BUCKETS
)


def _classify_character(character: str) -> int:
    if character.isalpha():
        return _UPPER if character.isupper() else _LOWER
    if character.isdecimal():
        return _DIGIT
    return _SPACE if character.isspace() and character != "\n" else _MARK


# Code points beyond the Basic Multilingual Plane are clipped to U+FFFF and so classified as `_MARK`.
_CLASSES = np.array(
    [_classify_character(chr(code_point)) for code_point in range(1 << 16)], np.uint8
)


class Tokens(NamedTuple):
    """Token spans and text start offsets within the concatenated texts, plus the inputs to a `ChainCrf`."""

    start: np.ndarray
    end: np.ndarray
    text_starts: np.ndarray
    features: np.ndarray
    line_lengths: np.ndarray


def _cue_shapes(
    code_points: np.ndarray, start: np.ndarray, length: np.ndarray
) -> np.ndarray:
    """Return each token's cue word shape (matched case-insensitively), or 0 if it is not a cue word."""
    cues = sorted(
        (int.from_bytes(word.encode(), "little"), _FIRST_CUE_SHAPE + index)
        for index, group in enumerate(CUE_WORDS)
        for word in group.split()
    )
    cue_keys, shapes = np.array(cues, np.int64).T
    lowercased = np.concatenate(
        [np.minimum(code_points, 127).astype(np.uint8) | 32, np.zeros(8, np.uint8)]
    )
    masks = np.array([(1 << min(8 * size, 63)) - 1 for size in range(9)] + [0])
    token_keys = np.ndarray(len(code_points), "<i8", lowercased, strides=(1,))[
        start
    ] & masks.take(length, mode="clip")
    cue_indices = np.searchsorted(cue_keys[:-1], token_keys)
    return shapes[cue_indices] * (cue_keys[cue_indices] == token_keys)


def tokenise(texts: Sequence[str]) -> Tokens:
    """Split texts into tokens and lines and extract features. Newline padding stops features leaking across texts."""
    padding = "\n" * _CONTEXT_RADIUS
    code_points = np.frombuffer(
        (padding.join(texts) + padding).encode("utf-32-le"), "<i4"
    )
    classes = _CLASSES.take(code_points, mode="clip")
    kinds = np.minimum(classes, _LOWER)
    boundaries = np.flatnonzero(
        np.concatenate(
            [[True], (kinds[1:] != kinds[:-1]) | (kinds[1:] == _MARK), [True]]
        )
    )
    non_space_runs = np.flatnonzero(kinds[boundaries[:-1]] != _SPACE)
    start = boundaries[non_space_runs]
    end = boundaries[non_space_runs + 1]
    length = end - start
    first_class = classes[start]
    first_char = code_points[start]

    symbol_shapes = np.array(
        [PUNCTUATION.find(chr(code)) + 1 for code in range(128)]
    ).take(first_char, mode="clip")
    digit_shapes = _FIRST_DIGIT_SHAPE - 1 + np.minimum(length, _MAX_DIGITS)
    case_shapes = (
        _FIRST_LETTER_SHAPE
        + 4 * (first_class == _UPPER)
        + 2 * (classes[end - 1] == _UPPER)
        + (length > 1)
    )
    letter_shapes = np.maximum(case_shapes, _cue_shapes(code_points, start, length))
    is_newline = first_char == ord("\n")
    is_adjacent = (
        (classes[start - 1] != _SPACE)
        & ~is_newline
        & (code_points[start - 1] != ord("\n"))
    )
    base_shapes = np.select(
        [first_class == _MARK, first_class == _DIGIT],
        [symbol_shapes, digit_shapes],
        letter_shapes,
    )
    shapes = (2 * base_shapes + is_adjacent).astype(np.int32)

    # `np.roll` wraps around, so the batch's trailing newlines also pad the start of the first text.
    trigrams = (
        (np.roll(shapes, 1) * _N_SHAPES + shapes) * _N_SHAPES + np.roll(shapes, -1)
    ) % _TRIGRAM_BUCKETS
    templates = [(shapes, offset, _N_SHAPES) for offset in _UNIGRAM_OFFSETS]
    templates += [(trigrams, offset, _TRIGRAM_BUCKETS) for offset in _TRIGRAM_OFFSETS]
    bases = lengths_to_offsets([size for *_, size in templates]).tolist()
    features = np.stack(
        [
            np.roll(values, -offset) + base
            for (values, offset, _), base in zip(templates, bases)
        ]
    )
    text_starts = lengths_to_offsets([len(text) + _CONTEXT_RADIUS for text in texts])[
        :-1
    ]
    return Tokens(
        start,
        end,
        text_starts,
        features,
        np.diff(np.flatnonzero(is_newline), prepend=-1),
    )
