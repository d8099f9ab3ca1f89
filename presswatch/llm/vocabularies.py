"""Locate and load Hugging Face `tokenizers` files, and encode batches of texts efficiently."""

from __future__ import annotations

import codecs
import os
import re
import struct
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from presswatch.llm.ragged import flatten_bytes, lengths_to_offsets

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
ID_COLUMNS = "ids array<int>, packed binary"

_MAX_CACHED_WORDS = 1_300_000
_MAX_CACHED_BYTES = 24 << 20
# Matches a Latin, Greek or Cyrillic word, which the pre-tokenizer would not split.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+")
# Byte-level vocabularies map non-printable bytes to characters starting at U+0100.
_UNPRINTABLE = [*range(33), *range(127, 161), 173]
_BYTE_CHARACTERS = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"Pass the folder of the tokenizer files, or set {TOKENIZER_DIR_ENV_VAR}."
        )
    return Path(directory, name)


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer from JSON with truncation and padding disabled, leaving parallelism to Spark by default."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def narrowest_id_type(tokenizer: Tokenizer, extra_id: int = 0) -> np.dtype:
    """Return little-endian uint16 if all vocabulary ids and `extra_id` fit, otherwise uint32."""
    return np.dtype(
        "<u2" if max(extra_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
    )


def id_columns(documents: Sequence[np.ndarray]) -> dict[str, pa.Array]:
    """Build the `ID_COLUMNS`: each document's token ids as an array and as packed little-endian 32-bit integers."""
    ids = np.concatenate(documents).astype("<i4")
    offsets = lengths_to_offsets(list(map(len, documents)))
    packed = [ids[start:end].tobytes() for start, end in pairwise(offsets)]
    return {"ids": pa.ListArray.from_arrays(offsets, ids), "packed": pa.array(packed)}


class TextEncoder:
    """Encodes texts as packed token ids, exactly matching the tokenizer's output with `add_special_tokens=False`.

    A plain byte-level tokenizer never merges across the space before a word, or merges a word with a trailing full
    stop or comma. For these tokenizers, texts are split at those boundaries and each distinct piece is encoded once
    and cached. Other tokenizers encode each text whole.
    """

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self.dtype = dtype
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._cuts_words = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not (pre_tokenizer.add_prefix_space or tokenizer.normalizer)
            and all(re.fullmatch(r"<[\w|/>]+", token.content) for token in added_tokens)
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text."""
        if not self._cuts_words:
            return [self._pack(self._full_ids(text)) for text in texts.to_pylist()]
        data, offsets = flatten_bytes(texts)
        is_letter = (data | 32) - ord("a") < 26
        # These are the UTF-8 lead bytes for U+00C0 to U+0FFF, a range that contains no whitespace.
        can_start_word = is_letter | (data - 0xC3 <= 0xE0 - 0xC3)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & can_start_word[1:]
        is_boundary[1:-1] |= is_letter[:-1] & (
            (data[1:] == ord(".")) | (data[1:] == ord(","))
        )
        is_boundary[offsets] = True
        splits = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(splits) - 1,
            [None, pa.py_buffer(splits), pa.py_buffer(data)],
        )
        dict_array = words.dictionary_encode()
        packed, id_offsets = flatten_bytes(
            self._look_up(dict_array.dictionary.to_pylist()).take(dict_array.indices)
        )
        return [
            packed[start:end].tobytes()
            for start, end in pairwise(id_offsets[np.searchsorted(splits, offsets)])
        ]

    def _look_up(self, words: list[bytes]) -> pa.Array:
        if (
            len(self._known) > _MAX_CACHED_WORDS
            or self._known_bytes > _MAX_CACHED_BYTES
        ):
            self._known, self._known_bytes = {}, 0
        get_cached = self._known.get
        return pa.array(
            [get_cached(word) or self._learn(word) for word in words], pa.large_binary()
        )

    def _learn(self, word: bytes) -> bytes:
        """Encode and cache a new piece. Plain words go directly to the BPE model, which halves the encoding cost."""
        if _PLAIN_WORD.fullmatch(text := word.decode()):
            byte_level_text, _ = codecs.charmap_decode(word, "strict", _BYTE_CHARACTERS)
            ids = [token.id for token in self._model.tokenize(byte_level_text)]
        else:
            ids = self._full_ids(text)
        self._known_bytes += len(word)
        self._known[word] = packed = self._pack(ids)
        return packed

    def _full_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _pack(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self.dtype.char}", *ids)
