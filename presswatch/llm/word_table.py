"""BPE encoding via a lookup table of distinct words, and decoding via a token lookup table.

This suits tokenizers that drop whitespace and mark word ends, so a word's token ids do not depend on its context.
Spark splits the texts, each distinct word is tokenized once, and the ids are joined back by position. The most
frequent words would be hot keys in that join, so they are broadcast in a size-limited table, and tasks look up whole
arrays of words in it. Every other word leaves a *placeholder* in its document's ids and goes through a shuffle join.
Both sides are packed into per-document *fragments*, then merged by replacing the placeholders with rare words in order.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from presswatch.functions.arrow import extend_schema
from presswatch.llm.corpus import quoted, texts_by_id
from presswatch.llm.ragged import flatten_bytes, lengths_to_offsets
from presswatch.llm.staging import materialise
from presswatch.llm.vocabularies import (
    ID_COLUMNS,
    id_columns,
    load_tokenizer,
    narrowest_id_type,
)
from presswatch.sources.scratch import scratch_path, scratch_scope

_MAX_BROADCAST_WORD_BYTES = 32
_WORDS_PER_CALL = 256
# Delimits the words passed to the tokenizer in one call. Chosen because it rarely occurs in real text.
_SEPARATOR = "\x01"
_DOCUMENTS_PER_BATCH = 256
_BYTES_PER_BATCH = 8 << 20
_FRAGMENT_SCHEMA = "doc_id long, position int, planes array<binary>"


def _slice_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def _map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` to each non-empty batch, then release unused Arrow memory, since the worker may stay idle."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(func, filter(len, batches))
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def _word_level_definition(tokenizer_path: str | os.PathLike) -> str:
    definition = Path(tokenizer_path).read_text("utf-8")
    tokenizer = load_tokenizer(definition)
    combined, *per_word = tokenizer.encode_batch(
        ["one  two\nthree", "one", "two", "three"], add_special_tokens=False
    )
    if tokenizer.decoder or combined.ids != [
        token_id for encoding in per_word for token_id in encoding.ids
    ]:
        raise ValueError(
            "A word table needs a tokenizer that drops white space and has no decoder."
        )
    return definition


def pack_words(tokenizer: Tokenizer, words: list[str], dtype: np.dtype) -> list[bytes]:
    """Return each word's token ids packed as bytes.

    The words are joined with separators and encoded as one text, which is much cheaper than one text per word. Falls
    back to encoding them individually if the separators cannot be distinguished from the words' own tokens.
    """

    def encode(*texts: str) -> list[np.ndarray]:
        return [
            np.array(enc.ids, dtype)
            for enc in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    separator, ids = encode(_SEPARATOR, f" {_SEPARATOR} ".join(words))
    if (
        len(separator) != 1
        or len(splits := np.flatnonzero(ids == separator)) != len(words) - 1
    ):
        return [word_ids.tobytes() for word_ids in encode(*words)]
    data, width = ids.tobytes(), dtype.itemsize
    return [
        data[start + width : end]
        for start, end in pairwise([-width, *(splits * width).tolist(), len(data)])
    ]


def _encode_words(
    word_counts: DataFrame, definition: str, dtype: np.dtype
) -> DataFrame:
    """Add an `ids` column with each word's packed token ids."""
    # Python workers keep their copy of a broadcast between tasks, so it also caches the loaded tokenizer.
    tokenizer_bc = word_counts.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "tokenizer" not in tokenizer_bc.value:
            tokenizer_bc.value["tokenizer"] = load_tokenizer(
                tokenizer_bc.value["definition"]
            )
        for batch in batches:
            chunks = (
                chunk["word"].to_pylist()
                for chunk in _slice_batches([batch], _WORDS_PER_CALL)
            )
            packed = [
                ids
                for words in chunks
                for ids in pack_words(tokenizer_bc.value["tokenizer"], words, dtype)
            ]
            yield batch.append_column("ids", pa.array(packed, pa.binary()))

    return word_counts.mapInArrow(
        encode_partition, extend_schema(word_counts, "ids binary")
    )


def _is_frequent(word_table: DataFrame, max_words: int) -> Column:
    """Build a predicate that matches the most frequent short words, at most `max_words` of them."""
    is_short = F.octet_length("word") <= _MAX_BROADCAST_WORD_BYTES
    bucket = F.floor(4 * F.log2("count"))
    sizes = sorted(
        word_table.filter(is_short).groupBy(bucket).agg(F.count("*")).collect(),
        reverse=True,
    )
    totals = np.cumsum([size for _, size in sizes])
    return is_short & (
        bucket
        > max(
            (row[0] for row, total in zip(sizes, totals) if total > max_words),
            default=-1,
        )
    )


def _placeholder_id(dtype: np.dtype) -> bytes:
    """Return the maximum value of the id type as bytes. No token uses this id."""
    return b"\xff" * dtype.itemsize


def _compress_byte_planes(
    ids: pa.Array, starts: np.ndarray, dtype: np.dtype
) -> list[list[bytes]]:
    """Split packed ids into fragments at the word indices `starts`, and compress each fragment by byte plane."""
    compressor = zstandard.ZstdCompressor(level=1)
    data, offsets = flatten_bytes(ids)
    fragments = np.split(
        data.reshape(-1, dtype.itemsize), offsets[starts[1:]] // dtype.itemsize
    )
    return [
        [compressor.compress(plane.tobytes()) for plane in fragment.T]
        for fragment in fragments
    ]


def _lookup_word_indices(table: pa.Table, words: pa.Array) -> pa.Array:
    """Return each word's row index in `table`, or null. Hashes the smaller side, the batch's distinct words."""
    encoded = words.dictionary_encode()
    codes = pc.index_in(table["word"], encoded.dictionary).fill_null(-1).to_numpy()
    row_indices = np.full(len(encoded.dictionary), -1, np.int32)
    row_indices[codes[codes >= 0]] = np.flatnonzero(codes >= 0)
    return pa.array(row_indices, mask=row_indices < 0).take(encoded.indices)


def _build_frequent_fragments(
    doc_words: DataFrame, frequent_bc: Broadcast[pa.Table], dtype: np.dtype
) -> DataFrame:
    """Build one fragment per document, at position -1, with ids for frequent words and placeholders for the rest."""

    def pack_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        matches = _lookup_word_indices(frequent_bc.value, batch["words"].flatten())
        ids = (
            frequent_bc.value["ids"]
            .combine_chunks()
            .take(matches)
            .fill_null(_placeholder_id(dtype))
        )
        planes = _compress_byte_planes(
            ids, lengths_to_offsets(batch["words"].value_lengths())[:-1], dtype
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "position": np.full(len(batch), -1, "i4"),
                "planes": planes,
            }
        )

    return _map_batches(doc_words, pack_batch, _FRAGMENT_SCHEMA)


def _get_rare_words(
    doc_words: DataFrame, frequent_bc: Broadcast[pa.Table]
) -> DataFrame:
    """Return `doc_id`, `position` and `word` for every word missing from the broadcast table of frequent words."""

    def select_rare(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = batch["words"].flatten()
        offsets = lengths_to_offsets(batch["words"].value_lengths())
        rare_idx = np.flatnonzero(
            _lookup_word_indices(frequent_bc.value, words).is_null()
        )
        doc_idx = np.searchsorted(offsets, rare_idx, "right") - 1
        positions = {
            "doc_id": batch["doc_id"].take(doc_idx),
            "position": (rare_idx - offsets[doc_idx]).astype("i4"),
        }
        return pa.record_batch({**positions, "word": words.take(rare_idx)})

    return _map_batches(
        doc_words, select_rare, "doc_id long, position int, word string"
    )


def _build_rare_fragments(words: DataFrame, dtype: np.dtype) -> DataFrame:
    """Pack each document's ordered, placeholder-terminated words into fragments at their first word's position."""

    def pack_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        doc_ids = batch["doc_id"].to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], doc_ids[1:] != doc_ids[:-1]]))
        positions = batch.select(["doc_id", "position"]).take(starts)
        return positions.append_column(
            "planes", pa.array(_compress_byte_planes(batch["ids"], starts, dtype))
        )

    sorted_words = words.repartition("doc_id").sortWithinPartitions(
        "doc_id", "position"
    )
    terminated = sorted_words.withColumn(
        "ids", F.concat("ids", F.lit(_placeholder_id(dtype)))
    )
    return _map_batches(terminated, pack_batch, _FRAGMENT_SCHEMA)


def _unpack_fragments(
    documents: list[list[list[bytes]]], dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decompress the documents' fragments and return the concatenated ids and the document offsets."""
    decompress = zstandard.ZstdDecompressor().decompress
    planes = [
        [
            b"".join(decompress(fragment[byte]) for fragment in fragments)
            for fragments in documents
        ]
        for byte in range(dtype.itemsize)
    ]
    ids = np.column_stack(
        [np.frombuffer(b"".join(plane), np.uint8) for plane in planes]
    )
    return ids.ravel().view(dtype), lengths_to_offsets(list(map(len, planes[0])))


def _merge_fragments(fragments: DataFrame, dtype: np.dtype) -> DataFrame:
    """Replace the n-th placeholder in each document's frequent-word fragment with the ids of its n-th rare word."""
    placeholder = np.iinfo(dtype).max

    def merge_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        documents = batch["fragments"].to_pylist()
        frequent, frequent_offsets = _unpack_fragments(
            [doc[:1] for doc in documents], dtype
        )
        rare, rare_offsets = _unpack_fragments([doc[1:] for doc in documents], dtype)
        word_ends = np.flatnonzero(rare == placeholder)
        ids = np.insert(
            frequent,
            np.flatnonzero(frequent == placeholder).repeat(
                np.diff(word_ends, prepend=-1)
            ),
            rare,
        )
        # Two placeholders are removed per rare word: its terminator and the one it replaces.
        offsets = (
            frequent_offsets
            + rare_offsets
            - 2 * np.searchsorted(word_ends, rare_offsets)
        )
        merged = np.split(ids[ids != placeholder], offsets[1:-1])
        return pa.record_batch({"doc_id": batch["doc_id"], **id_columns(merged)})

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(merge_batch, _slice_batches(batches, _DOCUMENTS_PER_BATCH))

    ordered = F.sort_array(F.collect_list(F.struct("position", "planes")))["planes"]
    return (
        fragments.groupBy("doc_id")
        .agg(ordered.alias("fragments"))
        .mapInArrow(merge, f"doc_id long, {ID_COLUMNS}")
    )


def encode_documents(
    documents: DataFrame,
    tokenizer_path: str | os.PathLike,
    max_broadcast_words: int = 1_000_000,
) -> DataFrame:
    """Tokenize each document, returning `doc_id`, token `ids`, and the ids `packed` as little-endian 32-bit integers.

    The ids match the tokenizer's output without added special tokens; null, empty or blank text yields no ids. Texts
    are split only on spaces and line feeds, leaving all normalization and further splitting to the tokenizer.
    `max_broadcast_words` caps the broadcast table, which holds words of up to 32 bytes, and does not affect the result.
    As a side effect, this limits the session's Arrow batches to 8 MB, since a task holds several copies of each.
    """
    spark = documents.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", _BYTES_PER_BATCH)
    definition = _word_level_definition(tokenizer_path)
    tokenizer = load_tokenizer(definition)
    dtype = narrowest_id_type(
        tokenizer, extra_id=max(tokenizer.get_vocab().values()) + 1
    )
    texts = texts_by_id(documents)
    words = F.split(F.replace("text", F.lit("\n"), F.lit(" ")), " ")
    word_counts = texts.select(F.explode(words).alias("word")).groupBy("word").count()
    doc_words = texts.select("doc_id", words.alias("words"))

    rare_path = scratch_path(spark)
    with scratch_scope(spark):
        word_table = materialise(_encode_words(word_counts, definition, dtype))
        is_frequent = _is_frequent(word_table, max_broadcast_words)
        frequent_bc = spark.sparkContext.broadcast(
            word_table.filter(is_frequent).select("word", "ids").toArrow()
        )
        rare_df = _get_rare_words(doc_words, frequent_bc).join(
            word_table.filter(~is_frequent), "word"
        )
        rare_fragments = materialise(
            _build_rare_fragments(
                materialise(rare_df.select("doc_id", "position", "ids")), dtype
            ),
            rare_path,
        )
    return _merge_fragments(
        _build_frequent_fragments(doc_words, frequent_bc, dtype).union(rare_fragments),
        dtype,
    )


def decode_documents(
    encoded: DataFrame, tokenizer_path: str | os.PathLike
) -> DataFrame:
    """Replace `ids` with a `decoded` column of space-separated tokens, including special tokens.

    Unknown and null ids are skipped, and a null or empty array decodes to an empty string. The lookup table is only
    as large as the vocabulary, so it is broadcast, which avoids exploding and shuffling one row per token.
    """
    vocabulary = load_tokenizer(_word_level_definition(tokenizer_path)).get_vocab()
    table = pa.table(
        {
            "id": pa.array(vocabulary.values(), pa.int32()),
            "piece": [f"{token} " for token in vocabulary],
        }
    )
    vocabulary_bc = encoded.sparkSession.sparkContext.broadcast(table.to_batches()[0])

    def decode(ids: pa.ListArray) -> pa.Array:
        matches = pc.index_in(ids.flatten(), vocabulary_bc.value["id"])
        data, offsets = flatten_bytes(
            vocabulary_bc.value["piece"].take(matches).fill_null("")
        )
        doc_offsets = offsets[lengths_to_offsets(ids.value_lengths().fill_null(0))]
        return pa.array(
            [data[start:end][:-1].tobytes() for start, end in pairwise(doc_offsets)],
            pa.string(),
        )

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, _DOCUMENTS_PER_BATCH):
            yield pa.record_batch(
                {"others": batch["others"], "decoded": decode(batch["ids"])}
            )

    passthrough = F.struct(
        F.lit(0).alias("ids"), *map(quoted, encoded.drop("ids", "decoded").columns)
    )
    wrapped = encoded.select(
        passthrough.alias("others"), F.col("ids").cast("array<int>")
    )
    decoded = wrapped.mapInArrow(
        decode_partition, extend_schema(wrapped.drop("ids"), "decoded string")
    )
    return decoded.select("others.*", "decoded").drop("ids")
