"""Read and write token ids as seekable Zstandard shards, with one frame per document.

A dataset directory contains `shards/` and a Parquet `manifest` listing them. Each shard covers a range of documents in
ascending `doc_id` order. A frame stores a document's token ids followed by `end_id` as little-endian unsigned
integers: 16-bit if the vocabulary fits, otherwise 32-bit. The metadata frame records that width and the document ids,
so each shard is self-contained.

Every task attempt writes to a unique file name, and only output that Spark commits is added to the manifest. A lost
executor can leave an orphan file, but the manifest never lists an incorrect or partially written one. Tasks open files
through PyArrow, so the directory can be on any file system that both PyArrow and Spark support.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, islice
from pathlib import Path
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswatch.llm.corpus import split_batches_by_bytes, texts_by_id
from presswatch.llm.ragged import lengths_to_offsets
from presswatch.llm.seekable import SeekableReader, SeekableWriter
from presswatch.llm.staging import materialise
from presswatch.llm.vocabularies import (
    ID_COLUMNS,
    TextEncoder,
    id_columns,
    load_tokenizer,
    narrowest_id_type,
)
from presswatch.operators.ordering import running_total
from presswatch.sources import files

MANIFEST_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
)

_DOCUMENTS_PER_BATCH = 256


class TokenShard:
    """Provides random access to an open shard by `doc_id`. Works without Spark, so training data loaders can use it."""

    def __init__(self, file: BinaryIO):
        self._frames = SeekableReader(file)
        metadata = self._frames.note()
        self._dtype = np.dtype(f"<u{metadata[0]}")
        self._starts = (
            lengths_to_offsets(self._frames.content_sizes) // self._dtype.itemsize
        )
        self.doc_ids = np.frombuffer(metadata, "<i8", offset=1)

    def read(
        self, doc_ids: Sequence[int] | None = None
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield the id, shard-relative token offset and token ids of each requested document found in this shard."""
        indices = (
            range(len(self.doc_ids))
            if doc_ids is None
            else np.flatnonzero(np.isin(self.doc_ids, doc_ids))
        )
        for index in indices:
            token_ids = np.frombuffer(self._frames.frame(index), self._dtype)
            yield int(self.doc_ids[index]), int(self._starts[index]), token_ids


def _shard_folder_uri(spark: SparkSession, path: str) -> str:
    """Return the shard directory's fully qualified URI, so tasks do not resolve a bare path against local disk."""
    fs, shard_dir = files.get_fs_and_path(spark, f"{path}/shards")
    return fs.makeQualified(shard_dir).toUri().toASCIIString()


def write_token_shards(
    documents: DataFrame, path: str, tokenizer_path: str | os.PathLike, end_id: int
) -> DataFrame:
    """Tokenise each text, append `end_id`, write the shards to a new dataset at `path` and return its manifest.

    Writes one shard per non-empty shuffle partition. The manifest also has `start`, the total token count of earlier
    shards. A null or empty text is stored as just `end_id`, and empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    if files.exists(spark, f"{path}/manifest"):
        raise FileExistsError(f"{path} already holds token shards.")
    # Python workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )
    shard_dir_uri = _shard_folder_uri(spark, path)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split_batches = split_batches_by_bytes(batches, "text")
        if (first_batch := next(split_batches, None)) is None:
            return
        if "encoder" not in broadcast.value:
            tokenizer = load_tokenizer(broadcast.value["definition"])
            broadcast.value["encoder"] = TextEncoder(
                tokenizer, narrowest_id_type(tokenizer, end_id)
            )
        encoder = broadcast.value["encoder"]
        dtype = encoder.dtype
        end_bytes = np.array(end_id, encoder.dtype).tobytes()
        file_name = f"{first_batch['doc_id'][0].as_py():020d}-{uuid.uuid4().hex}.zst"
        fs, shard_dir = pyarrow.fs.FileSystem.from_uri(shard_dir_uri)
        fs.create_dir(shard_dir)
        doc_ids, size = [], 0
        with fs.open_output_stream(
            f"{shard_dir}/{file_name}", compression=None, buffer_size=1 << 20
        ) as stream:
            writer = SeekableWriter(stream)
            for batch in chain([first_batch], split_batches):
                doc_ids += batch["doc_id"].to_pylist()
                for packed in encoder.encode(batch["text"]):
                    writer.add(packed + end_bytes)
                    size += len(packed) + len(end_bytes)
            writer.finish(bytes([dtype.itemsize]) + np.array(doc_ids, "<i8").tobytes())
        entry = {
            "file": file_name,
            "first_doc_id": doc_ids[0],
            "last_doc_id": doc_ids[-1],
        }
        yield pa.RecordBatch.from_pylist(
            [{**entry, "n_documents": len(doc_ids), "n_tokens": size // dtype.itemsize}]
        )

    texts = texts_by_id(documents).repartitionByRange(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "doc_id"
    )
    shards = materialise(
        texts.sortWithinPartitions("doc_id").mapInArrow(
            write_partition, MANIFEST_SCHEMA
        )
    )
    manifest = running_total(shards, [], ["first_doc_id"], "n_tokens", "stop")
    return materialise(
        manifest.withColumn("start", F.col("stop") - F.col("n_tokens")).drop("stop"),
        f"{path}/manifest",
    )


def read_token_shards(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read the requested documents (all by default) as `doc_id`, `start` (the global token offset) and `ids`.

    `packed` holds the same ids as little-endian 32-bit integers. Only shards whose range contains a requested id are
    opened, and only the requested frames are read. Unknown ids are ignored. A frame that fails its checksum raises
    `CorruptFileError` in the task that reads it.
    """
    shard_dir_uri = _shard_folder_uri(spark, path)
    id_filter = None if doc_ids is None else np.array(doc_ids, np.int64)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, shard_dir = pyarrow.fs.FileSystem.from_uri(shard_dir_uri)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            if (
                id_filter is not None
                and not (
                    (id_filter >= shard["first_doc_id"])
                    & (id_filter <= shard["last_doc_id"])
                ).any()
            ):
                continue
            with fs.open_input_file(f"{shard_dir}/{shard['file']}") as file:
                records = TokenShard(file).read(id_filter)
                while chunk := list(islice(records, _DOCUMENTS_PER_BATCH)):
                    chunk_doc_ids, starts, token_ids = zip(*chunk)
                    columns = {
                        "doc_id": np.array(chunk_doc_ids),
                        "start": np.add(starts, shard["start"]),
                    }
                    yield pa.record_batch({**columns, **id_columns(token_ids)})

    manifest = spark.read.schema(f"{MANIFEST_SCHEMA}, start long").parquet(
        f"{path}/manifest"
    )
    partitioned_by_shard = manifest.repartitionByRange(
        max(manifest.count(), 1), "first_doc_id"
    )
    return partitioned_by_shard.mapInArrow(
        read_partition, f"doc_id long, start long, {ID_COLUMNS}"
    )
