"""Utilities for reading corpus tables and processing their text in size-bounded Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from presswatch.llm.staging import materialise
from presswatch.session import configure_session

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BATCH_BYTES = 2 << 20


def read_corpus_table(
    spark: SparkSession, base_path: str | os.PathLike, name: str
) -> DataFrame:
    """Read `<name>.parquet` from `base_path`, which can be on any file system Spark supports."""
    return configure_session(spark).read.parquet(
        f"{os.fspath(base_path).rstrip('/')}/{name}.parquet"
    )


def quoted(name: str) -> str:
    """Quote a column name with backticks so Spark treats dots and other special characters literally."""
    return f"`{name.replace('`', '``')}`"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null `key` and deduplicate, keeping the greatest row per key in struct order.

    If there are no duplicates, only the keys are shuffled. Otherwise the full rows are shuffled once and materialised.
    """
    df = df.where(F.col(key).isNotNull()).withColumn(key, F.col(key).cast("long"))
    if df.groupBy(key).count().where("count > 1").count() == 0:
        return df
    value_cols = [column for column in df.columns if column != key]
    return materialise(
        df.groupBy(key)
        .agg(F.max(F.struct(*value_cols)).alias("row"))
        .select(key, "row.*")
    )


def texts_by_id(documents: DataFrame) -> DataFrame:
    """Return non-null `doc_id` and `text` columns, deduplicated by `doc_id`."""
    return deduplicate_by_id(documents.select("doc_id", text_or_empty().alias("text")))


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str | int
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds about 2 MB of a string or binary column, plus at most one oversized value."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch.column(column)).to_numpy(), dtype=np.int64)
            // _BATCH_BYTES
        )
        chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, stop in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, stop - start)


def map_texts(
    documents: DataFrame,
    batch_fn: Callable[[pa.Array], Iterable],
    output_ddl: str,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Apply `batch_fn` to batches of texts and return the `keep` columns followed by the `output_ddl` columns."""
    output_schema = StructType.fromDDL(output_ddl)
    arrow_types = to_arrow_schema(output_schema).types
    keep_cols = [name for name in keep if name.lower() not in output_schema.names]
    df = documents.select(
        *(F.col(quoted(name)).alias(f"_{i}") for i, name in enumerate(keep_cols)),
        text_or_empty(),
    )
    schema = StructType([*df.schema.fields[:-1], *output_schema.fields]).toNullable()
    names = schema.names

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, len(keep_cols)):
            *passthrough, texts = batch.columns
            results = [
                pa.array(values, dtype)
                for values, dtype in zip(batch_fn(texts), arrow_types, strict=True)
            ]
            yield pa.record_batch([*passthrough, *results], names=names)

    return (
        df.toDF(*names[: len(keep_cols)], "text")
        .mapInArrow(map_batches, schema)
        .toDF(*keep_cols, *output_schema.names)
    )
