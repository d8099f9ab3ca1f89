"""Exact substring deduplication using a suffix array sharded by content.

1. Split texts into segments so that identical windows share an anchor (see `segments`). Only segments whose anchor
   occurs more than once can contain a repeat; the bytes of the others are never shuffled by anchor.
2. Deduplicate identical segments into a single row with a count.
3. Sort the segments by anchor. Each task builds an enhanced suffix array over a few thousand at a time and scans
   its interval tree for maximal repeats (see `suffix_array`).
4. Split skewed anchors, which have too many distinct segments for one task, into single windows that Spark groups.

Fingerprints are used only to route segments; repeats are determined by comparing bytes. Texts are UTF-8, positions
are zero-based byte offsets, and repeats never cross document boundaries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presswatch.llm.corpus import split_batches_by_bytes, texts_by_id
from presswatch.llm.expressions import bind_once
from presswatch.llm.ragged import flatten_bytes
from presswatch.llm.segments import MIN_WINDOW, split_segments
from presswatch.llm.staging import materialise
from presswatch.llm.suffix_array import build_suffix_array, maximal_repeats
from presswatch.operators.ordering import repartition_by_keys
from presswatch.sources.scratch import scratch_path, scratch_scope

# A member is a repeat within a distinct segment. Its columns are the segment's key, first location and copy count,
# the repeat's offset and length in the segment, and the first location and size of the whole repeat group.
_SEGMENT_COLUMNS = ("anchor", "digest", "doc_id", "start", "copies", "size")
_MEMBER_COLUMNS = (
    *_SEGMENT_COLUMNS,
    "offset",
    "length",
    "first_doc_id",
    "first_start",
    "n_occurrences",
)
_GROUP_COLUMNS = ("first_doc_id", "first_start", "length", "n_occurrences")
_BATCH_SEGMENTS = 1024


def _find_shared_segments(texts: DataFrame, min_length: int) -> DataFrame:
    """Return `doc_id`, `start`, `size`, `anchor`, `content` and `digest` for segments whose anchor is not unique."""
    if min_length < MIN_WINDOW:
        raise ValueError(f"Repeats must be at least {MIN_WINDOW} bytes long.")

    def segment_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            row_indices, *columns = split_segments(
                *flatten_bytes(batch["text"]), min_length
            )
            yield pa.record_batch(
                [batch["doc_id"].take(row_indices), *columns],
                names=["doc_id", "start", "size", "anchor"],
            )

    def add_content(data: Column) -> Column:
        return F.transform(
            "places",
            lambda loc: loc.withField(
                "content", F.substring(data, loc.start + 1, loc["size"])
            ),
        )

    result_path = scratch_path(texts.sparkSession)
    with scratch_scope(texts.sparkSession):
        segments = materialise(
            texts.mapInArrow(
                segment_batches, "doc_id long, start long, size long, anchor long"
            )
        )
        repeated_anchors = materialise(
            segments.groupBy("anchor").count().filter("count > 1")
        )
        shared_segments = materialise(segments.join(repeated_anchors, "anchor", "semi"))
        locations = shared_segments.groupBy("doc_id").agg(
            F.sort_array(F.collect_list(F.struct("start", "size", "anchor")))
        )
        joined_df = texts.join(locations.toDF("doc_id", "places"), "doc_id")
        contents = joined_df.select(
            "doc_id", F.inline(bind_once(F.col("text").cast("binary"), add_content))
        )
        return materialise(
            contents.withColumn("digest", F.xxhash64("content")), result_path
        )


def _rebatch_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by anchor into small batches, keeping each anchor's rows in the same batch."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for offset in range(0, len(batch), _BATCH_SEGMENTS):
            rows = pa.concat_batches([*pending, batch.slice(offset, _BATCH_SEGMENTS)])
            anchors = rows["anchor"].to_numpy()
            last_anchor_start = int(np.searchsorted(anchors, anchors[-1]))
            if last_anchor_start:
                yield rows.slice(0, last_anchor_start)
            pending = [rows.slice(last_anchor_start)]
    yield from pending


def _scan_batch(segments: pa.RecordBatch, min_length: int) -> pa.RecordBatch:
    """Return the members of all maximal repeats in a batch of distinct segments grouped by anchor."""
    anchors, doc_ids, starts, copies, sizes = (
        segments[name].to_numpy() for name in _SEGMENT_COLUMNS if name != "digest"
    )
    _, anchor_indices, anchor_counts = np.unique(
        anchors, return_inverse=True, return_counts=True
    )
    # If an anchor has only one distinct segment, that segment can only repeat in full.
    suffix_counts = np.where(
        anchor_counts[anchor_indices] > 1, sizes - min_length + 1, 1
    )
    repeats = maximal_repeats(
        build_suffix_array(*flatten_bytes(segments["content"]), suffix_counts),
        copies,
        min_length,
    )

    repeat_doc_ids = doc_ids[repeats.string]
    repeat_starts = starts[repeats.string] + repeats.offset
    earliest = np.lexsort((repeat_starts, repeat_doc_ids, repeats.group))[
        np.searchsorted(repeats.group, repeats.group)
    ]
    group_sizes = np.bincount(repeats.group, copies[repeats.string]).astype(np.int64)
    repeat_columns = [
        repeats.offset,
        repeats.length,
        repeat_doc_ids[earliest],
        repeat_starts[earliest],
        group_sizes[repeats.group],
    ]
    return pa.record_batch(
        [
            *segments.select(_SEGMENT_COLUMNS).take(repeats.string).columns,
            *repeat_columns,
        ],
        names=_MEMBER_COLUMNS,
    )


def _find_window_members(segments: DataFrame, min_length: int) -> DataFrame:
    """Return members for skewed anchors. Each repeated window is a group, partially aggregated before the shuffle."""
    windows = segments.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("size") - min_length))
    )
    windows = windows.withColumn(
        "content", F.substring("content", F.col("offset") + 1, min_length)
    )
    location = F.struct(
        F.col("doc_id").alias("first_doc_id"),
        (F.col("start") + F.col("offset")).alias("first_start"),
    )
    groups = windows.groupBy("content").agg(
        F.min(location).alias("first"), F.sum("copies").alias("n_occurrences")
    )
    repeat_groups = groups.filter("n_occurrences > 1").select(
        "content", "first.*", "n_occurrences"
    )
    return (
        windows.join(repeat_groups, "content")
        .withColumn("length", F.lit(min_length).cast("long"))
        .select(*_MEMBER_COLUMNS)
    )


def _find_repeat_members(
    shared_segments: DataFrame, min_length: int, max_anchor_segments: int
) -> DataFrame:
    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_scan_batch(batch, min_length) for batch in _rebatch_by_anchor(batches))

    distinct_df = materialise(
        shared_segments.groupBy("anchor", "digest", "size", "content")
        .agg(
            F.min(F.struct("doc_id", "start")).alias("first"),
            F.count("*").alias("copies"),
        )
        .select("anchor", "digest", "first.*", "copies", "size", "content")
    )
    skewed_anchors = materialise(
        distinct_df.groupBy("anchor")
        .count()
        .filter(F.col("count") > max_anchor_segments)
    )
    non_skewed_df = repartition_by_keys(
        distinct_df.join(skewed_anchors, "anchor", "anti"), ["anchor"]
    ).sortWithinPartitions("anchor")
    members = non_skewed_df.mapInArrow(
        scan_batches, ", ".join(f"{name} long" for name in _MEMBER_COLUMNS)
    )
    return materialise(
        members.union(
            _find_window_members(
                distinct_df.join(skewed_anchors, "anchor", "semi"), min_length
            )
        )
    )


def _select_occurrences(members: DataFrame) -> DataFrame:
    return members.select(
        *_GROUP_COLUMNS, "doc_id", (F.col("start") + F.col("offset")).alias("start")
    )


def find_repeat_groups(
    documents: DataFrame, min_length: int = 100, max_anchor_segments: int = 2048
) -> DataFrame:
    """Return one row, with `doc_id` and `start`, per occurrence in each group of repeated passages.

    A group is identified by its earliest occurrence (`first_doc_id`, `first_start`) and its `length`, and has
    `n_occurrences` rows. The suffix array finds repeats that are maximal within segments, and repeats that are
    contiguous in all their occurrences are chained together. A passage is therefore reported in full, unless part of
    it also occurs elsewhere or has a skewed anchor, in which case it is covered by overlapping groups.
    """
    shared_segments = _find_shared_segments(texts_by_id(documents), min_length)
    members = _find_repeat_members(
        shared_segments, min_length, max_anchor_segments
    ).drop("doc_id", "start")
    occurrences = materialise(
        _select_occurrences(shared_segments.join(members, ["anchor", "digest"]))
    )
    layout_hash = F.bit_xor(
        F.xxhash64("doc_id", F.col("start") - F.col("first_start"))
    ).alias("layout")
    partition_keys = ["first_doc_id", "n_occurrences", "layout"]
    window_spec = Window.partitionBy(*partition_keys).orderBy("first_start", "length")
    end = F.col("first_start") + F.col("length")
    after_gap = F.col("first_start") > F.max(end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    chains = (
        occurrences.groupBy(*_GROUP_COLUMNS)
        .agg(layout_hash)
        .withColumn("after_gap", after_gap)
        .withColumn("chain", F.count_if("after_gap").over(window_spec))
        .groupBy(*partition_keys, "chain")
        .agg(
            F.min(F.struct("first_start", "length")).alias("head"),
            (F.max(end) - F.min("first_start")).alias("span"),
        )
        .select(*partition_keys, "head.*", "span")
    )
    return (
        occurrences.join(chains, list(_GROUP_COLUMNS))
        .withColumn("length", F.col("span"))
        .select(*_GROUP_COLUMNS, "doc_id", "start")
    )


def _remove_spans(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[list[dict[str, int]], bytes]:
    """Merge overlapping or adjacent spans (pre-sorted by start); return the merged spans and the remaining bytes."""
    max_ends = np.maximum.accumulate(ends)
    after_gap = np.flatnonzero(starts[1:] > max_ends[:-1]) + 1
    merged_starts = [*starts[:1], *starts[after_gap]]
    merged_ends = [*max_ends[after_gap - 1], *max_ends[-1:]]
    remaining_bytes = b"".join(
        data[start:end]
        for start, end in zip([0, *merged_ends], [*merged_starts, len(data)])
    )
    return [
        {"start": start, "end": end} for start, end in zip(merged_starts, merged_ends)
    ], remaining_bytes


def remove_repeats(
    documents: DataFrame, min_length: int = 100, max_anchor_segments: int = 2048
) -> DataFrame:
    """Deduplicate passages of at least `min_length` bytes, keeping only the first occurrence of each.

    Occurrences are ordered by `doc_id`, then start. They may overlap, and are detected on the original input.
    Returns one row per document with `doc_id`, `n_bytes`, the merged spans `removed` (`start`, `end` exclusive) and
    the remaining bytes `kept`, in which a removal may have split a multi-byte character. Nothing is removed from null
    text or text shorter than `min_length`. `max_anchor_segments` bounds the size of a task's suffix array and does
    not affect the result.
    """
    texts = texts_by_id(documents)
    result_path = scratch_path(texts.sparkSession)
    with scratch_scope(texts.sparkSession):
        shared_segments = _find_shared_segments(texts, min_length)
        members = _find_repeat_members(shared_segments, min_length, max_anchor_segments)
        # Later copies of a segment are removed entirely, so its shorter repeats matter only in the first copy.
        first_copy_exprs = (
            "anchor",
            "digest",
            "doc_id AS first_doc_id",
            "start AS first_start",
        )
        first_copies = (
            members.filter("copies > 1 AND offset = 0")
            .selectExpr(*first_copy_exprs)
            .distinct()
        )
        all_copies = shared_segments.join(
            first_copies, ["anchor", "digest"]
        ).withColumnRenamed("size", "length")
        occurrences = _select_occurrences(members).drop("n_occurrences")
        duplicates = occurrences.union(all_copies.select(occurrences.columns)).filter(
            "doc_id > first_doc_id OR start > first_start"
        )
        spans = F.sort_array(
            F.collect_list(
                F.struct("start", (F.col("start") + F.col("length")).alias("end"))
            )
        )
        spans_by_doc = duplicates.groupBy("doc_id").agg(spans.alias("spans"))
        spans_to_remove = materialise(
            spans_by_doc.select("doc_id", "spans.start", "spans.end"), result_path
        )

    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))

    def remove_batch_spans(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "data"):
            starts, ends = (
                [row.values.to_numpy() for row in batch[name]]
                for name in ("start", "end")
            )
            removed, remaining = zip(
                *map(_remove_spans, batch["data"].to_pylist(), starts, ends)
            )
            doc_sizes = batch.select(["doc_id", "n_bytes"])
            yield doc_sizes.append_column(
                "removed", pa.array(removed, spans_type)
            ).append_column("kept", pa.array(remaining))

    texts_with_spans = texts.join(spans_to_remove, "doc_id", "left").select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.col("text").cast("binary").alias("data"),
        *(F.coalesce(name, F.array()).alias(name) for name in ("start", "end")),
    )
    return texts_with_spans.mapInArrow(
        remove_batch_spans,
        "doc_id long, n_bytes long, removed array<struct<start:long, end:long>>, kept binary",
    )
