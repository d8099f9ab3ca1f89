"""Merge-on-read tables for streaming upserts."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from presswatch.sources import files

PARTS_PER_MERGE = 16


class UpsertTable:
    """A merge-on-read table that stores each micro-batch's changes and combines them with `merge`.

    Each batch atomically writes only its own changes to a part named `<first batch>-<last batch>`. Writes are
    idempotent: a batch replayed after a restart skips the write if its part exists. Every sixteen parts of equal span
    are compacted into one, so `merge` must return the same rows when some of its input has already been merged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._merge = merge
        self._own_parts: set[str] = set()

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._merged(self._parts(since=0))

    def revise(self, batch_id: int, changes: DataFrame) -> None:
        """Upsert a batch's changes and compact parts when due."""
        if not self._parts(since=batch_id):
            self._publish(self._merge(changes), batch_id, batch_id)
        span = 1
        while (batch_id + 1) % (span * PARTS_PER_MERGE) == 0:
            span *= PARTS_PER_MERGE
        if len(parts_to_compact := self._parts(since=batch_id + 1 - span)) > 1:
            self._publish(self._merged(parts_to_compact), batch_id + 1 - span, batch_id)
            for part in self._own_parts.intersection(parts_to_compact):
                fs, hadoop_path = files.get_fs_and_path(self._spark, part)
                fs.delete(hadoop_path, True)
                self._own_parts.remove(part)

    def _parts(self, since: int) -> list[str]:
        """List the parts containing batch `since` or later, excluding those superseded by compaction."""
        matches = (
            re.fullmatch(r"(\d+)-(\d+)", name)
            for name in files.list_directory(self._spark, self._path)
        )
        parts, last_covered_id = [], since - 1
        for match in sorted(
            filter(None, matches), key=lambda match: (int(match[1]), -int(match[2]))
        ):
            if int(match[2]) > last_covered_id:
                parts.append(f"{self._path}/{match[0]}")
                last_covered_id = int(match[2])
        return parts

    def _merged(self, parts: list[str]) -> DataFrame:
        return self._merge(self._spark.read.schema(self._schema).parquet(*parts))

    def _publish(self, df: DataFrame, first_batch_id: int, last_batch_id: int) -> None:
        part = f"{self._path}/{first_batch_id}-{last_batch_id}"
        staging_path = f"{self._path}/_draft-{uuid.uuid4().hex}"
        df.write.parquet(staging_path)
        fs, hadoop_path = files.get_fs_and_path(self._spark, part)
        if not fs.rename(
            files.get_fs_and_path(self._spark, staging_path)[1], hadoop_path
        ):
            raise OSError(f"Could not rename {staging_path} to {part}.")
        self._own_parts.add(part)
