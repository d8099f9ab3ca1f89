"""Sharded execution of vectorised Python functions over groups of any size, with per-group parameters."""

from __future__ import annotations

import copy
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from presswatch.functions.arrow import (
    ascending_sort_keys,
    extend_schema,
    repeat_first_row,
    with_columns,
)
from presswatch.operators.joins import Lookup
from presswatch.operators.ordering import (
    repartition_round_robin,
    explode_range,
    repartition_by_keys,
    choose_num_partitions,
)
from presswatch.sources.scratch import materialize

# Number of partial results merged, or parameter row replicas created, per task.
FAN_IN = 32

# Spark reads and converts thousands of rows per batch, so serialised shards are split into small chunks.
_CHUNK_BYTES = 4096


def _apply_cogrouped_partitioned(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    partitioner: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Like `apply_cogrouped`, but assume `left` has already been partitioned with `partitioner`."""
    empty_table = to_arrow_schema(schema).empty_table()

    def apply_if_matched(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        return (
            func(left_table, right_table)
            if left_table.num_rows and right_table.num_rows
            else empty_table
        )

    # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    right = right.selectExpr(*(f"{column} AS {column}" for column in right.columns))
    return (
        left.groupBy(*keys)
        .cogroup(partitioner(right).groupBy(*keys))
        .applyInArrow(apply_if_matched, schema)
    )


def apply_cogrouped(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Cogroup by `keys` and call `func` for each key present on both sides. Callers must bound the rows per key."""
    return _apply_cogrouped_partitioned(
        repartition_by_keys(left, keys),
        right,
        keys,
        func,
        schema,
        lambda df: repartition_by_keys(df, keys),
    )


def _serialise_to_chunks(table: pa.Table, header_cols: Sequence[str]) -> pa.Table:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table.combine_chunks())
    payload = sink.getvalue()
    offsets = np.append(np.arange(0, payload.size, _CHUNK_BYTES), payload.size).astype(
        np.int32
    )
    chunks = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), payload]
    )
    return with_columns(
        repeat_first_row(table, header_cols, len(chunks)),
        offset=offsets[:-1],
        piece=chunks,
    )


def _deserialise_from_chunks(chunks: pa.Table) -> pa.Table:
    return pa.ipc.open_stream(
        chunks.sort_by("offset")["piece"].combine_chunks().buffers()[2]
    ).read_all()


class Shards:
    """Each group's rows, hash-partitioned into shards with a target size of `max_rows`.

    Total model size grows with the number of groups, so models cannot be broadcast. Instead, each shard is cogrouped
    with a replica of its group's parameter row, so a task holds one shard and one model at a time.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], id_cols: Sequence[str], max_rows: int
    ):
        self.keys, self.identity = keys, id_cols
        self._counts = Lookup(
            df.groupBy(*keys).agg(F.ceil(F.count("*") / max_rows).alias("n_shards")),
            keys,
        )
        self._rows = self._counts.attach(df).withColumn(
            "shard", F.pmod(F.xxhash64(*id_cols), F.col("n_shards"))
        )
        self._is_packed = False
        self._is_dealt = False
        self._n_tasks = None
        self._read_sizes()

    def divided(self) -> Shards:
        """Filter to groups with more than one shard."""
        subset = copy.copy(self)
        subset._rows = self._rows.where(F.col("n_shards") > 1)
        subset.n_shards, subset.n_groups, subset._n_whole = (
            self.n_shards - self._n_whole,
            self.n_groups - self._n_whole,
            0,
        )
        return subset

    def only(self, groups: DataFrame) -> Shards:
        """Filter to `groups`, which must have one row per group and an `n_shards` column."""
        subset = copy.copy(self)
        subset._counts = Lookup(groups.select(*self.keys, "n_shards"), self.keys)
        subset._rows = subset._counts.attach(self._rows, "left_semi")
        subset._read_sizes()
        return subset

    def packed(self) -> Shards:
        """Serialise the shards for repeated `apply` calls, which then use few tasks and pass rows sorted by `identity`.

        Each shard is materialised once in Arrow IPC format, so it reaches Python as bytes instead of row by row.
        """
        result = copy.copy(self)
        shard_keys = [*self.keys, "shard"]
        sort_keys = ascending_sort_keys(self.identity)
        header_cols = [*shard_keys, "n_shards"]
        # Extra partitions make it less likely that a small job's few shards hash to the same task.
        result._is_packed, result._n_tasks = True, choose_num_partitions(
            self._rows.sparkSession, 2 * self.n_shards
        )
        if not self._is_packed:
            schema = extend_schema(
                self._rows.select(*header_cols), "offset int, piece binary"
            )
            grouped = repartition_by_keys(self._rows, shard_keys).groupBy(*shard_keys)
            result._rows = materialize(
                grouped.applyInArrow(
                    lambda table: _serialise_to_chunks(
                        table.sort_by(sort_keys), header_cols
                    ),
                    schema,
                )
            )
        return result

    def dealt(self) -> Shards:
        """Distribute the `packed` shards round-robin over one task per core.

        Similarly sized shards need no extra partitions to balance the load.
        """
        result = self.packed()
        result._is_dealt, result._n_tasks = True, choose_num_partitions(
            self._rows.sparkSession, self.n_shards, per_core=1
        )
        return result

    @contextmanager
    def cached(self) -> Iterator[None]:
        """Cache the partitioned shards so that repeated `apply` calls shuffle only the parameters."""
        cached_df = self._arranged().persist()
        try:
            # Spark only uses a cache's partitioning once the cache is materialised.
            cached_df.count()
            yield
        finally:
            cached_df.unpersist()

    def apply(
        self,
        params_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType,
        replication_tasks: int | None = None,
    ) -> DataFrame:
        """Call `func(shard, parameter_row)` for each shard. Groups without parameters produce no rows.

        Both arguments include the group's `n_shards`. If `params_df` already has that column from an earlier call, a
        join is skipped. Callers that know the parameter size can set `replication_tasks`, the number of tasks that
        replicate the parameters for groups with many shards.
        """
        with_counts_df = (
            params_df
            if "n_shards" in params_df.columns
            else self._counts.attach(params_df)
        )
        if self.most_shards <= FAN_IN:
            replicas = with_counts_df.withColumn(
                "shard", F.expr("explode(sequence(0L, n_shards - 1))")
            )
        else:
            replicas = explode_range(
                with_counts_df,
                self.keys,
                "n_shards",
                "shard",
                FAN_IN,
                replication_tasks or self._n_tasks,
            )
        shard_func = (
            (lambda chunks, params: func(_deserialise_from_chunks(chunks), params))
            if self._is_packed
            else func
        )
        return _apply_cogrouped_partitioned(
            self._arranged(),
            replicas,
            self._shard_key(),
            shard_func,
            schema,
            self._partitioned,
        )

    def _read_sizes(self) -> None:
        stats = self._counts.table.selectExpr(
            "max(n_shards)", "sum(n_shards)", "count(*)", "count_if(n_shards = 1)"
        )
        self.most_shards, self.n_shards, self.n_groups, self._n_whole = (
            value or 0 for value in stats.first()
        )

    def _shard_key(self) -> list[str]:
        # Spark only reuses a partitioning if its columns are a subset of the grouping columns.
        return (
            [*self.keys, "shard", "_task"] if self._is_dealt else [*self.keys, "shard"]
        )

    def _partitioned(self, df: DataFrame) -> DataFrame:
        if self._is_dealt:
            return repartition_round_robin(
                df, self.keys, "shard", "_task", self._n_tasks
            )
        return repartition_by_keys(df, self._shard_key(), self._n_tasks)

    def _arranged(self) -> DataFrame:
        return self._partitioned(self._rows).sortWithinPartitions(*self._shard_key())


def merge_shards(
    partials: DataFrame,
    keys: Sequence[str],
    n_keys: int,
    n_shards: int,
    merge_func: Callable[[pa.Table], pa.Table],
    max_rows_per_key: int = 1,
    max_tasks: int | None = None,
) -> DataFrame:
    """Tree-reduce one row per key and `shard` to at most `max_rows_per_key`, merging `FAN_IN` rows at a time.

    `merge_func` receives rows in shard order, so floating-point sums are deterministic.
    """

    def merge_in_order(table: pa.Table) -> pa.Table:
        return merge_func(table.sort_by("_order"))

    schema = partials.schema
    shard_keys = [*keys, "shard"]
    while n_shards > max_rows_per_key:
        n_shards = -(-n_shards // FAN_IN)
        resharded_df = partials.withColumns(
            {"_order": F.col("shard"), "shard": F.expr(f"shard div {FAN_IN}")}
        )
        n_tasks = choose_num_partitions(partials.sparkSession, n_keys * n_shards)
        resharded_df = repartition_by_keys(
            resharded_df, shard_keys, min(n_tasks, max_tasks or n_tasks)
        )
        partials = resharded_df.groupBy(*shard_keys).applyInArrow(
            merge_in_order, schema
        )
    return partials
