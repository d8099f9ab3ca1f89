"""Append-only tables deduplicated by key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from itertools import groupby
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from presswatch.operators.cleaning import first_per_key
from presswatch.operators.joins import join_on
from presswatch.sources import files
from presswatch.sources.parquet import rebalance_for_write, read_or_empty
from presswatch.sources.scratch import materialize

# Maximum partitions and months that get individual pruning predicates when a load looks up existing keys.
_MAX_NAMED_FOLDERS, _MAX_NAMED_MONTHS = 2_000, 100


@dataclass(frozen=True)
class Zone:
    """A table that keeps the first row written for each key, so that overlapping and repeated loads are idempotent.

    Key comparison is null-safe. The key must determine `time`, whose month is the innermost partition, because a load
    is deduplicated only against existing rows in its own partitions and time range. Concurrent writes are unsupported.

    If loads can arrive out of order, `serial` names the sequence column that determines each key's first row.
    Superseded rows stay in their files; their ids are written to a small tombstone table and filtered out on read.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    time: str
    partitions: Sequence[str] = ("factory",)
    serial: str | None = None

    @cached_property
    def columns(self) -> list[str]:
        """Names of the stored columns."""
        return StructType.fromDDL(self.schema).names

    def read(self, since: Column | None = None) -> DataFrame:
        """Read all rows, or only those at or after `since`, pruning earlier month partitions."""
        df = self._scan()
        if since is not None:
            df = df.filter(
                (F.col("month") >= F.trunc(since, "month"))
                & (F.col(self.time) >= since)
            )
        return self._restore(df)

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read a superset of the rows that could share a key with `df`, pruned by month, partition and time range."""
        epoch_micros = F.unix_micros(self.time)
        by_partition = df.groupBy(
            F.trunc(self.time, "month").cast("string").alias("month"), *self.partitions
        )
        partition_ranges = by_partition.agg(
            F.min(epoch_micros).alias("first"), F.max(epoch_micros).alias("last")
        )
        range_rows, partition_columns = (
            partition_ranges.orderBy("month").limit(_MAX_NAMED_FOLDERS + 1).collect(),
            self.partitions,
        )
        if len(range_rows) > _MAX_NAMED_FOLDERS:
            monthly_ranges = partition_ranges.groupBy("month").agg(
                F.min("first").alias("first"), F.max("last").alias("last")
            )
            range_rows, partition_columns = monthly_ranges.collect(), ()
        ranges_by_month = {
            month: list(group)
            for month, group in groupby(range_rows, lambda row: row.month)
        }
        if len(ranges_by_month) > _MAX_NAMED_MONTHS:
            return self._restore(
                self._scan().filter(
                    F.isnull("month")
                    | F.col("month").cast("string").isin(*ranges_by_month)
                )
            )

        def build_month_filter(month: str | None) -> Column:
            ranges = ranges_by_month[month]
            predicates = (
                F.coalesce(name, F.lit("")).isin([row[name] for row in ranges])
                for name in partition_columns
            )
            partition_filter = reduce(
                and_, predicates, F.col("month").eqNullSafe(F.lit(month).cast("date"))
            )
            if month is None:
                return partition_filter
            time_bounds = min(row.first for row in ranges), max(
                row.last for row in ranges
            )
            return partition_filter & F.col(self.time).between(
                *(F.timestamp_micros(F.lit(bound)) for bound in time_bounds)
            )

        return self._restore(
            self._scan().filter(
                reduce(or_, map(build_month_filter, ranges_by_month), F.lit(False))
            )
        )

    def append(self, df: DataFrame, first_by: str | None = None) -> Zone:
        """Append the rows whose keys are not in the table yet.

        The input is deduplicated by keeping the lowest `first_by` per key. Without it, keys must already be unique.
        """
        if first_by:
            df = first_per_key(df, self.key, [first_by])
        df = df.select(self.columns)
        if files.exists(self.spark, self.path):
            df = materialize(df)
            df = join_on(
                df, self.read_around(df).select(*self.key), self.key, "left_anti"
            )
        return self._write(df)

    def append_out_of_order(self, df: DataFrame) -> Zone:
        """Upsert rows, keeping the lowest `serial` for each key regardless of load order."""
        df = first_per_key(df, self.key, [self.serial]).select(self.columns)
        if not files.exists(self.spark, self.path):
            return self._write(df)
        df = materialize(df)
        existing_keys = self.read_around(df).select(
            *self.key, F.col(self.serial).alias("_stored")
        )
        is_new_or_earlier = F.isnull("_stored") | (
            F.col(self.serial) < F.col("_stored")
        )
        upserts = materialize(
            join_on(df, existing_keys, self.key, "left").filter(is_new_or_earlier)
        )
        tombstones = upserts.select(F.col("_stored").alias(self.serial)).dropna()
        # If the job fails between these two writes, the retry finds the key missing and inserts it.
        if not tombstones.isEmpty():
            tombstones.write.parquet(self._displaced_path, "append")
        return self._write(upserts.drop("_stored"))

    def compact_into(self, path: str) -> Zone:
        """Write a compacted copy to a new `path`, merging small files and dropping superseded rows.

        This zone is left unchanged, so readers can keep using it until they switch to the copy.
        """
        compacted = replace(self, path=path)
        if files.exists(self.spark, path) or files.exists(
            self.spark, compacted._displaced_path
        ):
            raise FileExistsError(
                f"{path} is in use; a zone is compacted into a new folder."
            )
        return compacted._write(self.read())

    @property
    def _displaced_path(self) -> str:
        return f"{self.path}_displaced"

    def _write(self, df: DataFrame) -> Zone:
        partition_columns = [*self.partitions, "month"]
        rebalanced_df = rebalance_for_write(
            df.withColumn("month", F.trunc(self.time, "month")),
            partition_columns,
            [self.time],
        )
        rebalanced_df.write.partitionBy(*partition_columns).mode("append").parquet(
            self.path
        )
        return self

    def _scan(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, f"{self.schema}, month date")

    def _restore(self, df: DataFrame) -> DataFrame:
        if self.serial and files.exists(self.spark, self._displaced_path):
            tombstones = read_or_empty(
                self.spark, self._displaced_path, f"{self.serial} bigint"
            )
            df = df.join(tombstones, self.serial, "left_anti")
        # Empty partition values are read back as null. These columns are never null, so restore the empty strings.
        return df.fillna("", list(self.partitions)).select(self.columns)
