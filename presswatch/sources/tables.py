"""Batch and streaming reads of the source tables, always using their declared schemas."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from presswatch.operators.cleaning import conform_to_schema
from presswatch.schemas import TABLE_SCHEMAS
from presswatch.session import configure_session
from presswatch.sources import files
from presswatch.sources.changes import from_kafka

# Default micro-batch size limits, so that a restart reprocesses only part of a large backlog.
_FILE_STREAM_OPTIONS = {"maxBytesPerTrigger": str(64 << 30)}
_KAFKA_STREAM_OPTIONS = {"maxOffsetsPerTrigger": "50000000"}
# Number of parallel connections used to read one database table.
_JDBC_NUM_PARTITIONS = 16


@dataclass(frozen=True)
class Source:
    """Location and reader configuration of the source tables.

    For a file format, `location` is a directory with one `<table>.<format>` file or subdirectory per table. For
    `jdbc` it is the connection URL, and for `kafka`, which can supply the change stream, the broker list. `options`
    are passed to Spark's reader unchanged, and `paths` overrides the location of individual tables. For batch reads,
    `renames` maps source column names to those in the declared schema.
    """

    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    paths: Mapping[str, str] = field(default_factory=dict)
    renames: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, source: SourceLike) -> Source:
        """Return a `Source` unchanged, or create a Parquet source from a directory path."""
        return source if isinstance(source, cls) else cls(os.fspath(source))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table. Filters and projections on the result are pushed down to the files or the database."""
        if self.format == "jdbc" or self.renames:
            reader = spark.read.options(**self._id_ranges(spark, table))
            return conform_to_schema(
                self._load(reader, table), TABLE_SCHEMAS[table], self.renames
            )
        return self._load(spark.read.schema(TABLE_SCHEMAS[table]), table)

    def stream(self, spark: SparkSession, table: str) -> DataFrame:
        """Stream the table's files, oldest first, or the Kafka change topics from their earliest offsets."""
        if self.format == "kafka":
            options = {
                "kafka.bootstrap.servers": self.location,
                "startingOffsets": "earliest",
                **self.options,
            }
            return from_kafka(
                spark.readStream.format("kafka")
                .options(**_KAFKA_STREAM_OPTIONS | options)
                .load()
            )
        parent_dir, _, basename = self._path(table).rpartition("/")
        # File streams require a directory or a glob. This glob matches the table whether it is a file or a directory.
        glob_pattern = f"{parent_dir}/{{{basename}}}"
        options = (
            self.options
            if "maxfilespertrigger" in map(str.lower, self.options)
            else _FILE_STREAM_OPTIONS | self.options
        )
        return (
            spark.readStream.format(self.format)
            .options(**options)
            .schema(TABLE_SCHEMAS[table])
            .load(glob_pattern)
        )

    def has(self, spark: SparkSession, table: str) -> bool:
        """Return whether an optional table is available. JDBC and Kafka tables must be listed in `paths`."""
        return (
            table in self.paths
            or self.format not in ("jdbc", "kafka")
            and files.exists(spark, self._path(table))
        )

    def require_columns(
        self, spark: SparkSession, table: str, columns: list[str]
    ) -> None:
        """Raise if the stored table is missing a column, which the declared schema would silently fill with nulls."""
        source_df = self._load(spark.read, table).withColumnsRenamed(dict(self.renames))
        source_columns = {column.lower() for column in source_df.columns}
        if missing_columns := [
            column for column in columns if column not in source_columns
        ]:
            raise ValueError(
                f"Table {table} lacks the columns {', '.join(missing_columns)}."
            )

    def _id_ranges(self, spark: SparkSession, table: str) -> dict[str, object]:
        """Return options that partition a JDBC read by id range, unless the caller has set `partitionColumn`."""
        if self.format != "jdbc" or "partitioncolumn" in map(str.lower, self.options):
            return {}
        declared_id = TABLE_SCHEMAS[table].split()[0]
        source_columns = self._load(spark.read, table).columns
        id_column = next(
            (
                name
                for name in source_columns
                if self.renames.get(name, name).lower() == declared_id
            ),
            None,
        )
        if id_column is None:
            return {}
        bounds_query = f"(SELECT min({id_column}) lowest, max({id_column}) highest FROM {self.paths.get(table, table)}) ids"
        min_id, max_id = (
            replace(self, paths={table: bounds_query})._load(spark.read, table).first()
        )
        bounds = {"lowerBound": int(min_id or 0), "upperBound": int(max_id or 0)}
        return {
            "partitionColumn": id_column,
            "numPartitions": _JDBC_NUM_PARTITIONS,
            **bounds,
        }

    def _path(self, table: str) -> str:
        return self.paths.get(
            table, f"{self.location.rstrip('/')}/{table}.{self.format}"
        ).rstrip("/")

    def _load(self, reader: DataFrameReader, table: str) -> DataFrame:
        reader = reader.format(self.format).options(**self.options)
        if self.format == "jdbc":
            return reader.load(url=self.location, dbtable=self.paths.get(table, table))
        return reader.load(self._path(table))


SourceLike = Source | str | os.PathLike


def read_table(spark: SparkSession, source: SourceLike, table: str) -> DataFrame:
    """Configure the session and read a source table."""
    return Source.of(source).read(configure_session(spark), table)


def stream_table(spark: SparkSession, source: SourceLike, table: str) -> DataFrame:
    """Configure the session and stream a source table."""
    return Source.of(source).stream(configure_session(spark), table)
