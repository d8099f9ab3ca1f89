"""Tables that store one snapshot per run date."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from presswatch.sources import files
from presswatch.sources.parquet import (
    rebalance_for_write,
    read_or_empty,
    partition_overwrite_writer,
)


@dataclass(frozen=True)
class SnapshotTable:
    """A table partitioned by `run_date`. Writing a snapshot overwrites only that date's partition."""

    spark: SparkSession
    path: str

    def write(self, df: DataFrame, run_date: date) -> DataFrame:
        """Write `df` as the snapshot for `run_date` and read it back."""
        snapshot_df = df.withColumn("run_date", F.lit(run_date))
        partition_dir = f"{self.path}/run_date={run_date}"
        previous_files = files.list_directory(self.spark, partition_dir)[:1]
        partition_overwrite_writer(snapshot_df, ["run_date"]).parquet(self.path)
        # Dynamic overwrite keeps the previous snapshot until the write succeeds, but also keeps it if `df` is empty.
        if previous_files and files.exists(
            self.spark, f"{partition_dir}/{previous_files[0]}"
        ):
            self.spark.createDataFrame(
                [], snapshot_df.drop("run_date").schema
            ).coalesce(1).write.parquet(partition_dir, "overwrite")
        return self.read(snapshot_df.schema, run_date)

    def write_dates(self, df: DataFrame) -> None:
        """Overwrite the snapshot for each `run_date` present in `df`."""
        partition_overwrite_writer(
            rebalance_for_write(df, ["run_date"], ["factory"]), ["run_date"]
        ).parquet(self.path)

    def read(self, schema: StructType | str, run_date: date | None = None) -> DataFrame:
        """Read all snapshots, or only the one for `run_date` using partition pruning."""
        df = read_or_empty(self.spark, self.path, schema)
        return df if run_date is None else df.filter(F.col("run_date") == run_date)
