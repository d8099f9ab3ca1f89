"""Reading and writing the partitioned Parquet tables of the warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from presswatch.sources import files


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    if not files.exists(spark, path):
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(path)


def rebalance_for_write(
    df: DataFrame, partition_columns: Sequence[str], sort_columns: Sequence[str] = ()
) -> DataFrame:
    """Rebalance and sort rows to produce well-sized files. Adaptive execution splits skewed partitions across tasks."""
    return df.hint("rebalance", *partition_columns).sortWithinPartitions(
        *partition_columns, *sort_columns
    )


def partition_overwrite_writer(
    df: DataFrame, partition_columns: Sequence[str]
) -> DataFrameWriter:
    """Return a writer that uses dynamic partition overwrite to replace only the partitions present in `df`."""
    return (
        df.write.partitionBy(*partition_columns)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
