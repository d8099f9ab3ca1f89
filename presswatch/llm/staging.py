"""Staging tables for steps whose shuffles are as large as the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame

from presswatch.sources.scratch import scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialise(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write `df` to compressed Parquet and read it back, letting Spark clean up the upstream shuffle files.

    `path` defaults to a location in the shared scratch directory. Executors hold only one step's shuffle data at a
    time, and losing an executor never recomputes an earlier step. Aggregates are also materialised before being
    joined back, since Spark's skew join optimisation applies only when both join inputs are plain shuffles.
    """
    spark = df.sparkSession
    path = path or scratch_path(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
