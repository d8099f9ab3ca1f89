"""Spark session configuration required by the jobs, and limits that bound task size."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96 encoding, this has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM does not JIT-compile larger methods, and the code generated for dozens of sensors can exceed this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sensor rows compress so well that the default would coalesce a small load, and its many files, into one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}

# Defaults for sessions created by this package. Jobs run many short queries over wide rows, so enlarge the codegen
# cache and avoid the overhead of recording Python call sites and verbose plan descriptions.
DEFAULT_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}

# These limits affect only the execution plan, not the results.
LIMIT_PREFIX = "spark.presswatch."
DEFAULT_LIMITS = {
    # Maximum stored size and row count for broadcasting a lookup table; larger tables use a shuffle join.
    "maxBroadcastBytes": 8 << 20,
    "maxBroadcastRows": 2_000_000,
    # Maximum distinct values per group in one quantile task; above this, the candidate range is narrowed first.
    "maxGroupValues": 50_000,
    # Maximum rows of a production run that one task clusters point by point; longer runs are pre-aggregated.
    "maxRunRows": 2_000,
    # Rows per scoring shard. Each shard is scored by one task with one copy of the model.
    "scoringShardRows": 50_000,
    # Rows per factory for summing gradients in one task; larger factories need a Spark job per training step.
    "trainingShardRows": 100_000,
    # Points per tile in neighbour searches and pairwise sums.
    "tileRows": 16_384,
    # Consecutive series positions per task when building or unrolling windows.
    "blockRows": 1_024,
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required runtime settings to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. The master and resources come from `spark-submit` or from `settings`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SESSION_SETTINGS, **(settings or {})}
    )
    return configure_session(builder.getOrCreate())


def limit(spark: SparkSession, name: str) -> int:
    """Return the size limit configured as `spark.presswatch.<name>`, or its default."""
    return int(spark.conf.get(LIMIT_PREFIX + name, str(DEFAULT_LIMITS[name])))
