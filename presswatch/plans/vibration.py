"""Vibration series jobs: CSV ingestion, resampling, alignment, training windows and active interval detection."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswatch.functions.times import DEFAULT_AS_OF, run_date
from presswatch.operators.series import (
    align_series,
    find_idle_periods,
    find_active_intervals,
    regular_index,
    resample,
)
from presswatch.operators.windows import WINDOW_SIZE, rolling_windows
from presswatch.plans.inputs import add_series_position, vibration_readings
from presswatch.schemas import AXES, SERIES_KEY
from presswatch.session import configure_session
from presswatch.sources.sensor_csv import read_sensor_csv
from presswatch.sources.series_csv import (
    read_csv_lines,
    parse_level_lines,
    explode_upload_lines,
)
from presswatch.sources.tables import Source, SourceLike, read_table
from presswatch.sources.warehouse import Warehouse, WarehouseLike


def read_series_files(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    as_of: datetime = DEFAULT_AS_OF,
    folder: str | None = None,
) -> DataFrame:
    """Parse uploaded CSV files from the source table or `folder` into one vibration level per line and axis.

    Malformed lines are written to `quarantine/series_lines` with a reference to their upload.
    """
    warehouse = Warehouse.of(spark, warehouse)
    lines = (
        read_csv_lines(spark, folder)
        if folder
        else explode_upload_lines(read_table(spark, source, "series_files"))
    )
    levels, rejected = parse_level_lines(lines)
    warehouse.snapshots("quarantine/series_lines").write(rejected, run_date(as_of))
    return levels


def import_sensor_csv(
    spark: SparkSession,
    source: SourceLike,
    time_column: str | None = None,
    value_columns: str | None = None,
) -> DataFrame:
    """Read all CSV files under the source directory, regardless of schema, as numeric series in long format.

    Each file's time column is inferred unless `time_column` is set. `value_columns` is an optional comma-separated
    list of the value columns to read.
    """
    selected_columns = value_columns.split(",") if value_columns else None
    return read_sensor_csv(
        configure_session(spark),
        Source.of(source).location,
        time_column,
        selected_columns,
    )


def regularize_series_index(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Assign an evenly spaced index to each series, dropping series that are too short for a training window."""
    numbered = add_series_position(vibration_readings(spark, source)).filter(
        F.col("group_size") > WINDOW_SIZE
    )
    indexed = regular_index(numbered, SERIES_KEY, "epoch_seconds")
    return indexed.select(
        "reading_id",
        *SERIES_KEY,
        "evenly_spaced",
        "series_index",
        "index_step",
        "reading",
    )


def time_buckets(
    spark: SparkSession, source: SourceLike, seconds: int = 60
) -> DataFrame:
    """Resample each series into contiguous time buckets aligned to its first timestamp."""
    methods = ("mean", "median", "min", "max")
    return resample(
        vibration_readings(spark, source),
        SERIES_KEY,
        "epoch_seconds",
        "reading",
        seconds,
        methods,
    )


def align_series_by_time(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Pivot each probe's three axes into columns, averaging readings with the same timestamp."""
    axis_columns = {axis: f"reading_{axis}" for axis in AXES}
    return align_series(
        vibration_readings(spark, source),
        ["probe_id", "epoch_seconds"],
        "axis",
        "reading",
        axis_columns,
    )


def _build_sequences(
    spark: SparkSession, source: SourceLike, size: int, step: int, skip_missing: bool
) -> DataFrame:
    numbered = add_series_position(vibration_readings(spark, source))
    windows = rolling_windows(
        numbered,
        SERIES_KEY,
        "reading",
        "epoch_seconds",
        size,
        step=step,
        skip_missing=skip_missing,
    )
    return windows.selectExpr(
        *SERIES_KEY,
        "window_start",
        "start_index AS start_seconds",
        "target_index AS target_seconds",
        "inputs AS readings",
        "targets[0] AS target",
    )


def rolling_sequences(
    spark: SparkSession, source: SourceLike, size: int = WINDOW_SIZE, step: int = 1
) -> DataFrame:
    """Build rolling windows over each series, with the next reading as the target. Missing readings remain null."""
    return _build_sequences(spark, source, size, step, skip_missing=False)


def rolling_sequences_skip_invalid(
    spark: SparkSession, source: SourceLike, size: int = WINDOW_SIZE, step: int = 10
) -> DataFrame:
    """Build strided windows that contain no nulls, restarting the stride after each missing reading."""
    return _build_sequences(spark, source, size, step, skip_missing=True)


def detect_active_intervals(
    spark: SparkSession,
    source: SourceLike,
    idle_share: float = 0.5,
    idle_rows: int = 30,
    min_rows: int = 50,
) -> DataFrame:
    """Find active intervals longer than `min_rows` readings, delimited by idle (low-vibration) periods."""
    numbered = add_series_position(vibration_readings(spark, source))
    idle_periods = find_idle_periods(
        numbered, SERIES_KEY, "reading", idle_share, idle_rows
    )
    return find_active_intervals(
        numbered, idle_periods, SERIES_KEY, "epoch_seconds"
    ).filter(f"end_pos - start_pos > {min_rows}")
