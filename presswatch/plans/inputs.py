"""Source table readers and transformations shared by multiple jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswatch.functions.parsing import parse_number, parse_time
from presswatch.functions.times import within_last_days
from presswatch.operators.cleaning import (
    nullify_non_finite,
    coerce_numeric,
    drop_sentinels,
    first_per_key,
)
from presswatch.operators.ordering import number_rows
from presswatch.operators.reshaping import get_latest_points, pivot_fields
from presswatch.schemas import POLL_FEATURES, POLL_KEY, READINGS, SERIES_KEY, SHOT_KEY
from presswatch.sources.tables import SourceLike, read_table

# Sentinel values that mark non-shot rows: repeated logger header lines and polls without a mould count.
HEADER_LINE = {"idx": ["idx"]}
IDLE_POLL = {"all_mold_number": ["NaN"]}

# Machines excluded from reports and training series.
EXCLUDED_MACHINES = ("7", "6i")

POLL_LOOKBACK_DAYS = 50


def clean_raw_shots(raw_shots: DataFrame) -> DataFrame:
    """Drop header lines from raw shots and replace non-finite readings with null."""
    return nullify_non_finite(drop_sentinels(raw_shots, HEADER_LINE), READINGS)


def read_logged_shots(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Read and clean all logged shots, including duplicates."""
    return clean_raw_shots(read_table(spark, source, "raw_shots"))


def deduplicate_shots(shots: DataFrame) -> DataFrame:
    """Deduplicate on the shot key, keeping the row with the lowest `row_id`."""
    return first_per_key(shots, SHOT_KEY, ["row_id"])


def read_recent_shots(
    spark: SparkSession, source: SourceLike, as_of: datetime, days: int
) -> DataFrame:
    """Read deduplicated shots from the `days` days before `as_of`, with both bounds exclusive."""
    return deduplicate_shots(
        read_logged_shots(spark, source).filter(
            within_last_days("shot_time", as_of, days)
        )
    )


def filter_cycle_points(points: DataFrame) -> DataFrame:
    """Filter polled press data points to moulding cycle measurements."""
    return points.filter(F.col("measurement") == "press_cycle")


def cast_polls(polls: DataFrame) -> DataFrame:
    """Cast poll features to numbers and replace `idx` with the parsed `shot_time`."""
    return (
        coerce_numeric(polls, POLL_FEATURES)
        .withColumn("shot_time", parse_time("idx"))
        .drop("idx")
    )


def deduplicate_polls(polls: DataFrame) -> DataFrame:
    """Keep the earliest poll of each shot and cast its columns. An idle press repeats its last shot in every poll."""
    raw_polls = polls.select(*POLL_KEY, "idx", *POLL_FEATURES)
    return cast_polls(first_per_key(raw_polls, ["idx", "factory"], ["point_time"]))


def read_deduplicated_polls(
    spark: SparkSession, source: SourceLike, as_of: datetime
) -> DataFrame:
    """Read the earliest poll of each shot in the lookback window and cast its columns."""
    points = filter_cycle_points(read_table(spark, source, "press_points"))
    recent_points = points.filter(
        within_last_days("point_time", as_of, POLL_LOOKBACK_DAYS)
    )
    return deduplicate_polls(
        drop_sentinels(
            pivot_fields(recent_points, POLL_KEY, ("idx", *POLL_FEATURES)), IDLE_POLL
        )
    )


def read_recent_measurements(
    spark: SparkSession, source: SourceLike, as_of: datetime, days: int
) -> DataFrame:
    """Read polled shots without nulls from the `days` days before `as_of`, with both bounds exclusive."""
    return (
        read_deduplicated_polls(spark, source, as_of)
        .dropna()
        .filter(within_last_days("shot_time", as_of, days))
    )


def collect_poll_fields(
    points: DataFrame, string_fields: Sequence[str] = ()
) -> DataFrame:
    """Collect each poll's numeric values into a `fields` map, keeping `string_fields` as unparsed columns."""
    parsed = get_latest_points(filter_cycle_points(points), POLL_KEY).withColumn(
        "number", parse_number("field_value")
    )
    entry = F.expr(
        "if(field_name <> 'idx' AND number IS NOT NULL, struct(field_name, number), NULL)"
    )
    return parsed.groupBy(*POLL_KEY).agg(
        F.map_from_entries(F.collect_list(entry)).alias("fields"),
        *(
            F.expr(f"max(field_value) FILTER (WHERE field_name = '{name}') AS {name}")
            for name in string_fields
        ),
    )


def vibration_readings(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Read all vibration probe readings, replacing non-finite values with null."""
    return nullify_non_finite(
        read_table(spark, source, "vibration_readings"), ["reading"]
    )


def add_series_position(readings: DataFrame) -> DataFrame:
    """Add each reading's `position` in its series, ordered by time with ties broken by insertion order."""
    return number_rows(readings, SERIES_KEY, ["epoch_seconds", "reading_id"])
