"""Data quality profiles over the full history: nulls, duplicates, distributions, control limits and feature selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswatch.operators.cleaning import nullify_non_finite
from presswatch.operators.joins import join_on
from presswatch.operators.ordering import number_rows
from presswatch.operators.outliers import sigma_limits
from presswatch.operators.profiles import (
    describe_approx,
    duplicate_profile,
    field_correlations,
    null_profile,
    skewness_profile,
)
from presswatch.operators.series import find_idle_periods
from presswatch.plans.inputs import (
    HEADER_LINE,
    read_logged_shots,
    collect_poll_fields,
    clean_raw_shots,
)
from presswatch.schemas import MACHINE_KEY, READINGS, SENSORS, SHOT_KEY
from presswatch.sources.tables import SourceLike, read_table

# A polled field is informative if it has enough distinct values and enough idle periods (runs in its bottom quartile).
MIN_DISTINCT_VALUES = 40
MIN_IDLE_PERIODS = 2
IDLE_FRACTION = 0.25
IDLE_POLLS = 10


def shot_null_profile(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count the missing values in every logged column, per factory and before any cleaning."""
    raw_shots = nullify_non_finite(read_table(spark, source, "raw_shots"), READINGS)
    return null_profile(
        raw_shots,
        ["factory"],
        raw_shots.drop("row_id", "factory", "arrived_at").columns,
    )


def shot_duplicate_profile(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count header lines, duplicate rows, duplicate shot keys and distinct timestamps per machine."""
    raw_shots = read_table(spark, source, "raw_shots")
    header_counts = raw_shots.groupBy(*MACHINE_KEY).agg(
        F.count_if(F.col("idx").isin(HEADER_LINE["idx"])).alias("header_lines")
    )
    duplicate_counts = duplicate_profile(
        clean_raw_shots(raw_shots).drop("row_id", "arrived_at"),
        MACHINE_KEY,
        SHOT_KEY,
        "shot_time",
    )
    return join_on(header_counts, duplicate_counts, MACHINE_KEY, "left").fillna(0)


def sensor_skewness(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute the skewness of each sensor's values per factory."""
    return skewness_profile(
        read_logged_shots(spark, source), ["factory"], SENSORS, "sensor"
    )


def control_limits(
    spark: SparkSession, source: SourceLike, n_sigma: float = 2.0
) -> DataFrame:
    """Compute control limits per machine and sensor, and count the readings outside them."""
    return sigma_limits(
        read_logged_shots(spark, source), MACHINE_KEY, SENSORS, "sensor", n_sigma
    )


def approx_sensor_statistics(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Profile each sensor per factory, using approximate quartiles and distinct counts to avoid a sort."""
    return describe_approx(
        read_logged_shots(spark, source), ["factory"], SENSORS, "sensor"
    )


def correlated_fields(
    spark: SparkSession, source: SourceLike, threshold: float = 0.5
) -> DataFrame:
    """Find the field pairs on each polled press whose absolute correlation exceeds `threshold`."""
    polls = collect_poll_fields(read_table(spark, source, "press_points"))
    return field_correlations(polls, ["factory"], threshold).withColumnRenamed(
        "n_records", "n_polls"
    )


def select_informative_fields(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Select features for each polled press: correlated fields with enough distinct values and idle periods."""
    polls = number_rows(
        collect_poll_fields(read_table(spark, source, "press_points")),
        ["factory"],
        ["point_time"],
    )
    field_values = polls.select(
        "factory",
        "segment",
        "position",
        F.explode("fields").alias("field_name", "value"),
    )
    field_key = ["factory", "field_name"]

    correlated_pairs = field_correlations(polls, ["factory"])
    correlated = correlated_pairs.selectExpr(
        "factory",
        "explode(array(field_a, field_b)) AS field_name",
        "true AS correlated",
    )
    idle_periods = find_idle_periods(
        field_values, field_key, "value", IDLE_FRACTION, IDLE_POLLS
    )
    return (
        field_values.groupBy(*field_key)
        .agg(F.count_distinct("value").alias("n_distinct"))
        .join(correlated.distinct(), field_key, "left")
        .join(
            idle_periods.groupBy(*field_key).agg(F.count("*").alias("idle_spells")),
            field_key,
            "left",
        )
        .fillna({"correlated": False, "idle_spells": 0})
        .selectExpr(
            *field_key,
            "correlated",
            "n_distinct",
            "idle_spells",
            f"correlated AND n_distinct >= {MIN_DISTINCT_VALUES} AND idle_spells >= {MIN_IDLE_PERIODS} AS selected",
        )
    )
