"""Daily loads from the sources into the raw, peripheral and clean zones.

Every load uses a lookback window of several days to pick up late-arriving rows. Zone appends skip existing rows.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswatch.functions.times import (
    DEFAULT_AS_OF,
    days_before,
    within_last_days,
    next_run_day,
    run_date,
)
from presswatch.operators.cleaning import (
    nullify_non_finite,
    drop_sentinels,
    first_per_key,
)
from presswatch.operators.joins import as_of_join
from presswatch.operators.profiles import null_profile
from presswatch.operators.reshaping import pivot_fields, union_by_name
from presswatch.plans.inputs import (
    IDLE_POLL,
    POLL_LOOKBACK_DAYS,
    filter_cycle_points,
    read_deduplicated_polls,
    read_logged_shots,
    cast_polls,
)
from presswatch.plans.progress import FinishedDays
from presswatch.schemas import (
    CHILLER_FIELDS,
    OUTLIER_FILTER_SENSORS,
    MACHINE_KEY,
    POLL_FEATURES,
    POLL_FIELDS,
    POLL_KEY,
    SHOT_KEY,
    SHOT_SUMMARY,
    UNWIRED_READINGS,
)
from presswatch.sources.scratch import materialize
from presswatch.sources.tables import Source, SourceLike, read_table
from presswatch.sources.warehouse import Warehouse, WarehouseLike

LANDING_DAYS = 4
CLEANING_DAYS = 3
PERIPHERAL_DAYS = 7
CHILLER_TOLERANCE = timedelta(minutes=15)


def land_raw_shots(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Load the last four days of shots into the raw zone, deduplicated, and return the zone's contents.

    The `landed_shots` report counts input rows and duplicates per factory.
    """
    warehouse = Warehouse.of(spark, warehouse)
    zone = warehouse.zone("raw/shots")
    day = run_date(as_of)
    start = days_before(as_of, LANDING_DAYS)
    incoming_shots = read_logged_shots(spark, source).filter(F.col("shot_time") > start)

    def count_by_factory(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy("factory").agg(F.count("*").alias(count_col))

    counts_before = materialize(count_by_factory(zone.read(since=start), "before"))
    zone.append(incoming_shots.withColumn("landed_on", F.lit(day)), first_by="row_id")
    counts_after = count_by_factory(zone.read(since=start), "after")
    row_counts = (
        count_by_factory(incoming_shots, "offered_rows")
        .join(counts_after, "factory")
        .join(counts_before, "factory", "left")
        .fillna(0)
    )
    duplicate_counts = row_counts.selectExpr(
        "factory", "offered_rows", "offered_rows - (after - before) AS repeated_rows"
    )
    warehouse.report(day, landed_shots=duplicate_counts)
    return zone.read().select(*SHOT_SUMMARY)


def land_press_polls(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = POLL_LOOKBACK_DAYS,
) -> DataFrame:
    """Pivot recent polled points to one row of strings per poll, append to the raw zone, and return its contents."""
    points = filter_cycle_points(read_table(spark, source, "press_points"))
    recent_points = points.filter(
        within_last_days("point_time", as_of, days, include_start=True)
    )
    polls = drop_sentinels(
        pivot_fields(recent_points, POLL_KEY, POLL_FIELDS), IDLE_POLL
    )
    return Warehouse.of(spark, warehouse).zone("raw/polls").append(polls).read()


def _pivot_chiller_readings(points: DataFrame) -> DataFrame:
    chiller_points = points.filter(F.col("measurement") == "chiller")
    return nullify_non_finite(
        pivot_fields(chiller_points, ["point_time", *MACHINE_KEY], CHILLER_FIELDS),
        CHILLER_FIELDS,
    )


def land_peripheral_readings(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Load the last week of chiller points into the peripheral zone, one row per machine and time; return its contents."""
    points = read_table(spark, source, "peripheral_points")
    recent_points = points.filter(
        within_last_days("point_time", as_of, PERIPHERAL_DAYS, include_start=True)
    )
    return (
        Warehouse.of(spark, warehouse)
        .zone("peripheral/chillers")
        .append(_pivot_chiller_readings(recent_points))
        .read()
    )


def clean_shots(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Load the last three days of shots into the clean zone and return its contents.

    Shots are deduplicated, and the columns of unwired sensors are dropped.
    """
    zone = Warehouse.of(spark, warehouse).zone("clean/shots")
    source_cols = [column for column in zone.columns if column != "cleaned_on"]
    Source.of(source).require_columns(spark, "raw_shots", source_cols)
    recent_shots = read_logged_shots(spark, source).filter(
        within_last_days("shot_time", as_of, CLEANING_DAYS)
    )
    return (
        zone.append(
            recent_shots.withColumn("cleaned_on", F.lit(run_date(as_of))),
            first_by="row_id",
        )
        .read()
        .select(source_cols)
    )


def store_measurements(polls: DataFrame, warehouse: Warehouse, day: date) -> DataFrame:
    """Write a null profile of `polls`, append the rows without nulls to the clean zone, and return its contents.

    `polls` holds the first poll of each shot, already cast to its target types.
    """
    polls = materialize(polls)
    warehouse.report(
        day, poll_nulls=null_profile(polls, ["factory"], ["shot_time", *POLL_FEATURES])
    )
    return warehouse.zone("clean/measurements").append(polls.dropna()).read()


def clean_measurements(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Store one complete numeric row per shot of the polled presses in the clean zone, and return its contents.

    The `poll_nulls` report shows which null fields caused shots to be dropped.
    """
    return store_measurements(
        read_deduplicated_polls(spark, source, as_of),
        Warehouse.of(spark, warehouse),
        run_date(as_of),
    )


def daily_ingest_catch_up(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    first_day: date | None = None,
    last_day: date = run_date(DEFAULT_AS_OF) + timedelta(days=1),
) -> DataFrame:
    """Backfill the raw and clean zones as if ingestion had run at midnight on every day in a range.

    Days are not replayed one by one. The lookback window only moves forward, so a row can land only in the first run
    after its arrival, and be cleaned only in the first run after both its landing and its event time. Both dates are
    derived from the row, so any range takes a single pass. Completed days are checkpointed, and later calls resume
    after them. Returns each landed shot with its `landed_on` and `cleaned_on` dates.
    """
    warehouse = Warehouse.of(spark, warehouse)
    raw_zone = warehouse.zone("raw/shots")
    clean_zone = warehouse.zone("clean/shots")
    shots = read_logged_shots(spark, source)
    next_midnight = next_run_day("arrived_at")
    checkpoint = FinishedDays(warehouse, "ingest_days")
    start = checkpoint.next_day(first_day) or shots.agg(F.min(next_midnight)).first()[0]

    if start is not None and start <= last_day:
        lookback_start = F.lit(start - timedelta(days=LANDING_DAYS))
        arrived_shots = shots.filter(
            (F.col("shot_time") > lookback_start)
            & (F.col("arrived_at") <= F.lit(last_day))
        )
        arrived_shots = arrived_shots.withColumn(
            "landed_on", F.greatest(next_midnight, F.lit(start))
        )
        shots_to_land = arrived_shots.filter(
            F.col("shot_time") > F.date_sub("landed_on", LANDING_DAYS)
        )
        raw_zone.append(first_per_key(shots_to_land, SHOT_KEY, ["landed_on", "row_id"]))

        cleaned_on = F.greatest(
            "landed_on", F.date_add(F.to_date("shot_time"), 1), F.lit(start)
        )
        pending_shots = raw_zone.read(since=lookback_start).withColumn(
            "cleaned_on", cleaned_on
        )
        clean_zone.append(
            pending_shots.filter(
                (cleaned_on <= last_day)
                & (F.col("shot_time") > F.date_sub(cleaned_on, CLEANING_DAYS))
            )
        )
        checkpoint.record(start, last_day)

    landed_shots = raw_zone.read().select(
        "row_id", *MACHINE_KEY, "shot_time", "landed_on"
    )
    return landed_shots.join(
        clean_zone.read().select("row_id", "cleaned_on"), "row_id", "left"
    )


def join_peripheral_readings(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """As-of join each shot to the latest reading of its machine's chiller, with a 15-minute tolerance.

    Late-arriving readings change earlier matches, so the result is stored in the clean zone as a snapshot per run date.
    """
    readings = _pivot_chiller_readings(read_table(spark, source, "peripheral_points"))
    shots = read_logged_shots(spark, source).drop("arrived_at", *UNWIRED_READINGS)
    readings = readings.withColumnRenamed("point_time", "reading_time")
    joined = as_of_join(
        shots, readings, MACHINE_KEY, "shot_time", "reading_time", CHILLER_TOLERANCE
    )
    snapshot = (
        Warehouse.of(spark, warehouse)
        .snapshots("clean/shots_with_chiller")
        .write(joined, run_date(as_of))
    )
    return snapshot.select(
        "row_id", *MACHINE_KEY, "shot_time", "reading_time", *CHILLER_FIELDS
    )


def union_press_types(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Union the shots of logged and polled presses by column name, with a shared `shot_time` column."""
    shots = read_logged_shots(spark, source)
    logged_shots = shots.select(
        F.lit("logged").alias("press_type"),
        *MACHINE_KEY,
        "shot_time",
        *OUTLIER_FILTER_SENSORS,
    )
    polls = pivot_fields(
        filter_cycle_points(read_table(spark, source, "press_points")),
        POLL_KEY,
        ("idx", *POLL_FEATURES),
    )
    polled_shots = cast_polls(polls).select(
        F.lit("polled").alias("press_type"), "factory", "shot_time", *POLL_FEATURES
    )
    return union_by_name([logged_shots, polled_shots])
