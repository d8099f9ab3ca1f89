"""Barrel temperature jobs: the keyed record store, alarm bounds and the day-ahead forecast."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presswatch.functions.aggregates import round_half_even
from presswatch.functions.parsing import parse_time
from presswatch.functions.times import (
    DEFAULT_AS_OF,
    TIME_FORMAT,
    time_bucket,
    days_before,
    to_microseconds,
    run_date,
)
from presswatch.operators.cleaning import first_per_key
from presswatch.operators.joins import Lookup, attach, join_on
from presswatch.operators.ordering import repartition_by_keys
from presswatch.operators.outliers import alarm_bounds
from presswatch.operators.trends import fit_trends, evaluate_trend
from presswatch.plans.inputs import read_logged_shots
from presswatch.schemas import BARRELS, MACHINE_KEY
from presswatch.sources.records import from_entries, to_entries
from presswatch.sources.scratch import materialize
from presswatch.sources.tables import SourceLike, read_table
from presswatch.sources.warehouse import Warehouse, WarehouseLike

CACHE_DAYS = 15
FORECAST_MINUTES = 1440
SLOT_DURATION = timedelta(minutes=15)

BARREL_DAY_KEY = (*MACHINE_KEY, "record_date", "barrel")
_BARREL_KEY = (*MACHINE_KEY, "barrel")
_RECORD_KEY = ("record_key", *MACHINE_KEY)


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Keep the first record per machine and record key, and parse the key into `record_time`."""
    return first_per_key(records, _RECORD_KEY, ["record_id"]).withColumn(
        "record_time", parse_time("record_key")
    )


def parse_temperature_records(records: DataFrame) -> DataFrame:
    """Parse entries into one numeric column per barrel, dropping records whose key is not a valid timestamp."""
    return from_entries(
        records.dropna(subset="record_time").select(
            *MACHINE_KEY, "record_time", "entries"
        ),
        BARRELS,
    )


def unpivot_barrels(temperatures: DataFrame) -> DataFrame:
    """Unpivot to one row per record and barrel, dropping rows with a null `temperature`."""
    unpivoted = temperatures.select(
        *MACHINE_KEY,
        "record_time",
        F.posexplode(F.array(*BARRELS)).alias("barrel", "temperature"),
    )
    return unpivoted.dropna(subset="temperature").withColumn(
        "barrel", F.col("barrel") + 1
    )


def compute_daily_bounds(readings: DataFrame) -> DataFrame:
    """Compute the alarm bound and reading count per machine, day and barrel, along with the machine's daily mean."""
    with_date = readings.withColumn("record_date", F.to_date("record_time"))
    aggregates = [
        F.count("*").alias("n_values"),
        F.avg("temperature").alias("barrel_mean"),
    ]
    machine_mean = round_half_even(
        F.avg("barrel_mean").over(Window.partitionBy(*MACHINE_KEY, "record_date"))
    )
    bounds = alarm_bounds(with_date, BARREL_DAY_KEY, "temperature", also=aggregates)
    return bounds.select(
        *BARREL_DAY_KEY, "n_values", "upper_bound", machine_mean.alias("machine_mean")
    )


def _is_on_day(day: date) -> Column:
    return F.col("record_key").startswith(day.isoformat())


def _explode_forecast_times() -> Column:
    return F.expr(
        f"explode(sequence(last_time + INTERVAL 1 MINUTE, last_time + INTERVAL {FORECAST_MINUTES} MINUTES, "
        "INTERVAL 1 MINUTE))"
    )


def cache_barrel_temperatures(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Append barrel temperatures from the last 15 days of shots to the record store, and return its contents.

    Source records take precedence over records derived from shots. Existing keys are never overwritten.
    """
    shots = read_logged_shots(spark, source).filter(
        F.col("shot_time") >= days_before(as_of, CACHE_DAYS)
    )
    record_key = F.date_format("shot_time", TIME_FORMAT).alias("record_key")
    shot_records = shots.select(
        F.col("row_id").alias("record_id"), *MACHINE_KEY, record_key, *BARRELS
    )
    source_records = read_table(spark, source, "temperature_records").withColumn(
        "added", F.lit(False)
    )
    candidates = source_records.unionByName(
        to_entries(shot_records, BARRELS).withColumn("added", F.lit(True))
    )
    records = first_per_key(candidates, _RECORD_KEY, ["added", "record_id"])
    store = Warehouse.of(spark, warehouse).zone("temperatures/records")
    store.append(records.withColumn("record_time", parse_time("record_key")))
    return from_entries(store.read().drop("record_time"), BARRELS)


def barrel_alarm_bounds(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each barrel's daily alarm bound, the count of readings above it, and the machine's mean temperature."""
    readings = unpivot_barrels(
        materialize(
            parse_temperature_records(
                deduplicate_records(read_table(spark, source, "temperature_records"))
            )
        )
    )
    with_bounds = attach(
        readings.withColumn("record_date", F.to_date("record_time")),
        compute_daily_bounds(readings),
        BARREL_DAY_KEY,
    )
    return with_bounds.groupBy(*BARREL_DAY_KEY, "n_values", "upper_bound").agg(
        F.expr("count_if(temperature > upper_bound) AS n_above"),
        F.first("machine_mean").alias("machine_mean"),
    )


def forecast_barrel_temperatures(
    spark: SparkSession, source: SourceLike, day: date = run_date(DEFAULT_AS_OF)
) -> DataFrame:
    """Return each barrel's readings and fitted trend for `day`, plus a 24-hour forecast at one-minute intervals."""
    records = deduplicate_records(
        read_table(spark, source, "temperature_records").filter(_is_on_day(day))
    )
    readings = unpivot_barrels(materialize(parse_temperature_records(records)))
    trends = Lookup(
        fit_trends(readings, _BARREL_KEY, "record_time", "temperature"), _BARREL_KEY
    )
    measured = trends.attach(readings).withColumn("is_forecast", F.lit(False))
    forecast = repartition_by_keys(trends.table, _BARREL_KEY).withColumns(
        {"record_time": _explode_forecast_times(), "is_forecast": F.lit(True)}
    )
    return measured.unionByName(forecast, allowMissingColumns=True).select(
        *_BARREL_KEY,
        F.col("record_time").alias("point_time"),
        "is_forecast",
        F.col("temperature").alias("measured"),
        evaluate_trend("record_time").alias("predicted"),
    )


def publish_forecast(records: DataFrame, warehouse: Warehouse, day: date) -> DataFrame:
    """Build and store the forecast from a day's records, and return its time slots. `records` must be deduplicated."""
    measured = materialize(parse_temperature_records(records.filter(_is_on_day(day))))
    readings = unpivot_barrels(measured)
    warehouse.report(day, barrel_bounds=compute_daily_bounds(readings))

    slot = time_bucket("record_time", SLOT_DURATION)
    is_slot_start = slot != time_bucket(
        "record_time - INTERVAL 1 MINUTE", SLOT_DURATION
    )
    forecast_times = (
        measured.groupBy(*MACHINE_KEY)
        .agg(F.max("record_time").alias("last_time"))
        .withColumn("record_time", _explode_forecast_times())
        .filter(is_slot_start | F.expr("record_time = last_time + INTERVAL 1 MINUTE"))
        .drop("last_time")
    )
    trends = fit_trends(readings, _BARREL_KEY, "record_time", "temperature")
    pivot_columns = (
        F.expr(f"max(if(barrel = {i + 1}, predicted, NULL)) AS {name}")
        for i, name in enumerate(BARRELS)
    )
    predicted = join_on(forecast_times, trends, MACHINE_KEY, "left").withColumn(
        "predicted", evaluate_trend("record_time")
    )
    forecast = (
        predicted.groupBy(*MACHINE_KEY, "record_time")
        .agg(*pivot_columns)
        .withColumn("is_forecast", F.lit(True))
    )

    points = (
        measured.withColumn("is_forecast", F.lit(False))
        .unionByName(forecast)
        .withColumn("slot", slot)
    )
    slot_start = F.timestamp_micros(F.col("slot") * to_microseconds(SLOT_DURATION))
    suffix = F.when(F.to_date("record_time") == day, "_today").otherwise("_tommo")
    slots = first_per_key(points, ["slot", *MACHINE_KEY], ["record_time"]).withColumns(
        {
            "record_key": F.concat(
                F.date_format(slot_start, "yyyy-MM-dd_HH:mm:ss"), suffix
            ),
            "record_time": slot_start,
        }
    )
    stored_slots = (
        warehouse.zone("temperatures/outlook")
        .append(to_entries(slots, BARRELS))
        .read(since=F.lit(day))
    )
    in_current_forecast = F.to_date("record_time").between(
        day, day + timedelta(days=1)
    ) & F.col("record_key").endswith(suffix)
    return from_entries(stored_slots.filter(in_current_forecast), BARRELS).selectExpr(
        *MACHINE_KEY, "record_key AS slot_key", "is_forecast", *BARRELS
    )


def temperature_outlook(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    day: date = run_date(DEFAULT_AS_OF),
) -> DataFrame:
    """Publish each machine's measured temperatures and 24-hour forecast in 15-minute slots.

    Existing slots are not overwritten. The `barrel_bounds` report contains the day's alarm bounds and means.
    """
    records = deduplicate_records(read_table(spark, source, "temperature_records"))
    return publish_forecast(records, Warehouse.of(spark, warehouse), day)
