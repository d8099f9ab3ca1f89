"""Streaming jobs for ingestion, scoring and alarms.

Each job processes all available input and returns its output table. If `every` is set to a trigger interval, such as
`1 minute`, it runs continuously instead. When restarted on the same warehouse, it resumes from its checkpoint. Results
do not depend on micro-batch boundaries or arrival order.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswatch.learning.scoring import (
    AUTOENCODER,
    ONE_CLASS,
    apply_models,
    exceeds_loss_threshold,
    is_one_class_outlier,
)
from presswatch.operators.joins import attach, join_on
from presswatch.operators.reshaping import get_latest_points
from presswatch.operators.runs import cell_spans, merge_spans
from presswatch.plans.ingest import LANDING_DAYS
from presswatch.plans.inputs import (
    filter_cycle_points,
    deduplicate_shots,
    clean_raw_shots,
    cast_polls,
)
from presswatch.plans.sequences import extract_shots_from_changes
from presswatch.plans.temperatures import (
    BARREL_DAY_KEY,
    compute_daily_bounds,
    deduplicate_records,
    unpivot_barrels,
)
from presswatch.schemas import (
    BARRELS,
    DETECTOR_SENSORS,
    KEY_READINGS,
    MACHINE_KEY,
    ONE_CLASS_SENSORS,
    POLL_FEATURES,
    POLL_KEY,
    SHOT_KEY,
)
from presswatch.sources.records import from_entries
from presswatch.sources.scratch import materialize
from presswatch.sources.tables import SourceLike, stream_table
from presswatch.sources.warehouse import Warehouse, WarehouseLike
from presswatch.sources.zones import Zone
from presswatch.streaming.batches import run_stream
from presswatch.streaming.upserts import UpsertTable

_POINT_SCHEMA = "point_time timestamp, factory string, field_name string, point_id bigint, field_value string"
_MACHINE_DAY_KEY = (*MACHINE_KEY, "record_date")
_ALARM_SCHEMA = (
    "factory string, machine_name string, record_date date, record_time timestamp, barrel int, temperature double, "
    "upper_bound double, revision bigint"
)
_RUN_SCHEMA = "factory string, machine_name string, run_start timestamp, run_end timestamp, n_rows bigint"


def _stream_on_time_shots(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Stream the shots that arrived less than four days after their event time."""
    shots = clean_raw_shots(stream_table(spark, source, "raw_shots"))
    return shots.filter(f"shot_time > arrived_at - INTERVAL {LANDING_DAYS} DAYS")


def drain_change_stream(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    every: str | None = None,
) -> DataFrame:
    """Decode the change topic into a typed, deduplicated shot table. Invalid messages are quarantined."""
    warehouse = Warehouse.of(spark, warehouse)
    shots_zone = warehouse.zone("raw/changes")

    def decode_batch(messages: DataFrame, _batch_id: int) -> None:
        shots_zone.append(
            extract_shots_from_changes(messages, warehouse), first_by="sent_at"
        )

    run_stream(
        stream_table(spark, source, "shot_changes"),
        warehouse,
        "changes",
        decode_batch,
        every,
    )
    return shots_zone.read().drop("sent_at")


def stream_ingest_shots(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate incoming shots and append them to the raw zone, accepting data up to four days late."""
    warehouse = Warehouse.of(spark, warehouse)
    raw_zone = warehouse.zone("raw/shots")
    shots = _stream_on_time_shots(spark, source).withColumn(
        "landed_on", F.to_date("arrived_at")
    )
    run_stream(
        shots,
        warehouse,
        "shots",
        lambda batch_df, _: raw_zone.append_out_of_order(batch_df),
        every,
    )
    return raw_zone.read().select(
        "row_id",
        *MACHINE_KEY,
        "additional_info_1",
        "shot_time",
        "arrived_at",
        *KEY_READINGS,
        "cycle_time",
    )


def stream_score_shots(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    every: str | None = None,
) -> DataFrame:
    """Score incoming shots with both detectors, keeping each shot's first score. Each batch uses the latest models."""
    warehouse = Warehouse.of(spark, warehouse)
    results_zone = warehouse.zone("results/streamed")
    model_store = warehouse.models(source)
    shots = clean_raw_shots(stream_table(spark, source, "raw_shots")).dropna(
        subset=["shot_time", *DETECTOR_SENSORS]
    )

    def score_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_df = materialize(deduplicate_shots(batch_df))
        models = batch_df.select("factory").distinct()
        for scorer in (ONE_CLASS, AUTOENCODER):
            models = models.join(model_store.load(*scorer.models), "factory", "left")
        vectors = batch_df.withColumns(
            {"pair": F.array(*ONE_CLASS_SENSORS), "x": F.array(*DETECTOR_SENSORS)}
        )
        scored = apply_models(
            vectors, ["row_id"], models, replace(ONE_CLASS, vector="pair"), AUTOENCODER
        )
        anomaly_flags = {
            "one_class_anomaly": is_one_class_outlier(),
            "autoencoder_anomaly": exceeds_loss_threshold(),
        }
        results_zone.append_out_of_order(scored.withColumns(anomaly_flags))

    run_stream(
        shots.select("row_id", *SHOT_KEY, "cycle_time"),
        warehouse,
        "scores",
        score_batch,
        every,
    )
    return results_zone.read().drop("additional_info_1", *KEY_READINGS)


def stream_press_polls(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain one row per poll by upserting new and updated fields, which may arrive out of order."""
    warehouse = Warehouse.of(spark, warehouse)
    table = UpsertTable(
        spark,
        warehouse.path("live/polls"),
        _POINT_SCHEMA,
        lambda points: get_latest_points(points, POLL_KEY),
    )
    stream = filter_cycle_points(stream_table(spark, source, "press_points"))
    run_stream(
        stream,
        warehouse,
        "polls",
        lambda points, batch_id: table.revise(batch_id, points),
        every,
    )
    field_map = F.map_from_entries(
        F.collect_list(F.struct("field_name", "field_value"))
    )
    polls = table.read().groupBy(*POLL_KEY).agg(field_map.alias("fields"))
    raw_polls = polls.withColumns(
        {name: F.col("fields")[name] for name in ("idx", *POLL_FEATURES)}
    )
    n_fields = F.size("fields").alias("n_fields")
    return cast_polls(raw_polls).select(
        "factory", "point_time", n_fields, "shot_time", *POLL_FEATURES
    )


def stream_production_runs(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each machine's production runs. A late shot may extend a run or merge two runs."""
    warehouse = Warehouse.of(spark, warehouse)
    table = UpsertTable(
        spark,
        warehouse.path("live/runs"),
        _RUN_SCHEMA,
        lambda spans: merge_spans(spans, MACHINE_KEY),
    )

    def upsert_batch(shots: DataFrame, batch_id: int) -> None:
        table.revise(batch_id, cell_spans(shots, MACHINE_KEY, "shot_time").drop("cell"))

    run_stream(
        _stream_on_time_shots(spark, source).select(*MACHINE_KEY, "shot_time"),
        warehouse,
        "runs",
        upsert_batch,
        every,
    )
    return table.read()


def _offset_machine_days(df: DataFrame, *days: int) -> DataFrame:
    """Shift the dates in `df` by each offset in `days` and return the distinct machine-days."""
    shifted_date = F.explode(
        F.array(*(F.date_add("record_date", offset) for offset in days))
    )
    return df.select(*MACHINE_KEY, shifted_date.alias("record_date")).distinct()


def _compute_daily_alarms(days: DataFrame, checked_zone: Zone) -> DataFrame:
    """Compute alarms for the given machine-days from all stored records, plus one placeholder row per machine-day."""
    required_days = _offset_machine_days(days, -1, 0)
    day_boundaries = F.expr(
        "explode(array(timestamp(record_date), timestamp(record_date + 1) - INTERVAL 1 MICROSECOND))"
    )
    stored = checked_zone.read_around(
        required_days.withColumn("record_time", day_boundaries)
    )
    records = materialize(
        join_on(
            stored.withColumn("record_date", F.to_date("record_time")),
            required_days,
            _MACHINE_DAY_KEY,
            "semi",
        )
    )
    readings = unpivot_barrels(records).withColumn(
        "record_date", F.to_date("record_time")
    )
    bounds = compute_daily_bounds(readings).withColumn(
        "record_date", F.date_add("record_date", 1)
    )
    target_bounds = join_on(
        bounds.select(*BARREL_DAY_KEY, "upper_bound"), days, _MACHINE_DAY_KEY, "semi"
    )
    alarms = attach(readings, target_bounds, BARREL_DAY_KEY).filter(
        "temperature > upper_bound"
    )
    return alarms.unionByName(days, allowMissingColumns=True)


def _get_latest_revisions(alarms: DataFrame) -> DataFrame:
    latest = alarms.groupBy(*_MACHINE_DAY_KEY).agg(F.max("revision").alias("revision"))
    return join_on(alarms, latest, latest.columns, "semi")


def stream_barrel_alarms(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    every: str | None = None,
) -> DataFrame:
    """Raise an alarm for each incoming temperature that exceeds its barrel's upper bound from the previous day.

    A late record changes that day's bound, so each batch appends a new revision of the alarms for every affected
    machine-day and the following day. Only the latest revision is returned.
    """
    warehouse = Warehouse.of(spark, warehouse)
    checked_zone = warehouse.zone("temperatures/checked")
    alarms = UpsertTable(
        spark, warehouse.path("live/alarms"), _ALARM_SCHEMA, _get_latest_revisions
    )

    def update_alarms(batch_df: DataFrame, batch_id: int) -> None:
        records = materialize(
            from_entries(
                deduplicate_records(batch_df).dropna(subset="record_time"), BARRELS
            )
        )
        affected_days = materialize(
            _offset_machine_days(
                records.withColumn("record_date", F.to_date("record_time")), 0, 1
            )
        )
        revised_alarms = _compute_daily_alarms(
            affected_days, checked_zone.append_out_of_order(records)
        )
        alarms.revise(
            batch_id,
            materialize(
                revised_alarms.withColumn("revision", F.lit(batch_id).cast("bigint"))
            ),
        )

    run_stream(
        stream_table(spark, source, "temperature_records"),
        warehouse,
        "alarms",
        update_alarms,
        every,
    )
    return alarms.read().dropna(subset="barrel").drop("record_date", "revision")
