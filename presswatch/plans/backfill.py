"""Backfill the score history of nightly runs using point-in-time model versions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswatch.concurrency import run_concurrently
from presswatch.functions.times import DEFAULT_AS_OF, next_run_day, run_date
from presswatch.learning.scoring import (
    AUTOENCODER,
    ONE_CLASS,
    Scorer,
    apply_models,
    exceeds_loss_threshold,
    is_one_class_outlier,
)
from presswatch.operators.joins import Lookup
from presswatch.operators.reshaping import union_by_name
from presswatch.plans.ingest import daily_ingest_catch_up
from presswatch.plans.progress import FinishedDays
from presswatch.plans.scoring import SCORING_DAYS
from presswatch.schemas import DETECTOR_SENSORS, MACHINE_KEY, ONE_CLASS_SENSORS
from presswatch.sources.models import ModelStore, output_width
from presswatch.sources.scratch import materialize
from presswatch.sources.tables import SourceLike
from presswatch.sources.warehouse import Warehouse, WarehouseLike


@dataclass(frozen=True)
class _Detector:
    """Detector configuration: scorer, input sensors, model output dimension, and the column logged as `score`."""

    name: str
    scorer: Scorer
    sensors: Sequence[str]
    n_outputs: int
    score: str

    def flag(self) -> Column:
        """Return a boolean column indicating whether a scored shot is anomalous."""
        return (
            is_one_class_outlier()
            if self.scorer is ONE_CLASS
            else exceeds_loss_threshold()
        )


_DETECTORS = (
    _Detector("one_class", ONE_CLASS, ONE_CLASS_SENSORS, 1, "decision"),
    _Detector(
        "autoencoder", AUTOENCODER, DETECTOR_SENSORS, len(DETECTOR_SENSORS), "loss_mae"
    ),
)
# Shots that share this key are eligible for the same runs.
_COHORT_KEY = ["factory", "first_run", "last_run"]


def _join_model_versions_as_of(
    runs: DataFrame, store: ModelStore, detector: _Detector
) -> DataFrame:
    """For each cohort and `run_date`, add a struct per model with its latest valid version as of that date, or null."""
    model_names = detector.scorer.models
    compatible_files = store.files().filter(
        output_width("layers", len(detector.sensors)) == detector.n_outputs
    )
    valid_versions = (
        store.versions()
        .filter(F.col("model_name").isin(*model_names))
        .join(compatible_files, "file_id", "left_semi")
    )
    daily_versions = valid_versions.groupBy(
        "factory", "model_name", next_run_day("inserted_time").alias("since")
    ).agg(F.max(F.struct("inserted_time", "version_id", "file_id")).alias("version"))
    latest_version_exprs = (
        F.expr(
            f"max(if(model_name = '{name}' AND since <= run_date, version, NULL)) {name}"
        )
        for name in model_names
    )
    return (
        runs.join(daily_versions, "factory", "left")
        .groupBy(*runs.columns)
        .agg(*latest_version_exprs)
    )


def _backfill(
    detector: _Detector, cleaned: DataFrame, store: ModelStore, warehouse: Warehouse
) -> None:
    model_names = detector.scorer.models
    shots = cleaned.dropna(subset=detector.sensors).withColumn(
        "x", F.array(*detector.sensors)
    )
    cohorts = shots.groupBy(*_COHORT_KEY).agg(F.count("*").alias("n_shots"))
    candidate_runs = cohorts.withColumn(
        "run_date", F.explode(F.sequence("first_run", "last_run"))
    )
    runs = materialize(_join_model_versions_as_of(candidate_runs, store, detector))
    runs_without_model = runs.filter(
        " OR ".join(f"{name} IS NULL" for name in model_names)
    ).groupBy("factory", "run_date")
    unscored_counts = runs_without_model.agg(F.sum("n_shots").alias("n_shots"))
    warehouse.snapshots(f"reports/runs_without_{detector.name}").write_dates(
        unscored_counts
    )

    file_id_cols = [f"{name}_file" for name in model_names]
    first_scoring_runs = (
        runs.dropna()
        .groupBy(*_COHORT_KEY)
        .agg(F.min(F.struct("run_date", *model_names)).alias("run"))
    )
    selected_versions = first_scoring_runs.selectExpr(
        *_COHORT_KEY,
        "run.run_date AS scored_on",
        f"run.{detector.name}.version_id AS version_id",
        f"bigint({'run.scaler.version_id' if 'scaler' in model_names else 'NULL'}) AS scaler_version_id",
        *(
            f"run.{name}.file_id AS {file_id_col}"
            for name, file_id_col in zip(model_names, file_id_cols)
        ),
    )
    version_lookup = Lookup(selected_versions, _COHORT_KEY)
    models = version_lookup.table.select(*file_id_cols).distinct()
    for name, file_id_col in zip(model_names, file_id_cols):
        models = models.join(store.files().toDF(file_id_col, name), file_id_col)
    shots_with_versions = version_lookup.attach(
        shots.select("row_id", "machine_name", "shot_time", "x", *_COHORT_KEY)
    )
    scored = apply_models(
        shots_with_versions, ["row_id"], models, detector.scorer, keys=file_id_cols
    )
    flagged = scored.withColumns(
        {"score": F.col(detector.score), "anomaly": detector.flag()}
    )
    warehouse.zone(f"history/{detector.name}").append(flagged)


def backfill_scores(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    first_day: date | None = None,
    last_day: date = run_date(DEFAULT_AS_OF) + timedelta(days=1),
) -> DataFrame:
    """Backfill ingestion over a range of midnight runs, and log the one-class and autoencoder scores of those runs.

    A run uses the clean shots in its four-day lookback window and the model versions stored by then, excluding versions
    whose file is missing or incompatible with the sensors. Each shot is scored by its first eligible run that has a
    model, so any range takes a single pass with no day-by-day replay. Completed days are checkpointed, and later calls
    resume after them. The `runs_without_*` reports list the factories with no model on each run date. Returns the union
    of both score logs.
    """
    warehouse = Warehouse.of(spark, warehouse)
    daily_ingest_catch_up(spark, source, warehouse, first_day, last_day)
    clean_zone = warehouse.zone("clean/shots")
    checkpoint = FinishedDays(warehouse, "backfill_days")
    start = (
        checkpoint.next_day(first_day)
        or clean_zone.read().agg(F.min("cleaned_on")).first()[0]
    )

    if start is not None and start <= last_day:
        first_run = F.greatest(
            "cleaned_on", F.date_add(F.to_date("shot_time"), 1), F.lit(start)
        )
        last_run = F.least(
            F.date_add(next_run_day("shot_time"), SCORING_DAYS - 1), F.lit(last_day)
        )
        recent_shots = clean_zone.read(
            since=F.lit(start - timedelta(days=SCORING_DAYS))
        )
        eligible_shots = recent_shots.withColumns(
            {"first_run": first_run, "last_run": last_run}
        ).filter("first_run <= last_run")
        store = warehouse.models(source)
        run_concurrently(
            spark,
            (
                partial(_backfill, detector, eligible_shots, store, warehouse)
                for detector in _DETECTORS
            ),
        )
        checkpoint.record(start, last_day)

    score_logs = (
        warehouse.zone(f"history/{d.name}").read().withColumn("detector", F.lit(d.name))
        for d in _DETECTORS
    )
    version_cols = "version_id", "scaler_version_id"
    return union_by_name(score_logs).select(
        "row_id",
        "detector",
        *MACHINE_KEY,
        "shot_time",
        "scored_on",
        *version_cols,
        "score",
        "anomaly",
    )
