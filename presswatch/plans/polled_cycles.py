"""Daily and weekly pipelines for polled presses. All stages after landing read from the warehouse zones."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswatch.functions.parsing import parse_number, parse_time
from presswatch.functions.times import (
    DEFAULT_AS_OF,
    days_before,
    within_last_days,
    run_date,
    to_utc,
)
from presswatch.operators.reshaping import union_by_name
from presswatch.plans import ingest, reports, scoring
from presswatch.plans.classification import (
    FACTORY_RATING,
    POLLED_FACTORY_RATINGS,
    rate_measurement_labels,
)
from presswatch.plans.inputs import POLL_LOOKBACK_DAYS, deduplicate_polls
from presswatch.plans.labelling import (
    LABELLED_MEASUREMENT,
    MEASUREMENT_LABELS,
    TRAINING_DAYS,
    store_measurement_labels,
)
from presswatch.plans.progress import Stages, run_stages
from presswatch.plans.training import TrainingRun
from presswatch.schemas import POLL_FEATURES, POLL_FIELDS
from presswatch.sources.tables import SourceLike
from presswatch.sources.warehouse import Warehouse, WarehouseLike

_POLLED_SHOT_KEY = ["factory", "shot_time"]


def _read_recent_rows(
    warehouse: Warehouse, name: str, as_of: datetime, days: int
) -> DataFrame:
    zone = warehouse.zone(name)
    return zone.read(since=days_before(as_of, days)).filter(
        within_last_days(zone.time, as_of, days)
    )


def _ingest_phases(
    source: SourceLike, warehouse: Warehouse, as_of: datetime, landing_days: int
) -> list[Stages]:
    def clean_polls() -> None:
        polls = deduplicate_polls(
            _read_recent_rows(warehouse, "raw/polls", as_of, POLL_LOOKBACK_DAYS)
        )
        ingest.store_measurements(polls, warehouse, run_date(as_of))

    landing_phase = {
        "land": lambda: ingest.land_press_polls(
            warehouse.spark, source, warehouse, as_of, landing_days
        )
    }
    return [landing_phase, {"clean": clean_polls}]


def _summarise_replica(warehouse: Warehouse, on_site: Warehouse) -> DataFrame:
    detectors = "one_class", "autoencoder"
    flag_exprs = (
        F.expr(f"bool_or(anomaly) FILTER (WHERE model_name = '{name}') AS {name}")
        for name in detectors
    )
    shot_scores = (
        on_site.zone("replica/polled_scores")
        .read()
        .groupBy(*_POLLED_SHOT_KEY)
        .agg(*flag_exprs, F.max("loss_mae").alias("loss"))
    )
    count_exprs = (
        expr
        for name in detectors
        for expr in (
            F.count(name).alias(f"{name}_scored"),
            F.count_if(name).alias(f"{name}_flagged"),
        )
    )
    shots = (
        warehouse.zone("clean/measurements")
        .read()
        .join(shot_scores, _POLLED_SHOT_KEY, "left")
    )
    return shots.groupBy("factory", F.to_date("shot_time").alias("shot_date")).agg(
        F.count("*").alias("clean_shots"),
        *count_exprs,
        F.count_if(F.greatest(*detectors)).alias("any_flagged"),
        F.avg("loss").alias("mean_loss"),
    )


def daily_polled_scoring(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    as_of: datetime = DEFAULT_AS_OF,
    on_site: WarehouseLike = None,
    stage: str | None = None,
) -> DataFrame:
    """Land and clean the polls, score the recent shots with both detectors and replicate the scores.

    The stages are `land`, `clean`, `one_class`, `autoencoder` and `replicate`; reruns skip completed stages.
    Returns, per factory and day, the clean shot count and the scored and flagged counts in the on-site store.
    """
    warehouse = Warehouse.of(spark, warehouse)
    on_site = warehouse.on_site(on_site)
    run = scoring.ScoringRun(source, warehouse, as_of)

    def read_feature_vectors() -> DataFrame:
        shots = _read_recent_rows(
            warehouse, "clean/measurements", as_of, scoring.SCORING_DAYS
        )
        return shots.select(*_POLLED_SHOT_KEY, F.array(*POLL_FEATURES).alias("x"))

    def read_recent_scores(name: str) -> DataFrame:
        scores = _read_recent_rows(
            warehouse, f"results/polled_{name}", as_of, scoring.REPLICATION_DAYS
        )
        return scores.withColumn("model_name", F.lit(name))

    replica = on_site.zone("replica/polled_scores")
    phases = [
        *_ingest_phases(source, warehouse, as_of, POLL_LOOKBACK_DAYS),
        {
            "one_class": lambda: run.polled_one_class(read_feature_vectors()),
            "autoencoder": lambda: run.polled_autoencoder(read_feature_vectors()),
        },
        {
            "replicate": lambda: replica.append(
                union_by_name(map(read_recent_scores, scoring.REPLICATED_MODELS))
            )
        },
    ]
    run_stages(warehouse, "daily_polled_scoring", as_of, phases, stage)
    return _summarise_replica(warehouse, on_site)


def _summarise_week(
    source: SourceLike, warehouse: Warehouse, as_of: datetime
) -> DataFrame:
    def read_snapshot(name: str, schema: str) -> DataFrame:
        return warehouse.snapshots(name).read(
            f"{schema}, run_date date", run_date(as_of)
        )

    def count_by_factory(df: DataFrame, *count_exprs: str) -> DataFrame:
        return df.groupBy("factory").agg(*map(F.expr, count_exprs))

    is_new = F.col("is_own") & (F.col("inserted_time") == to_utc(as_of))
    versions = (
        warehouse.models(source)
        .versions()
        .withColumn("new_model", F.when(is_new, F.col("model_name")))
    )
    labelled_shots = read_snapshot(MEASUREMENT_LABELS, LABELLED_MEASUREMENT)
    summary = count_by_factory(
        warehouse.zone("raw/polls").read(), "count(*) AS raw_polls"
    )
    for counts in (
        count_by_factory(
            warehouse.zone("clean/measurements").read(), "count(*) AS clean_shots"
        ),
        count_by_factory(
            read_snapshot(reports.MEASUREMENT_STATISTICS, "factory string"),
            "count(*) AS statistics_rows",
        ),
        count_by_factory(
            labelled_shots,
            "count(*) AS snapshot_rows",
            "count_if(shot_class = 1) AS anomalies",
        ),
        count_by_factory(
            versions,
            "int(count(DISTINCT new_model)) AS versions_added",
            "count_if(new_model IS NULL) AS earlier_versions",
        ),
        count_by_factory(
            read_snapshot(POLLED_FACTORY_RATINGS, FACTORY_RATING),
            "int(count(best_f1)) AS families_rated",
        ),
    ):
        summary = summary.join(counts, "factory", "left")
    return summary.fillna(0)


def weekly_polled_retraining(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    as_of: datetime = DEFAULT_AS_OF,
    stage: str | None = None,
) -> DataFrame:
    """Profile six months of polls, label the last week's shots, train both detectors on them and rate the labels.

    The stages are `land`, `clean`, `labels`, `statistics`, `one_class`, `autoencoder` and `rating`; reruns skip
    completed stages. Returns per-factory counts of the rows, models and ratings stored by each stage.
    """
    warehouse, snapshot_date = Warehouse.of(spark, warehouse), run_date(as_of)
    run = TrainingRun(warehouse, as_of, report_prefix="polled_")

    def write_statistics() -> None:
        numeric_fields = [name for name in POLL_FIELDS if name != "idx"]
        fields = F.map_from_arrays(
            F.lit(numeric_fields), F.array(*map(parse_number, numeric_fields))
        )
        non_null_fields = F.map_filter(
            fields, lambda _, value: value.isNotNull()
        ).alias("fields")
        polls = _read_recent_rows(
            warehouse, "raw/polls", as_of, reports.POLL_HISTORY_DAYS
        )
        parsed_polls = polls.select(
            "factory", parse_time("idx").alias("shot_time"), non_null_fields
        )
        reports.store_field_statistics(parsed_polls, warehouse, as_of)

    def write_labels() -> None:
        store_measurement_labels(
            _read_recent_rows(warehouse, "clean/measurements", as_of, TRAINING_DAYS),
            warehouse,
            snapshot_date,
        )

    def read_labelled_shots() -> DataFrame:
        return warehouse.snapshots(MEASUREMENT_LABELS).read(
            f"{LABELLED_MEASUREMENT}, run_date date", snapshot_date
        )

    label_dependent_stages = {
        "one_class": lambda: run.one_class(
            read_labelled_shots(), ["shot_time"], POLL_FEATURES
        ),
        "autoencoder": lambda: run.autoencoder(
            read_labelled_shots(), ["shot_time"], POLL_FEATURES
        ),
        "rating": lambda: rate_measurement_labels(
            read_labelled_shots(), warehouse, snapshot_date
        ),
    }
    ingestion_phases = _ingest_phases(
        source, warehouse, as_of, reports.POLL_HISTORY_DAYS
    )
    # No stage depends on the statistics, so they use the idle capacity between the rating stage's many short scans.
    phases = [
        *ingestion_phases,
        {"labels": write_labels},
        {"statistics": write_statistics, **label_dependent_stages},
    ]
    run_stages(warehouse, "weekly_polled_retraining", as_of, phases, stage)
    return _summarise_week(source, warehouse, as_of)
