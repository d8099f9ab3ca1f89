"""Daily scoring of recent shots with each factory's latest detectors.

Scores are appended to result logs that keep the first score per shot, and each job returns its log. The `*_coverage`
reports show which factories had shots but no model.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswatch.concurrency import run_concurrently
from presswatch.functions.times import DEFAULT_AS_OF, within_last_days, run_date, to_utc
from presswatch.learning.one_class import fit_one_class
from presswatch.learning.scoring import (
    AUTOENCODER,
    DISTILLED,
    LOSS_THRESHOLD,
    ONE_CLASS,
    Scorer,
    apply_models,
    exceeds_loss_threshold,
    is_one_class_outlier,
)
from presswatch.operators.cleaning import nullify_non_finite
from presswatch.operators.covariance_scores import (
    covariance_scores,
    estimate_covariance_scores,
    normalise_scores,
)
from presswatch.operators.joins import attach
from presswatch.operators.profiles import class_balance
from presswatch.operators.scaling import fit_minmax, scale
from presswatch.plans.inputs import (
    deduplicate_shots,
    read_logged_shots,
    read_recent_measurements,
    read_recent_shots,
)
from presswatch.schemas import (
    DETECTOR_SENSORS,
    DISTILLATION_SENSORS,
    KEY_READINGS,
    MACHINE_KEY,
    ONE_CLASS_SENSORS,
    POLL_FEATURES,
    SHOT_KEY,
)
from presswatch.sources.models import ModelStore
from presswatch.sources.scratch import materialize
from presswatch.sources.tables import SourceLike, read_table
from presswatch.sources.warehouse import Warehouse, WarehouseLike

SCORING_DAYS = 4
REPLICATION_DAYS = 50
REPLICATED_MODELS = ("autoencoder", "one_class")

_FACTORY_KEY = ["factory"]
_SHOT_COLUMNS = ("row_id", *MACHINE_KEY, "shot_time")


def _assemble_feature_vectors(shots: DataFrame, features: Sequence[str]) -> DataFrame:
    return shots.dropna(subset=features).select(
        "row_id", *SHOT_KEY, F.array(*features).alias("x")
    )


def _with_covariance_scores(
    scored: DataFrame, id_columns: Sequence[str], size: int
) -> DataFrame:
    scored = materialize(scored)
    join_keys = [*id_columns, "factory"]
    scores = normalise_scores(
        covariance_scores(scored, _FACTORY_KEY, id_columns, "errors", size),
        _FACTORY_KEY,
    )
    return scored.join(scores, join_keys).withColumn(
        "anomaly", exceeds_loss_threshold()
    )


@dataclass(frozen=True)
class ScoringRun:
    """Scores deduplicated shots with the latest source and warehouse models. Each method returns its result log.

    Scoring reads its input several times, so the input is materialized unless the caller sets `shots_are_stored`.
    """

    source: SourceLike
    warehouse: Warehouse
    as_of: datetime
    shots_are_stored: bool = False

    @property
    def store(self) -> ModelStore:
        """The combined model store of the source and the warehouse."""
        return self.warehouse.models(self.source)

    def one_class(self, shots: DataFrame) -> DataFrame:
        """Log the one-class decision for each shot that has both input features."""
        vectors = self._stored(_assemble_feature_vectors(shots, ONE_CLASS_SENSORS))
        scored = self._apply("one_class", vectors, ["row_id"], ONE_CLASS)
        versioned = attach(
            scored,
            self.store.newest("one_class").select("factory", "version_id"),
            _FACTORY_KEY,
        )
        return self._log(
            "one_class", versioned.withColumn("anomaly", is_one_class_outlier())
        )

    def autoencoder(self, shots: DataFrame) -> DataFrame:
        """Log the reconstruction loss and covariance scores for each shot that has all four input features."""
        vectors = self._stored(_assemble_feature_vectors(shots, DETECTOR_SENSORS))
        scored = self._apply("autoencoder", vectors, ["row_id"], AUTOENCODER)
        scored = _with_covariance_scores(scored, ["row_id"], len(DETECTOR_SENSORS))
        return self._log(
            "autoencoder", scored.withColumn("threshold", F.lit(LOSS_THRESHOLD))
        )

    def distilled(self, shots: DataFrame) -> DataFrame:
        """Log the student model's blended loss for each shot, with the run timestamp and scoring duration."""
        input_columns = [f"input_{i}" for i in range(len(DISTILLATION_SENSORS))]
        fill_exprs = (
            f"nvl({sensor}, 0) AS {name}"
            for sensor, name in zip(DISTILLATION_SENSORS, input_columns)
        )
        shots = self._stored(shots.selectExpr("row_id", *SHOT_KEY, *fill_exprs))
        scaled = scale(
            shots,
            fit_minmax(shots, _FACTORY_KEY, input_columns),
            _FACTORY_KEY,
            input_columns,
        )
        vectors = scaled.select("row_id", *SHOT_KEY, F.array(*input_columns).alias("x"))

        start_time = time.monotonic()
        scored = materialize(self._apply("distilled", vectors, ["row_id"], DISTILLED))
        timing = {
            "scored_at": F.lit(to_utc(self.as_of)),
            "scoring_seconds": F.lit(time.monotonic() - start_time),
        }
        return self._log(
            "distilled",
            scored.withColumns(
                {"anomaly": exceeds_loss_threshold().cast("int"), **timing}
            ),
        )

    def polled_one_class(self, vectors: DataFrame) -> DataFrame:
        """Log the one-class anomaly flag for polled shots, using the feature vectors in `x`."""
        scored = self._apply("polled_one_class", vectors, ["shot_time"], ONE_CLASS)
        return self._log(
            "polled_one_class", scored.withColumn("anomaly", is_one_class_outlier())
        )

    def polled_autoencoder(self, vectors: DataFrame) -> DataFrame:
        """Log the reconstruction loss and covariance scores for polled shots, using the feature vectors in `x`."""
        scored = self._apply("polled_autoencoder", vectors, ["shot_time"], AUTOENCODER)
        return self._log(
            "polled_autoencoder",
            _with_covariance_scores(scored, ["shot_time"], len(POLL_FEATURES)),
        )

    def _stored(self, shots: DataFrame) -> DataFrame:
        return shots if self.shots_are_stored else materialize(shots)

    def _apply(
        self, name: str, vectors: DataFrame, id_columns: Sequence[str], scorer: Scorer
    ) -> DataFrame:
        has_model = self.store.pointers(*scorer.models).selectExpr(
            "factory", "true AS has_model"
        )
        coverage = (
            vectors.groupBy("factory")
            .agg(F.count("*").alias("n_shots"))
            .join(has_model, "factory", "left")
        )
        self.warehouse.report(
            run_date(self.as_of), **{f"{name}_coverage": coverage.fillna(False)}
        )
        return apply_models(
            vectors, id_columns, self.store.load(*scorer.models), scorer
        )

    def _log(self, name: str, scored: DataFrame) -> DataFrame:
        return self.warehouse.zone(f"results/{name}").append(scored).read()


def score_one_class(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Flag shots from the last four days that fall outside the stored one-class detector's decision boundary."""
    run = ScoringRun(source, Warehouse.of(spark, warehouse), as_of)
    return run.one_class(read_recent_shots(spark, source, as_of, SCORING_DAYS)).select(
        *_SHOT_COLUMNS, "version_id", "decision", "anomaly"
    )


def score_one_class_refit(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Fit one-class detectors on the last four days of shots and flag the outliers. No stored model is needed."""
    warehouse = Warehouse.of(spark, warehouse)
    shots = materialize(
        _assemble_feature_vectors(
            read_recent_shots(spark, source, as_of, SCORING_DAYS), ONE_CLASS_SENSORS
        )
    )
    _, scored = fit_one_class(shots, ["row_id"])
    flagged = scored.withColumn("anomaly", is_one_class_outlier())
    warehouse.report(
        run_date(as_of),
        one_class_refit_flags=class_balance(flagged, _FACTORY_KEY, "anomaly"),
    )
    return (
        warehouse.zone("results/one_class_refit")
        .append(flagged)
        .read()
        .select(*_SHOT_COLUMNS, "anomaly")
    )


def score_autoencoder(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Compute the reconstruction loss, anomaly flag and two covariance scores for shots from the last four days."""
    run = ScoringRun(source, Warehouse.of(spark, warehouse), as_of)
    return run.autoencoder(read_recent_shots(spark, source, as_of, SCORING_DAYS)).drop(
        "additional_info_1", *KEY_READINGS
    )


def score_distilled(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Flag shots from the last four days by the student model's error against both the input and the teacher's output.

    Missing readings are filled with 0, and each sensor is min-max scaled per factory over the scoring window.
    """
    run = ScoringRun(source, Warehouse.of(spark, warehouse), as_of)
    return run.distilled(read_recent_shots(spark, source, as_of, SCORING_DAYS)).select(
        *_SHOT_COLUMNS, "loss_mae", "anomaly"
    )


def score_measurements(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Score the last four days of polled shots with both detectors. Results are null where a model is missing."""
    run = ScoringRun(source, Warehouse.of(spark, warehouse), as_of)
    join_keys = ["factory", "shot_time"]
    shots = read_recent_measurements(spark, source, as_of, SCORING_DAYS)
    vectors = materialize(shots.select(*join_keys, F.array(*POLL_FEATURES).alias("x")))
    one_class_scores, autoencoder_scores = run_concurrently(
        spark,
        [
            lambda: run.polled_one_class(vectors),
            lambda: run.polled_autoencoder(vectors),
        ],
    )
    return (
        vectors.select(*join_keys)
        .join(
            one_class_scores.withColumnRenamed("anomaly", "one_class_anomaly"),
            join_keys,
            "left",
        )
        .join(
            autoencoder_scores.withColumnRenamed("anomaly", "autoencoder_anomaly"),
            join_keys,
            "left",
        )
    )


def approx_covariance_scores(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike = None
) -> DataFrame:
    """Estimate the covariance score of every shot in the history, in time linear in the number of shots."""
    shots = deduplicate_shots(read_logged_shots(spark, source)).dropna(
        subset=DETECTOR_SENSORS
    )
    shots = materialize(
        shots.select("row_id", "factory", F.array(*DETECTOR_SENSORS).alias("x"))
    )
    eligible_factories = shots.groupBy("factory").count().filter("count >= 2")
    models = Warehouse.of(spark, warehouse).models(source).load(*AUTOENCODER.models)
    scored = apply_models(
        shots,
        ["row_id"],
        models.join(eligible_factories, "factory", "left_semi"),
        AUTOENCODER,
    )
    scored = materialize(scored.select("row_id", "factory", "loss_mae", "errors"))
    return estimate_covariance_scores(
        scored, _FACTORY_KEY, ["row_id"], "errors", len(DETECTOR_SENSORS)
    ).drop("errors")


def copy_scores(log: DataFrame, on_site: Warehouse, as_of: datetime) -> DataFrame:
    """Append recent `REPLICATED_MODELS` scores to the replica and return it. Keeps the lowest `log_id` per shot."""
    model_scores = log.filter(F.col("model_name").isin(*REPLICATED_MODELS))
    recent = model_scores.filter(within_last_days("shot_time", as_of, REPLICATION_DAYS))
    return (
        on_site.zone("replica/scores")
        .append(nullify_non_finite(recent, ["loss_mae"]), first_by="log_id")
        .read()
    )


def replicate_scores(
    spark: SparkSession,
    source: SourceLike,
    on_site: WarehouseLike = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Copy the last 50 days of both detectors' scores, deduplicated by shot, to the on-site replica and return it."""
    return copy_scores(
        read_table(spark, source, "score_log"), Warehouse.of(spark, on_site), as_of
    )
