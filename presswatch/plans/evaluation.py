"""Evaluate the detectors in the score log: loss distributions and classification metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswatch.operators.cleaning import nullify_non_finite, first_per_key
from presswatch.operators.metrics import binary_metrics, roc_auc
from presswatch.operators.profiles import histogram
from presswatch.schemas import MACHINE_KEY
from presswatch.sources.scratch import materialize
from presswatch.sources.tables import SourceLike, read_table

_DETECTOR_KEY = ["factory", "model_name"]


def _read_scores(spark: SparkSession, source: SourceLike) -> DataFrame:
    return nullify_non_finite(read_table(spark, source, "score_log"), ["loss_mae"])


def _read_labelled_scores(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Join each shot's first score per detector to its latest `label`. Unlabelled shots are treated as normal."""
    join_keys = ["epoch_seconds", *MACHINE_KEY]
    scores = first_per_key(
        _read_scores(spark, source),
        ["shot_time", *MACHINE_KEY, "model_name"],
        ["log_id"],
    )
    latest_label = F.max_by("shot_class", "label_id").alias("label")
    labels = (
        read_table(spark, source, "labelled_shots")
        .groupBy(*join_keys)
        .agg(latest_label)
    )
    labelled = scores.withColumn("epoch_seconds", F.unix_seconds("shot_time")).join(
        labels, join_keys, "left"
    )
    return labelled.fillna(0, ["label"]).select(
        *_DETECTOR_KEY, "label", "anomaly", "loss_mae"
    )


def loss_histogram(
    spark: SparkSession, source: SourceLike, bins: int = 20
) -> DataFrame:
    """Compute an equal-width histogram of each detector's losses, for choosing a threshold."""
    return histogram(
        _read_scores(spark, source), _DETECTOR_KEY, "loss_mae", "n_scores", bins
    )


def detector_metrics(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute confusion matrix counts, precision, recall, G-mean and F1 per factory and detector."""
    return binary_metrics(
        _read_labelled_scores(spark, source), _DETECTOR_KEY, "label", "anomaly"
    ).drop("balanced_accuracy")


def detector_roc_auc(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute ROC AUC per factory and detector, separately from the anomaly flags and from the losses."""
    scores = materialize(_read_labelled_scores(spark, source))
    return (
        binary_metrics(scores, _DETECTOR_KEY, "label", "anomaly")
        .join(
            roc_auc(scores, _DETECTOR_KEY, "label", "loss_mae"), _DETECTOR_KEY, "left"
        )
        .selectExpr(
            *_DETECTOR_KEY,
            "tp + fn AS n_positive",
            "tn + fp AS n_negative",
            "balanced_accuracy AS flag_auc",
            "auc AS loss_auc",
        )
    )
