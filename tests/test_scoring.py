"""Compare scores from saved models with a brute-force, all-pairs reference implementation."""

import numpy as np
import pandas as pd
import pytest

from presswatch.plans import scoring
from presswatch.plans.inputs_sql import (
    SHOT_KEY_SQL,
    MEASUREMENTS,
    SHOTS,
    qualify_first_row,
    in_last_days,
    recent_shots,
)
from presswatch.schemas import (
    DETECTOR_SENSORS,
    DISTILLATION_SENSORS,
    ONE_CLASS_SENSORS,
    POLL_FEATURES,
)
from presswatch.streaming.jobs import stream_score_shots
from tests.brute_force import forward, load_latest_models, reconstruct, minmax_scale
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def runs(scenario):
    return scenario.run_all(
        scoring.score_autoencoder,
        scoring.score_measurements,
        scoring.score_distilled,
        scoring.approx_covariance_scores,
        stream_score_shots,
    )


@pytest.fixture(scope="module")
def models(scenario):
    return load_latest_models(scenario.folder)


def reconstruct_by_factory(shots, features, models):
    return pd.concat(
        reconstruct(
            group, features, models[factory, "scaler"], models[factory, "autoencoder"]
        )
        for factory, group in shots.dropna(subset=list(features)).groupby("factory")
        if (factory, "scaler") in models and (factory, "autoencoder") in models
    )


def score_with_both_detectors(shots, one_class_features, autoencoder_features, models):
    """Return all shots with autoencoder and one-class results, which are null where the model is missing."""
    scored = reconstruct_by_factory(shots, autoencoder_features, models)
    scored["autoencoder_anomaly"] = scored.loss_mae > 0.1
    flags = pd.concat(
        pd.Series(
            forward(
                models[factory, "one_class"], group[list(one_class_features)].values
            )[:, 0]
            < 0,
            group.index,
        )
        for factory, group in shots.groupby("factory")
        if (factory, "one_class") in models
    )
    return shots.join(scored.drop(columns=shots.columns)).assign(
        one_class_anomaly=flags
    )


def assert_job_output(run, expected):
    assert_same_rows(run.table, expected[run.table.column_names])


def test_autoencoder_scores(scenario, runs, models):
    expected = reconstruct_by_factory(
        scenario.sql(recent_shots(4)), DETECTOR_SENSORS, models
    )
    assert_job_output(
        runs[scoring.score_autoencoder],
        expected.assign(threshold=0.1, anomaly=expected.loss_mae > 0.1),
    )


def test_factories_without_a_model_are_reported(scenario, runs):
    run = runs[scoring.score_autoencoder]
    factories_with_shots = set(
        scenario.sql(recent_shots(4)).dropna(subset=list(DETECTOR_SENSORS)).factory
    )
    reported_factories = set(
        run.stored("reports/autoencoder_coverage").query("not has_model").factory
    )
    assert reported_factories == factories_with_shots - set(run.rows.factory)


def test_distilled_scores(scenario, runs, models):
    factory_scores = []
    for factory, shots in scenario.sql(recent_shots(4)).groupby("factory"):
        if (factory, "student") in models and (factory, "teacher") in models:
            x = minmax_scale(shots[list(DISTILLATION_SENSORS)].fillna(0).to_numpy())
            student = forward(models[factory, "student"], x)
            teacher = forward(models[factory, "teacher"], x)
            loss = 0.1 * np.abs(student - x).mean(axis=1) + 0.9 * np.abs(
                student - teacher
            ).mean(axis=1)
            factory_scores.append(
                shots.assign(loss_mae=loss, anomaly=(loss > 0.1).astype(int))
            )
    assert_job_output(runs[scoring.score_distilled], pd.concat(factory_scores))
    assert (
        runs[scoring.score_distilled].stored("results/distilled").scoring_seconds > 0
    ).all()


def test_polled_press_scores(scenario, runs, models):
    shots = scenario.sql(f"FROM {MEASUREMENTS} WHERE {in_last_days('shot_time', 4)}")
    assert_job_output(
        runs[scoring.score_measurements],
        score_with_both_detectors(shots, POLL_FEATURES, POLL_FEATURES, models),
    )


def test_streaming_scores(scenario, runs, models):
    not_null_filter = " AND ".join(
        f"{column} IS NOT NULL" for column in ("shot_time", *DETECTOR_SENSORS)
    )
    shots = scenario.sql(
        f"FROM {SHOTS} WHERE {not_null_filter} {qualify_first_row(SHOT_KEY_SQL, 'row_id')}"
    )
    assert_job_output(
        runs[stream_score_shots],
        score_with_both_detectors(shots, ONE_CLASS_SENSORS, DETECTOR_SENSORS, models),
    )


def test_approx_covariance_scores_are_close_to_exact_scores(scenario, runs, models):
    exact = reconstruct_by_factory(
        scenario.sql(f"FROM {SHOTS} {qualify_first_row(SHOT_KEY_SQL, 'row_id')}"),
        DETECTOR_SENSORS,
        models,
    )
    approx = runs[scoring.approx_covariance_scores].rows
    assert_same_rows(
        approx.drop(columns="covariance_score"),
        exact[["row_id", "factory", "loss_mae"]],
    )
    joined = approx.merge(exact, on=["row_id", "factory"], suffixes=("", "_exact"))
    within_tolerance = (
        joined.covariance_score / joined.covariance_score_exact - 1
    ).abs() <= 0.05
    assert within_tolerance.groupby(joined.factory).mean().min() >= 0.98
