"""Test that detectors train successfully, are saved, and reproduce their results when reloaded."""

from dataclasses import replace

import numpy as np
import pytest
from presswatch.learning.adversarial import MIN_GAIN, NETWORK_NAMES, PATIENCE
from presswatch.plans import sequences, sequences_sql
from presswatch.schemas import POLL_FEATURES
from tests.brute_force import forward, load_latest_models
from tests.compare import query
from tests.scenarios import Scenario, append_source_file


def load_saved_models(run):
    return load_latest_models(run.warehouse.path("models"))


def assert_flags_four_percent_as_outliers(shots, features):
    large_groups = [
        group
        for _, group in shots.groupby("factory")
        if len(group.drop_duplicates(list(features))) >= 400
    ]
    assert large_groups
    for group in large_groups:
        x = group[list(features)].to_numpy()
        centroid_distance = np.linalg.norm(x - x.mean(axis=0), axis=1)
        assert 0.02 <= group.anomaly.mean() <= 0.06
        assert (
            centroid_distance[group.anomaly].mean()
            > centroid_distance[~group.anomaly].mean()
        )
    assert (shots.groupby(["factory", *features]).anomaly.nunique() == 1).all()


def assert_autoencoders_beat_baseline(shots, features, models):
    model_loss = baseline_loss = 0
    for factory, group in shots.groupby("factory"):
        is_training = (group.subset == "train").to_numpy()
        assert is_training.sum() == 4 * ((group.shot_class == 0).sum() // 5)
        assert not group.shot_class[is_training].any()
        x = forward(models[factory, "scaler"], group[list(features)].to_numpy())
        np.testing.assert_allclose(x[is_training].min(axis=0), 0, atol=1e-9)
        assert x[is_training].max() == pytest.approx(1)
        np.testing.assert_allclose(
            np.abs(forward(models[factory, "autoencoder"], x) - x).mean(axis=1),
            group.loss_mae,
        )
        model_loss += group.loss_mae[is_training].sum()
        baseline_loss += (
            np.abs(x[is_training] - np.median(x[is_training], axis=0))
            .mean(axis=1)
            .sum()
        )
    assert model_loss < 0.8 * baseline_loss


def test_each_gan_epoch_makes_one_pass_and_saves_models(plain):
    run = plain.run(sequences.train_sequence_gan, epochs=2)
    window_counts = plain.sql(sequences_sql.TRAINING_WINDOWS).groupby("factory").size()
    expected = {
        (factory, epoch): count
        for factory, count in window_counts.items()
        for epoch in (1, 2)
    }
    assert run.rows.set_index(["factory", "epoch"]).n_windows.to_dict() == expected
    versions = query(run.warehouse.path("models"), "FROM model_versions").to_pandas()
    assert (
        len(versions)
        == versions.version_id.nunique()
        == len(expected) * len(NETWORK_NAMES)
    )


def test_missing_sequence_model_is_trained_until_convergence(plain, tmp_path):
    newcomer = (
        plain.sql(sequences_sql.TRAINING_WINDOWS).factory.value_counts().index[-1]
    )
    append_source_file(
        tmp_path,
        "sequence_versions",
        query(plain.folder, f"FROM sequence_versions WHERE factory <> '{newcomer}'"),
    )
    for table in ("shot_changes", "sequence_files"):
        append_source_file(tmp_path, table, query(plain.folder, f"FROM {table}"))
    run = Scenario(plain.spark, tmp_path).run(sequences.score_sequences)

    losses = run.stored("snapshots/adversarial_losses/plasticizing_time").query(
        "factory == @newcomer"
    )
    errors = losses.sort_values("epoch").reconstruction_mse.tolist()
    assert losses.settled.tolist().count(True) == 1 and errors[-1] < 0.8 * errors[0]
    assert min(errors[:-PATIENCE]) - min(errors) < MIN_GAIN * errors[0]
    points = run.rows.query("factory == @newcomer")
    assert ((points.value - points.reconstruction) ** 2).mean(
        skipna=False
    ) < points.value.var()
