"""Test the single-pass backfill against a replay of the nightly scoring runs."""

from datetime import date

import numpy as np
import pandas as pd

from presswatch.plans import backfill, ingest_sql
from presswatch.plans.inputs_sql import SHOTS
from presswatch.schemas import DETECTOR_SENSORS, ONE_CLASS_SENSORS
from tests.brute_force import forward
from tests.compare import assert_same_rows, query

# Detector name -> (input columns, model names, required output size of each model).
DETECTORS = {
    "one_class": (list(ONE_CLASS_SENSORS), ["one_class"], 1),
    "autoencoder": (list(DETECTOR_SENSORS), ["scaler", "autoencoder"], 4),
}


def is_shape_compatible(layers, n_inputs, n_outputs):
    try:
        return bool(layers) and forward(layers, np.zeros((1, n_inputs))).shape == (
            1,
            n_outputs,
        )
    except (ValueError, TypeError, IndexError):
        return False


def replay_nightly_scoring(scenario, detector):
    sensors, model_names, n_outputs = DETECTORS[detector]
    layers_by_file = {
        row["file_id"]: row["layers"]
        for row in query(scenario.folder, "FROM model_files").to_pylist()
    }
    valid_file_ids = [
        file_id
        for file_id, layers in layers_by_file.items()
        if is_shape_compatible(layers, len(sensors), n_outputs)
    ]
    versions = scenario.sql(
        f"FROM model_versions WHERE file_id IN {valid_file_ids} ORDER BY inserted_time, version_id"
    )
    cleaned_sql = f"SELECT s.*, cleaned_on FROM {SHOTS} s JOIN ({ingest_sql.BACKFILLED_SHOTS}) USING (row_id)"
    pending = scenario.sql(cleaned_sql).dropna(subset=["cleaned_on", *sensors])
    for run_time in pd.date_range(pending.cleaned_on.min(), "2024-07-16", tz="UTC"):
        pending = pending[pending.shot_time > run_time - pd.Timedelta(days=4)]
        latest_versions = {
            (row.factory, row.model_name): row
            for row in versions[versions.inserted_time <= run_time].itertuples()
        }
        for factory, shots in pending[pending.cleaned_on <= run_time.date()].groupby(
            "factory"
        ):
            if all((factory, name) in latest_versions for name in model_names):
                first_stage = latest_versions[factory, model_names[0]]
                last_stage = latest_versions[factory, detector]
                x = forward(
                    layers_by_file[first_stage.file_id], shots[sensors].to_numpy()
                )
                score = (
                    x[:, 0]
                    if first_stage is last_stage
                    else np.abs(
                        forward(layers_by_file[last_stage.file_id], x) - x
                    ).mean(axis=1)
                )
                pending = pending.drop(shots.index)
                yield shots.assign(
                    detector=detector,
                    scored_on=run_time.date(),
                    version_id=last_stage.version_id,
                    scaler_version_id=(
                        np.nan if first_stage is last_stage else first_stage.version_id
                    ),
                    score=score,
                    anomaly=score < 0 if first_stage is last_stage else score > 0.1,
                )


def test_resumed_backfill_matches_nightly_replay(plain):
    partial_run = plain.run(backfill.backfill_scores, last_day=date(2024, 7, 11))
    resumed_run = plain.run(backfill.backfill_scores, partial_run.warehouse)
    assert 0 < partial_run.table.num_rows < resumed_run.table.num_rows
    expected = pd.concat(
        shots
        for detector in DETECTORS
        for shots in replay_nightly_scoring(plain, detector)
    )
    assert_same_rows(
        resumed_run.table,
        expected[resumed_run.table.column_names],
        key=["row_id", "detector"],
    )

    runs_without_model = resumed_run.stored("reports/runs_without_autoencoder").rename(
        columns={"run_date": "scored_on"}
    )
    assert (
        len(runs_without_model) > 0
        and runs_without_model.merge(
            resumed_run.rows.query("detector == 'autoencoder'")
        ).empty
    )
