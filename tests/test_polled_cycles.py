"""Stop and resume the daily and weekly polled-press jobs, and compare them with jobs that read the source directly."""

from datetime import timedelta

import pytest

from presswatch.functions.times import DEFAULT_AS_OF
from presswatch.plans import (
    ingest,
    ingest_sql,
    labelling_sql,
    polled_cycles,
    reports_sql,
    scoring,
)
from tests.compare import assert_same_rows, query
from tests.scenarios import Scenario


def resume_after_landing(scenario, job, monkeypatch):
    landing_run = scenario.run(job, stage="land")
    with monkeypatch.context() as patch:
        patch.setattr(
            ingest,
            "land_press_polls",
            lambda *_: pytest.fail("A finished stage ran again."),
        )
        return scenario.run(job, landing_run.warehouse)


def test_daily_job(plain, monkeypatch):
    run = resume_after_landing(plain, polled_cycles.daily_polled_scoring, monkeypatch)
    shots = plain.sql(ingest_sql.CLEAN_MEASUREMENTS).merge(
        plain.run(scoring.score_measurements).rows, how="left"
    )
    flags = {
        name: shots[f"{name}_anomaly"].astype(float)
        for name in ("one_class", "autoencoder")
    }
    flagged = (flags["one_class"] == 1) | (flags["autoencoder"] == 1)
    by_day = shots.assign(
        shot_date=shots.shot_time.dt.date, either=flagged, **flags
    ).groupby(["factory", "shot_date"])
    expected = by_day.agg(
        clean_shots=("shot_time", "size"),
        one_class_scored=("one_class", "count"),
        one_class_flagged=("one_class", "sum"),
        autoencoder_scored=("autoencoder", "count"),
        autoencoder_flagged=("autoencoder", "sum"),
        any_flagged=("either", "sum"),
        mean_loss=("loss_mae", "mean"),
    )
    assert expected.any_flagged.sum() > 0
    assert_same_rows(run.table, expected.reset_index())
    assert_same_rows(
        plain.run(polled_cycles.daily_polled_scoring, run.warehouse).table, run.table
    )


def test_weekly_job_saves_models_used_by_daily_job(spark, data_root, monkeypatch):
    scenario = Scenario(spark, data_root / "sf0.001")
    run = resume_after_landing(
        scenario, polled_cycles.weekly_polled_retraining, monkeypatch
    )
    statistics = query(scenario.folder, reports_sql.MEASUREMENT_STATISTICS)
    assert_same_rows(
        run.stored("snapshots/measurement_statistics")[statistics.column_names],
        statistics,
    )

    summary = run.rows.set_index("factory")
    for column, sql in {
        "clean_shots": ingest_sql.CLEAN_MEASUREMENTS,
        "statistics_rows": reports_sql.MEASUREMENT_STATISTICS,
        "snapshot_rows": labelling_sql.FILTERED_MEASUREMENTS_IN_RUNS,
        "earlier_versions": "FROM model_versions",
    }.items():
        assert summary[column].equals(
            scenario.sql(sql)
            .factory.value_counts()
            .reindex(summary.index, fill_value=0)
        )
    assert (summary.versions_added == 3).all() and (
        summary.families_rated == 8 * (summary.anomalies > 0)
    ).all()
    assert_same_rows(
        scenario.run(polled_cycles.weekly_polled_retraining, run.warehouse).table,
        run.table,
    )

    job_kwargs = {"as_of": DEFAULT_AS_OF + timedelta(hours=1)}
    before, after = (
        scenario.run(polled_cycles.daily_polled_scoring, warehouse, **job_kwargs)
        for warehouse in (None, run.warehouse)
    )
    assert (
        after.rows.autoencoder_scored.sum() > 0
        and after.rows.mean_loss.sum() != before.rows.mean_loss.sum()
    )
