"""Test that streaming output is unaffected by micro-batch boundaries, arrival order, batch replays and restarts."""

import itertools
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from presswatch.schemas import DETECTOR_SENSORS
from presswatch.sources.tables import Source
from presswatch.streaming import jobs, jobs_sql, upserts
from presswatch.streaming.batches import run_stream
from tests.compare import assert_same_rows, query
from tests.scenarios import Scenario, append_source_file

# Map each job to its source table and reference query (None if the result cannot be expressed in SQL).
STREAMS = {
    jobs.drain_change_stream: ("shot_changes", jobs_sql.DECODED_SHOTS),
    jobs.stream_ingest_shots: ("raw_shots", jobs_sql.INGESTED_SHOTS),
    jobs.stream_score_shots: ("raw_shots", None),
    jobs.stream_press_polls: ("press_points", jobs_sql.MERGED_POLLS),
    jobs.stream_production_runs: ("raw_shots", jobs_sql.CURRENT_RUNS),
    jobs.stream_barrel_alarms: ("temperature_records", jobs_sql.BARREL_ALARMS),
}


@pytest.fixture(scope="module")
def interrupted(plain, tmp_path_factory):
    """Return each job's output future for three shuffled batches; the second fails after writing and is replayed."""
    failed_streams = set()

    def run_stream_with_failure(stream, warehouse, name, apply_batch, every):
        def apply_and_fail_once(batch_df, batch_id):
            apply_batch(batch_df, batch_id)
            if batch_id == 1 and name not in failed_streams:
                failed_streams.add(name)
                raise InterruptedError

        run_stream(stream, warehouse, name, apply_and_fail_once, every)

    def run_with_restart(job, folder):
        table, _ = STREAMS[job]
        rows = pq.read_table(plain.folder / f"{table}.parquet")
        for batch_indices in np.array_split(
            np.random.default_rng(0).permutation(len(rows)), 3
        ):
            append_source_file(folder, table, rows.take(batch_indices))
        model_paths = {
            name: f"{plain.folder}/{name}.parquet"
            for name in ("model_versions", "model_files")
        }
        source = Source(
            str(folder), options={"maxFilesPerTrigger": "1"}, paths=model_paths
        )
        job_args = plain.spark, source, folder / "warehouse"
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            job(*job_args)
        return job(*job_args).toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        len(STREAMS)
    ) as pool:
        patch.setattr(jobs, "run_stream", run_stream_with_failure)
        return {
            job: pool.submit(run_with_restart, job, tmp_path_factory.mktemp("stream"))
            for job in STREAMS
        }


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_restarted_stream_matches_batch_result(plain, interrupted, job):
    _, sql = STREAMS[job]
    assert_same_rows(
        interrupted[job].result(),
        query(plain.folder, sql) if sql else plain.run(job).table,
    )


def make_shots(*minutes):
    """Yield shots for one machine at the given minute offsets from 2024-07-01 00:00 UTC."""
    for minute in minutes:
        timestamp = datetime(2024, 7, 1, tzinfo=timezone.utc) + timedelta(
            minutes=minute
        )
        sensors = dict.fromkeys(DETECTOR_SENSORS, 1.0)
        yield {
            "row_id": minute,
            "factory": "f",
            "shot_time": timestamp,
            "arrived_at": timestamp,
            **sensors,
        }


def test_late_shot_merges_production_runs_across_month_boundary(spark, tmp_path):
    scenario = Scenario(
        spark, append_source_file(tmp_path, "raw_shots", make_shots(-10, 20))
    )
    initial_result = scenario.run(jobs.stream_production_runs)
    assert initial_result.rows.n_rows.tolist() == [1, 1]
    append_source_file(tmp_path, "raw_shots", make_shots(5))
    assert scenario.run(
        jobs.stream_production_runs, initial_result.warehouse
    ).rows.n_rows.tolist() == [3]


def test_deduplication_keeps_lowest_row_id_even_if_it_arrives_late(spark, tmp_path):
    [shot] = make_shots(0)
    for row_id in (9, 1, 5):
        append_source_file(tmp_path, "raw_shots", [shot | {"row_id": row_id}])
    ingested_df = jobs.stream_ingest_shots(
        spark, Source(str(tmp_path), options={"maxFilesPerTrigger": "1"})
    )
    assert [row.row_id for row in ingested_df.collect()] == [1]


def test_alarms_tolerate_clock_skew_between_machines_and_update_on_late_records(
    spark, tmp_path
):
    scenario = Scenario(spark, tmp_path)
    ids = itertools.count()

    def ingest_and_get_alarms(*readings):
        for machine, day, value in readings:
            entries = [
                {"field_name": "barrel_temperature_1", "field_value": str(value)}
            ]
            record_id = next(ids)
            record = {
                "record_id": record_id,
                "record_key": f"2024-07-0{day} 00:00:0{record_id}",
                "entries": entries,
            }
            append_source_file(
                tmp_path,
                "temperature_records",
                [{"factory": "f", "machine_name": machine, **record}],
            )
        return scenario.run(
            jobs.stream_barrel_alarms, tmp_path / "warehouse"
        ).rows.temperature.tolist()

    assert ingest_and_get_alarms(("fast", 1, 200), ("fast", 2, 200)) == []
    assert ingest_and_get_alarms(("slow", 1, 200), ("slow", 2, 250)) == [250]
    assert ingest_and_get_alarms(("slow", 1, 300)) == []


def test_upsert_does_not_rewrite_existing_files_until_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "PARTS_PER_MERGE", 3)

    def open_table():
        return upserts.UpsertTable(
            spark, str(tmp_path), "id bigint", lambda df: df.selectExpr("sum(id) AS id")
        )

    def get_file_mtimes():
        return {(file, file.stat().st_mtime_ns) for file in tmp_path.rglob("*.parquet")}

    table, batch_df = open_table(), spark.range(1, 2)
    assert table.read().first().id is None
    table.revise(0, batch_df)
    mtimes_before = get_file_mtimes()
    table.revise(1, batch_df)
    assert mtimes_before < get_file_mtimes()
    table = open_table()
    for batch_id in (1, 2, 2, 3, 4, 5, 6, 7, 8, 8, 9):
        table.revise(batch_id, batch_df)
        assert table.read().first().id == batch_id + 1
    assert {part.name for part in tmp_path.iterdir()} == {"0-0", "1-1", "0-8", "9-9"}


def test_new_model_scores_new_shots_without_changing_existing_scores(spark, tmp_path):
    scenario = Scenario(spark, tmp_path)
    warehouse = tmp_path / "warehouse"
    for version, decision_score in enumerate((1.0, -1.0)):
        layers = [{"kind": "linear", "weights": [[0.0, 0.0]], "bias": [decision_score]}]
        row = {
            "factory": "f",
            "model_name": "one_class",
            "inserted_time": datetime(2024, 1, 1),
        }
        append_source_file(
            tmp_path, "model_files", [{"file_id": version, "layers": layers}]
        )
        append_source_file(
            tmp_path,
            "model_versions",
            [{"version_id": version, "file_id": version, **row}],
        )
        append_source_file(tmp_path, "raw_shots", make_shots(*range(version + 1)))
        score_log = scenario.run(jobs.stream_score_shots, warehouse).rows.sort_values(
            "row_id"
        )
    assert score_log.one_class_anomaly.tolist() == [False, True]
    assert score_log.loss_mae.isna().all()


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while not (
            tmp_path / f"warehouse/checkpoints/shots/commits/{batch_id}"
        ).exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    append_source_file(tmp_path, "raw_shots", make_shots(1))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.stream_ingest_shots,
            spark,
            tmp_path,
            tmp_path / "warehouse",
            every="1 second",
        )
        try:
            wait_for_batch(0)
            append_source_file(tmp_path, "raw_shots", make_shots(1, 2))
            wait_for_batch(1)
        finally:
            for stream in spark.streams.active:
                stream.stop()
    assert future.result().count() == 2
