"""Test overlapping, repeated and resumed loads, and the guarantees of sources and sinks."""

from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from presswatch.functions.times import DEFAULT_AS_OF
from presswatch.plans import ingest, ingest_sql, scoring, scoring_sql, vibration
from presswatch.schemas import LAYERS_TYPE
from presswatch.sources.series_csv import read_series_csv, write_series_csv
from presswatch.sources.tables import Source
from presswatch.sources.warehouse import Warehouse
from presswatch.sources.zones import Zone
from tests.compare import assert_same_rows, query
from tests.scenarios import Scenario, append_source_file

JULY, MAY = (datetime(2024, month, 1, tzinfo=timezone.utc) for month in (7, 5))


def test_zone_append_keeps_first_row_per_key(spark, tmp_path):
    schema = "id int, factory string, name string, at timestamp"
    zone = Zone(spark, str(tmp_path / "zone"), schema, ["at", "factory", "name"], "at")
    assert zone.read().count() == 0

    zone.append(
        spark.createDataFrame(
            [(5, "007", None, JULY), (6, "", "a", None), (7, "a/b=c", "a", MAY)], schema
        )
    )
    second_batch = [
        (1, "007", None, JULY),
        (2, "", "a", None),
        (4, "007", "", JULY),
        (3, "007", "", JULY),
    ]
    for _ in range(2):
        zone.append(spark.createDataFrame(second_batch, schema), first_by="id")
    assert sorted(zone.read().select("id", "factory").collect()) == [
        (3, "007"),
        (5, "007"),
        (6, ""),
        (7, "a/b=c"),
    ]


def test_write_error_propagates(plain, tmp_path):
    (tmp_path / "raw").write_text("a file where a folder is needed")
    with pytest.raises(Py4JJavaError):
        plain.run(ingest.land_press_polls, tmp_path)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (ingest.land_raw_shots, ingest_sql.LANDED_SHOTS),
        (ingest.clean_measurements, ingest_sql.CLEAN_MEASUREMENTS),
    ],
    ids=["shots", "measurements"],
)
def test_load_is_idempotent(hostile, job, statement):
    rerun = hostile.run(job, hostile.run(job).warehouse)
    assert_same_rows(rerun.table, query(hostile.folder, statement))


def test_load_window_boundaries_and_duplicates(spark, tmp_path):
    timestamps = [
        DEFAULT_AS_OF + timedelta(days=days) for days in (-4, -3, -1, -1, 0, 1)
    ]
    shots = (
        {"row_id": i, "factory": "f", "shot_time": timestamp}
        for i, timestamp in enumerate(timestamps)
    )
    runs = Scenario(spark, append_source_file(tmp_path, "raw_shots", shots)).run_all(
        ingest.land_raw_shots, ingest.clean_shots
    )
    assert sorted(runs[ingest.land_raw_shots].rows.row_id) == [1, 2, 4, 5]
    assert runs[ingest.land_raw_shots].stored(
        "reports/landed_shots"
    ).repeated_rows.tolist() == [1]
    assert runs[ingest.clean_shots].rows.row_id.tolist() == [2]


def test_incremental_catch_up_after_crash_matches_single_run(hostile, monkeypatch):
    warehouse = hostile.run(
        ingest.daily_ingest_catch_up, last_day=date(2024, 7, 12)
    ).warehouse
    original_append = Zone.append

    def fail_on_clean_zone(zone, df):
        if zone.path.endswith("clean/shots"):
            raise InterruptedError
        original_append(zone, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Zone, "append", fail_on_clean_zone)
        hostile.run(ingest.daily_ingest_catch_up, warehouse, last_day=date(2024, 7, 14))
    resumed_run = hostile.run(ingest.daily_ingest_catch_up, warehouse)
    assert_same_rows(
        resumed_run.table, query(hostile.folder, ingest_sql.BACKFILLED_SHOTS)
    )
    assert resumed_run.stored("progress/ingest_days").run_day.is_unique


def test_source_supports_custom_format_and_column_renames(spark, tmp_path):
    (tmp_path / "raw_shots.csv").write_text(
        "ROW_ID;Factory;TimeStamp;Cycle_Time\n1;f;2024-07-15 10:00:00;err\n"
    )
    source = Source(
        str(tmp_path),
        "csv",
        {"header": "true", "sep": ";"},
        renames={"TimeStamp": "shot_time"},
    )
    assert ingest.land_raw_shots(spark, source).select(
        "row_id", "factory", "cycle_time"
    ).collect() == [(1, "f", None)]
    with pytest.raises(ValueError, match="lacks the columns idx, machine_name"):
        ingest.clean_shots(spark, source)


def test_scoring_can_read_raw_zone(plain):
    zone_path = plain.run(ingest.land_raw_shots).warehouse.path("raw/shots")
    scores_df = scoring.score_one_class(
        plain.spark, Source(str(plain.folder), paths={"raw_shots": zone_path})
    )
    assert_same_rows(scores_df, query(plain.folder, scoring_sql.ONE_CLASS_SCORES))


def test_snapshot_overwrites_only_its_date_partition(spark):
    snapshots = Warehouse.of(spark, None).snapshots("numbers")
    for day, n_rows in ((1, 2), (2, 5), (2, 3)):
        snapshot_df = snapshots.write(spark.range(n_rows), date(2024, 7, day))
    assert snapshot_df.count() == 3
    assert snapshots.read(snapshot_df.schema).count() == 5


def test_model_store_loads_latest_version_and_publishes_it_once(spark):
    warehouse = Warehouse.of(spark, None)
    source_store = warehouse.models()
    on_site_store = warehouse.on_site().models()
    for bias, timestamp in ((1.0, JULY), (2.0, JULY), (3.0, MAY)):
        source_store.save(
            spark.createDataFrame(
                [("f", [("linear", [[0.0]], [bias])])],
                f"factory string, m {LAYERS_TYPE}",
            ),
            timestamp,
        )
        source_store.publish("m", on_site_store, JULY)
    for store, n_versions in ((source_store, 3), (on_site_store, 2)):
        assert store.load("m").first().m[0].bias == [2.0]
        assert store.versions().count() == store.files().count() == n_versions


def test_exported_series_are_sorted_and_have_utf8_bom(spark, tmp_path):
    series_df = spark.range(50).select(
        F.lit("f").alias("key"), F.timestamp_millis(-F.col("id")).alias("at"), "id"
    )
    write_series_csv(series_df, str(tmp_path / "export"), "key", "at")
    lines = []
    for part_file in sorted(Path(tmp_path, "export", "key=f").glob("*.csv")):
        header, *data_lines = part_file.read_bytes().splitlines()
        assert header == b"\xef\xbb\xbfat,id"
        lines += data_lines
    assert len(lines) == 50 and lines == sorted(lines)
    assert_same_rows(
        read_series_csv(spark, str(tmp_path / "export"), series_df.schema, "key"),
        series_df,
    )


def test_reads_upload_directory_and_quarantines_malformed_lines(plain, tmp_path):
    # The malformed lines are synthetic test data.
    lines = [
        "time,x,y,z",
        "2024-01-01 00:00:00,1.5K,2 k,K",
        "",
        "time,x,y,z",
        "2024-01-01 00:00:01,1,2",
        "noon,1,2,3",
    ]
    (tmp_path / "probe.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    run = plain.run(vibration.read_series_files, folder=str(tmp_path))
    assert run.table.sort_by("axis")["level"].to_pylist() == [1500, 2000, None]
    assert sorted(run.stored("quarantine/series_lines").line) == lines[-2:]
