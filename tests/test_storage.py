"""Test snapshots, zone partition pruning and compaction, JDBC reads, and CSV files with unknown schemas."""

from datetime import date

import pytest
from pyspark.sql import DataFrameReader

from presswatch.plans.vibration import import_sensor_csv
from presswatch.session import configure_session
from presswatch.sources.snapshots import SnapshotTable
from presswatch.sources.tables import Source
from presswatch.sources.zones import Zone


def test_empty_rerun_clears_only_its_own_date_partition(spark, tmp_path):
    snapshots = SnapshotTable(spark, str(tmp_path / "table"))
    day1 = date(2024, 7, 1)
    day2 = date(2024, 7, 2)
    snapshots.write(spark.range(3), day1)
    assert [
        snapshots.write(spark.range(count), day2).count()
        for count in (5, 4, 0, 0, 2, 0)
    ] == [5, 4, 0, 0, 2, 0]
    assert spark.read.parquet(snapshots.path).count() == 3


@pytest.mark.parametrize(
    ("limit", "n_read"),
    [(None, 2), ("_MAX_NAMED_FOLDERS", 6), ("_MAX_NAMED_MONTHS", 6)],
)
def test_late_row_does_not_scan_intermediate_partitions(
    spark, tmp_path, monkeypatch, limit, n_read
):
    if limit:
        monkeypatch.setattr(f"presswatch.sources.zones.{limit}", 1)
    time_expr = "make_timestamp(2024, 1 + id div 3, 1, 0, 0, 0) AS time"
    df = spark.range(18).selectExpr(
        "id", "array('', 'b', 'c')[int(id % 3)] AS factory", time_expr
    )
    zone = Zone(
        spark,
        str(tmp_path / "zone"),
        "id bigint, factory string, time timestamp",
        ["time", "factory"],
        "time",
    )
    batch_df = df.filter("id IN (0, 17)")
    assert zone.append(df).read_around(batch_df).count() == n_read
    assert zone.append(batch_df).read().count() == 18


def test_compaction_merges_small_files_and_preserves_rows(spark, tmp_path):
    schema = "id bigint, factory string, time timestamp"
    zone = Zone(
        spark, str(tmp_path / "zone"), schema, ["time", "factory"], "time", serial="id"
    )
    df = spark.range(12).selectExpr(
        "id", "if(id % 2 = 0, '', 'b') AS factory", "timestamp_seconds(id % 8) AS time"
    )
    for batch_id in (2, 1, 0):
        zone.append_out_of_order(df.filter(f"id div 4 = {batch_id}"))
    compacted = zone.compact_into(str(tmp_path / "compacted"))
    assert (
        sorted(compacted.read().collect())
        == sorted(zone.read().collect())
        == df.filter("id < 8").collect()
    )
    assert [
        len(list((tmp_path / name).rglob("*.parquet")))
        for name in ("zone", "compacted")
    ] == [6, 2]
    with pytest.raises(FileExistsError):
        zone.compact_into(compacted.path)


def test_jdbc_read_is_partitioned_by_id_range(spark, monkeypatch):
    # Use a Spark temp view to mock the database table.
    spark.range(5, 90).toDF("Serial").createOrReplaceTempView("score_log")
    options = {}
    monkeypatch.setattr(
        DataFrameReader,
        "options",
        lambda reader, **kwargs: options.update(kwargs) or reader,
    )
    monkeypatch.setattr(
        DataFrameReader,
        "load",
        lambda _, url, dbtable: spark.sql(f"SELECT * FROM {dbtable}"),
    )
    source = Source(
        "jdbc:made-up", "jdbc", {"numPartitions": "4"}, renames={"Serial": "log_id"}
    )
    assert source.read(spark, "score_log").dropna(subset="log_id").count() == 85
    assert options == {
        "partitionColumn": "Serial",
        "lowerBound": 5,
        "upperBound": 89,
        "numPartitions": "4",
    }


@pytest.fixture
def sensor_folder(tmp_path):
    (tmp_path / "deeper").mkdir()
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "deeper/a.csv").write_text(
        "﻿rpm,stamp,load\r\n" + "1.5K,1970-01-01 00:01:00,\r\n" * 300, "utf-8"
    )
    (tmp_path / "b.csv").write_text(
        'when,"flow, ""raw"""\n1970-01-01T00:00:07,err\n\n1970-01-01 00:00:08,"2"\nnever'
    )
    (tmp_path / "c.csv").write_text("level,tick,load\n4,9,5\n")
    return tmp_path


def count_readings(readings_df):
    return (
        readings_df.groupBy("series_name", "epoch_seconds", "reading").count().collect()
    )


def test_csv_import_uses_per_file_headers_across_input_splits(spark, sensor_folder):
    session = configure_session(spark.newSession())
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    flow_readings = {
        ('flow, "raw"', *reading, 1) for reading in [(7, None), (8, 2.0), (None, None)]
    }
    expected = {("rpm", 60, 1500.0, 300), ("load", 60, None, 300), *flow_readings}
    assert set(count_readings(import_sensor_csv(session, sensor_folder))) == expected


def test_csv_import_accepts_explicit_time_and_value_columns(spark, sensor_folder):
    assert count_readings(
        import_sensor_csv(spark, sensor_folder, "tick", "load,rpm")
    ) == [("load", 9, 5.0, 1)]
