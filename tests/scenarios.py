"""Helpers for building test source tables and running jobs against them."""

from __future__ import annotations

import inspect
import os
import shutil
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from presswatch.schemas import OUTLIER_FILTER_SENSORS, TABLE_SCHEMAS
from presswatch.sources.warehouse import Warehouse
from tests.compare import connect, query

# Synthetic data skew and corruption: one hot key holds at least a third of the rows, many rows share a timestamp
# or a value, and some values are null, infinite or constant.
_IS_HOT_KEY = "hash(factory) % 3 = 0"
_HOT_FACTORY = f"if({_IS_HOT_KEY}, 'plant-00001', factory) AS factory"
_HOT_MACHINE = f"{_HOT_FACTORY}, if({_IS_HOT_KEY}, NULL, machine_name) AS machine_name"
_EDGE_CASE_LINES = (
    '\n2024-02-30 00:00:00,1,2,3\n  \n#,,,\n2024-01-01 00:00:00,"1,2",3\n"2024-01-01 00:00:00",1,2,3'
    '\n2024-01-01 00:00:00,"1",,\n2024-01-01 00:00:00,1\\,2\r,1e308k\n2024-01-01 00:00:00,1,2,3\r'
)
_CORRUPTION_EXPRS = {
    "raw_shots": f"""{_HOT_MACHINE},
        CASE WHEN row_id % 53 = 0 THEN NULL WHEN row_id % 29 = 0 THEN TIMESTAMPTZ '2024-07-14 00:00:00'
             ELSE shot_time END AS shot_time,
        if(row_id % 41 = 0, NULL, idx) AS idx,
        if(row_id % 43 = 0, NULL, additional_info_1) AS additional_info_1,
        if(row_id % 97 = 0, 'inf'::DOUBLE, cycle_time + row_id % 1000 * 1e-6) AS cycle_time,
        if(row_id % 89 = 0, '-inf'::DOUBLE, filling_time) AS filling_time,
        if(factory = 'plant-00007', NULL, injection_time) AS injection_time,
        if(factory = 'plant-00010', 0.1, clamp_close_time) AS clamp_close_time""",
    "press_points": "if(point_id % 101 = 0, NULL, field_value) AS field_value, "
    "if(point_id % 211 = 0, 'Extra', field_name) AS field_name, replace(factory, '00002', '00001') AS factory",
    "peripheral_points": f"{_HOT_MACHINE}, if(point_id % 37 = 0, 'inf'::DOUBLE, field_value) AS field_value",
    "shot_changes": "replace(factory, '00002', '00001') AS factory",
    "temperature_records": f"{_HOT_MACHINE}, if(record_id % 31 = 0, [], entries) AS entries",
    "vibration_readings": "if(probe_id % 3 = 0, 0, probe_id) AS probe_id, if(probe_id % 3 = 0, 'x', axis) AS axis, "
    "if(reading_id % 499 = 0, 'inf'::DOUBLE, reading + reading_id % 997 * 1e-7) AS reading",
    "series_files": f"file_text || '{_EDGE_CASE_LINES}' AS file_text",
    "labelled_shots": "replace(factory, '00002', '00003') AS factory, "
    + ", ".join(
        f"if(label_id % 9 = 0, 20, {sensor}) AS {sensor}"
        for sensor in OUTLIER_FILTER_SENSORS
    ),
    "score_log": "replace(factory, '00002', '00003') AS factory, "
    "if(log_id % 61 = 0, NULL, machine_name) AS machine_name",
}


def write_adversarial_copy(source_dir: Path, target_dir: Path) -> None:
    """Copy the source tables, injecting hot keys and edge-case values."""
    connection = connect(source_dir)
    for table in TABLE_SCHEMAS:
        if table in _CORRUPTION_EXPRS:
            corrupted = connection.sql(
                f"SELECT * REPLACE ({_CORRUPTION_EXPRS[table]}) FROM {table}"
            )
            corrupted.to_parquet(f"{target_dir}/{table}.parquet")
        else:
            shutil.copyfile(
                source_dir / f"{table}.parquet", target_dir / f"{table}.parquet"
            )


def append_source_file(
    source_dir: Path, table: str, rows: pa.Table | Iterable[Mapping[str, object]]
) -> Path:
    """Append a Parquet file to a source table, with a later mtime than its other files. Omitted columns are null."""
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))
        )
    table_dir = source_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_idx = len(list(table_dir.iterdir()))
    staging_path = table_dir / f".{file_idx}"
    pq.write_table(rows, staging_path)
    os.utime(staging_path, (1_700_000_000 + file_idx,) * 2)
    staging_path.rename(table_dir / f"{file_idx}.parquet")
    return source_dir


@dataclass(frozen=True)
class JobResult:
    """A job's output table and the warehouse it wrote to."""

    table: pa.Table
    warehouse: Warehouse

    @property
    def rows(self) -> pd.DataFrame:
        return self.table.to_pandas()

    def stored(self, name: str) -> pd.DataFrame:
        """Read a warehouse table as a pandas DataFrame."""
        return (
            self.warehouse.spark.read.parquet(self.warehouse.path(name))
            .toArrow()
            .to_pandas()
        )


class JobResults(dict[Callable, Future]):
    """Completed runs keyed by job. A job's exception is raised only in tests that access its result."""

    def __getitem__(self, job: Callable) -> JobResult:
        return super().__getitem__(job).result()


@dataclass(frozen=True)
class Scenario:
    """A Spark session and a directory of source tables."""

    spark: SparkSession
    folder: Path

    def run(
        self, job: Callable, warehouse: Warehouse | None = None, **options: object
    ) -> JobResult:
        """Run a job, using an empty warehouse by default."""
        warehouse = Warehouse.of(self.spark, warehouse)
        if "warehouse" in inspect.signature(job).parameters:
            options["warehouse"] = warehouse
        return JobResult(
            job(self.spark, str(self.folder), **options).toArrow(), warehouse
        )

    def run_all(self, *jobs: Callable) -> JobResults:
        """Run jobs concurrently; on tables this small, each spends most of its time waiting."""
        with ThreadPoolExecutor(6) as pool:
            return JobResults({job: pool.submit(self.run, job) for job in jobs})

    def sql(self, statement: str) -> pd.DataFrame:
        """Run a DuckDB query against the source tables and return a pandas DataFrame."""
        return query(self.folder, statement).to_pandas()
