"""The root directory for all job output, and the layout of each table in it."""

from __future__ import annotations

import logging
import os
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from presswatch import schemas
from presswatch.concurrency import run_concurrently
from presswatch.schemas import (
    MACHINE_KEY,
    POLL_KEY,
    SHOT_METADATA_SCHEMA,
    SHOT_KEY,
    columns_ddl,
)
from presswatch.session import configure_session
from presswatch.sources.models import ModelStore
from presswatch.sources.scratch import scratch_path
from presswatch.sources.snapshots import SnapshotTable
from presswatch.sources.tables import SourceLike
from presswatch.sources.zones import Zone

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ZoneLayout:
    """Schema, unique key, time column and outer partitions of a zone. Sparse zones are partitioned by month only."""

    schema: str
    key: Sequence[str]
    time: str = "shot_time"
    partitions: Sequence[str] = ("factory",)
    serial: str | None = None


_SHOT_SCHEMA = f"{SHOT_METADATA_SCHEMA}, shot_time timestamp, {columns_ddl(schemas.SENSORS, 'double')}"
_SCORED_SHOT_SCHEMA = (
    "row_id bigint, factory string, machine_name string, shot_time timestamp, additional_info_1 string, "
    f"{columns_ddl(schemas.KEY_READINGS, 'double')}"
)
_MEASUREMENT = "factory string, shot_time timestamp"
_MEASUREMENT_KEY = ("shot_time", "factory")
_LOSS_SCHEMA = "loss_mae double, score_standard double, score_minmax double"
_RECORD_SCHEMA = f"factory string, machine_name string, record_key string, record_time timestamp, entries {schemas.ENTRIES_TYPE}"
_RECORD_KEY = ("record_key", *MACHINE_KEY)
_DATED_SCORE_SCHEMA = (
    "row_id bigint, factory string, machine_name string, shot_time timestamp, scored_on date, version_id bigint, "
    "scaler_version_id bigint, score double, anomaly boolean"
)

ZONE_LAYOUTS = {
    "raw/shots": ZoneLayout(
        f"{schemas.TABLE_SCHEMAS['raw_shots']}, landed_on date",
        SHOT_KEY,
        serial="row_id",
    ),
    "raw/polls": ZoneLayout(
        f"factory string, point_time timestamp, {columns_ddl(schemas.POLL_FIELDS, 'string')}",
        POLL_KEY,
        "point_time",
    ),
    "raw/changes": ZoneLayout(
        f"message_id bigint, factory string, sent_at timestamp, {_SHOT_SCHEMA}",
        ("message_id",),
        "sent_at",
    ),
    "quarantine/changes": ZoneLayout(
        schemas.TABLE_SCHEMAS["shot_changes"], ("message_id",), "sent_at", partitions=()
    ),
    "peripheral/chillers": ZoneLayout(
        f"factory string, machine_name string, point_time timestamp, {columns_ddl(schemas.CHILLER_FIELDS, 'double')}",
        ("point_time", *MACHINE_KEY),
        "point_time",
    ),
    "clean/shots": ZoneLayout(
        f"row_id bigint, factory string, {_SHOT_SCHEMA}, cleaned_on date", SHOT_KEY
    ),
    "clean/measurements": ZoneLayout(
        f"{_MEASUREMENT}, point_time timestamp, {columns_ddl(schemas.POLL_FEATURES, 'double')}",
        _MEASUREMENT_KEY,
    ),
    "results/one_class": ZoneLayout(
        f"{_SCORED_SHOT_SCHEMA}, version_id bigint, decision double, anomaly boolean",
        SHOT_KEY,
    ),
    "results/one_class_refit": ZoneLayout(
        f"{_SCORED_SHOT_SCHEMA}, anomaly boolean", SHOT_KEY
    ),
    "results/autoencoder": ZoneLayout(
        f"{_SCORED_SHOT_SCHEMA}, {_LOSS_SCHEMA}, threshold double, anomaly boolean",
        SHOT_KEY,
    ),
    "results/distilled": ZoneLayout(
        f"{_SCORED_SHOT_SCHEMA}, loss_mae double, anomaly int, scored_at timestamp, scoring_seconds double",
        SHOT_KEY,
    ),
    "results/streamed": ZoneLayout(
        f"{_SCORED_SHOT_SCHEMA}, one_class_anomaly boolean, loss_mae double, autoencoder_anomaly boolean",
        SHOT_KEY,
        serial="row_id",
    ),
    "results/polled_one_class": ZoneLayout(
        f"{_MEASUREMENT}, anomaly boolean", _MEASUREMENT_KEY
    ),
    "results/polled_autoencoder": ZoneLayout(
        f"{_MEASUREMENT}, test_mean double, pred_mean double, {_LOSS_SCHEMA}, anomaly boolean",
        _MEASUREMENT_KEY,
    ),
    "temperatures/records": ZoneLayout(
        f"{_RECORD_SCHEMA}, added boolean", _RECORD_KEY, "record_time"
    ),
    "temperatures/outlook": ZoneLayout(
        f"{_RECORD_SCHEMA}, is_forecast boolean",
        _RECORD_KEY,
        "record_time",
        partitions=(),
    ),
    "temperatures/checked": ZoneLayout(
        f"record_id bigint, {columns_ddl(MACHINE_KEY, 'string')}, record_time timestamp, {columns_ddl(schemas.BARRELS, 'double')}",
        ("record_time", *MACHINE_KEY),
        "record_time",
        partitions=(),
        serial="record_id",
    ),
    "history/one_class": ZoneLayout(_DATED_SCORE_SCHEMA, ("row_id",), partitions=()),
    "history/autoencoder": ZoneLayout(_DATED_SCORE_SCHEMA, ("row_id",), partitions=()),
    "replica/polled_scores": ZoneLayout(
        f"{_MEASUREMENT}, model_name string, loss_mae double, anomaly boolean",
        (*_MEASUREMENT_KEY, "model_name"),
        partitions=("model_name", "factory"),
    ),
    "replica/scores": ZoneLayout(
        "factory string, model_name string, machine_name string, shot_time timestamp, loss_mae double, anomaly boolean",
        ("shot_time", *MACHINE_KEY, "model_name"),
        partitions=("model_name", "factory"),
    ),
}


@dataclass(frozen=True)
class Warehouse:
    """Zones, snapshots, reports and models under one root directory."""

    spark: SparkSession
    root: str

    @classmethod
    def of(cls, spark: SparkSession, warehouse: WarehouseLike) -> Warehouse:
        """Open a warehouse. If no path is given, create an empty one that lasts as long as the Spark application."""
        if isinstance(warehouse, cls):
            return warehouse
        return cls(
            configure_session(spark),
            os.fspath(warehouse).rstrip("/") if warehouse else scratch_path(spark),
        )

    def path(self, name: str) -> str:
        """Return the path of a table or directory in the warehouse."""
        return f"{self.root}/{name}"

    def zone(self, name: str) -> Zone:
        """Return one of the append-only tables defined in `ZONE_LAYOUTS`."""
        return Zone(self.spark, self.path(name), **vars(ZONE_LAYOUTS[name]))

    def snapshots(self, name: str) -> SnapshotTable:
        """Return a table with one snapshot per run date."""
        return SnapshotTable(self.spark, self.path(name))

    def report(self, day: date, **reports: DataFrame) -> None:
        """Write a job's auxiliary reports to `reports/<name>`. They grow with the factory count, so are not printed."""
        write_tasks = (
            partial(self.snapshots(f"reports/{name}").write, df, day)
            for name, df in reports.items()
        )
        run_concurrently(self.spark, write_tasks)
        logger.info(
            "Reports for %s written to %s: %s",
            day,
            self.path("reports"),
            ", ".join(reports),
        )

    def models(self, inherited: SourceLike | None = None) -> ModelStore:
        """Return the model store, optionally including the models inherited from a source."""
        return ModelStore(self.spark, self.path("models"), inherited)

    def on_site(self, location: WarehouseLike = None) -> Warehouse:
        """Open the factories' on-site warehouse, which defaults to a subdirectory of this one."""
        return Warehouse.of(self.spark, location or self.path("on_site"))


WarehouseLike = Warehouse | str | os.PathLike | None
