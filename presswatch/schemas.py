"""Column groups and source table schemas.

One moulding cycle is a *shot*. *Logged* presses write one wide row per shot; *polled* presses are read field by
field, and the fields with the same factory and timestamp form a *poll*.
"""

from __future__ import annotations

from collections.abc import Iterable

MACHINE_KEY = ("factory", "machine_name")
SERIES_KEY = ("probe_id", "axis")
AXES = ("x", "y", "z")

# Sensors checked by the outlier filter, in processing order.
OUTLIER_FILTER_SENSORS = (
    "average_back_pressure",
    "average_screw_rpm",
    "clamp_close_time",
    "clamp_open_position",
    "cushion_position",
    "cycle_time",
    "filling_time",
    "injection_time",
    "plasticizing_position",
    "plasticizing_time",
    "switch_over_position",
)
BARRELS = tuple(f"barrel_temperature_{number}" for number in range(1, 8))
SENSORS = (
    *OUTLIER_FILTER_SENSORS,
    "clamp_open_time",
    "max_back_pressure",
    "max_injection_pressure",
    "max_injection_speed",
    "max_screw_rpm",
    "max_switch_over_pressure",
    *BARRELS,
)
UNWIRED_READINGS = (
    *(f"mold_temperature_{number}" for number in range(1, 13)),
    "hopper_temperature",
    "cavity",
    "ng_mark",
)
READINGS = (*SENSORS, *UNWIRED_READINGS)

# Input features of the three detectors, in the order that stored models expect.
ONE_CLASS_SENSORS = ("cycle_time", "cushion_position")
DETECTOR_SENSORS = (
    "filling_time",
    "plasticizing_time",
    "cycle_time",
    "cushion_position",
)
DISTILLATION_SENSORS = tuple(
    sensor for sensor in SENSORS if sensor != "clamp_open_time"
)

# Deduplication key for shots. The timestamp comes first because it sorts fastest.
KEY_READINGS = (
    "filling_time",
    "injection_time",
    "barrel_temperature_1",
    "max_injection_speed",
    "cushion_position",
    "plasticizing_time",
)
SHOT_KEY = ("shot_time", "factory", "machine_name", "additional_info_1", *KEY_READINGS)

# Columns that the ingest jobs return for each stored shot.
SHOT_SUMMARY = (
    "row_id",
    *MACHINE_KEY,
    "additional_info_1",
    "shot_time",
    *KEY_READINGS,
    "cycle_time",
)

# Polled press fields: the nine model features, then the full set of ingested fields.
POLL_FEATURES = (
    "all_mold_number",
    "injection_time",
    "machine_process_time",
    "pv_cooling_time",
    "pv_penalty_neglect_monitoring",
    "product_process_time",
    "reservation_mold_number",
    "screw_position",
    "weighing_speed",
)
POLL_FIELDS = (
    "idx",
    *POLL_FEATURES,
    "pv_hold_pressure",
    "oil_temperature",
    "sv_cooling_time",
)
POLL_KEY = ("point_time", "factory")

CHILLER_FIELDS = (
    "supply_temperature",
    "return_temperature",
    "flow_rate",
    "pump_pressure",
)


def columns_ddl(columns: Iterable[str], data_type: str) -> str:
    """Build a DDL schema string for columns of the same type."""
    return ", ".join(f"{column} {data_type}" for column in columns)


SHOT_METADATA_SCHEMA = "idx string, machine_name string, additional_info_1 string, additional_info_2 string, shot_number bigint"
ENTRIES_TYPE = "array<struct<field_name: string, field_value: string>>"
LAYERS_TYPE = (
    "array<struct<kind: string, weights: array<array<double>>, bias: array<double>>>"
)
_MODEL_VERSIONS_SCHEMA = "version_id bigint, factory string, model_name string, file_id bigint, inserted_time timestamp"
_MODEL_FILES_SCHEMA = f"file_id bigint, layers {LAYERS_TYPE}"

TABLE_SCHEMAS = {
    "raw_shots": (
        f"row_id bigint, factory string, arrived_at timestamp, {SHOT_METADATA_SCHEMA}, shot_time timestamp, "
        f"{columns_ddl(READINGS, 'double')}"
    ),
    "press_points": (
        "point_id bigint, factory string, measurement string, point_time timestamp, field_name string, "
        "field_value string"
    ),
    "peripheral_points": (
        "point_id bigint, factory string, machine_name string, measurement string, point_time timestamp, "
        "field_name string, field_value double"
    ),
    "shot_changes": "message_id bigint, factory string, sent_at timestamp, message string",
    "temperature_records": (
        f"record_id bigint, factory string, machine_name string, record_key string, entries {ENTRIES_TYPE}"
    ),
    "vibration_readings": "reading_id bigint, probe_id bigint, axis string, epoch_seconds bigint, reading double",
    "series_files": "upload_id bigint, file_path string, file_text string",
    "labelled_shots": (
        f"label_id bigint, factory string, run_date date, {SHOT_METADATA_SCHEMA}, epoch_seconds bigint, "
        f"{columns_ddl(OUTLIER_FILTER_SENSORS, 'double')}, shot_class int"
    ),
    "score_log": (
        "log_id bigint, factory string, model_name string, machine_name string, shot_time timestamp, "
        "logged_at timestamp, loss_mae double, anomaly boolean"
    ),
    "model_versions": _MODEL_VERSIONS_SCHEMA,
    "model_files": _MODEL_FILES_SCHEMA,
    "sequence_versions": _MODEL_VERSIONS_SCHEMA,
    "sequence_files": _MODEL_FILES_SCHEMA,
}
