"""DuckDB SQL for the expected output of each streaming job after all input has been processed."""

from presswatch.plans.inputs_sql import (
    DOCUMENTS,
    SHOT_KEY_SQL,
    POINTS,
    POLLS,
    SHOTS,
    TYPED_POLL,
    format_columns,
    qualify_first_row,
    with_runs,
)
from presswatch.plans.temperatures_sql import ALARM_BOUNDS, BARREL_READINGS
from presswatch.schemas import KEY_READINGS

_ON_TIME_SHOTS = (
    f"(SELECT * FROM {SHOTS} WHERE shot_time > arrived_at - INTERVAL 4 DAY)"
)

DECODED_SHOTS = f"SELECT * FROM {DOCUMENTS}"

INGESTED_SHOTS = f"""
SELECT row_id, factory, machine_name, additional_info_1, shot_time, arrived_at, {format_columns("{c}", KEY_READINGS)}, cycle_time
FROM {_ON_TIME_SHOTS} {qualify_first_row(SHOT_KEY_SQL, "row_id")}
"""

MERGED_POLLS = f"""
SELECT factory, point_time, n_fields, {TYPED_POLL}
FROM {POLLS}
JOIN (SELECT factory, point_time, count(*)::INTEGER AS n_fields FROM {POINTS} GROUP BY ALL) USING (factory, point_time)
"""

CURRENT_RUNS = f"""
SELECT factory, machine_name, run_start, max(shot_time) AS run_end, count(*) AS n_rows
FROM {with_runs(_ON_TIME_SHOTS, "factory, machine_name")} GROUP BY ALL
"""

BARREL_ALARMS = f"""
SELECT r.factory, r.machine_name, record_time, r.barrel, temperature, upper_bound
FROM {BARREL_READINGS} r JOIN ({ALARM_BOUNDS}) b
  ON r.factory = b.factory AND r.machine_name IS NOT DISTINCT FROM b.machine_name AND r.barrel = b.barrel
 AND r.record_date = b.record_date + 1
WHERE temperature > upper_bound
"""
