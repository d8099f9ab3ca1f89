"""The results of the ingest jobs in DuckDB SQL."""

from presswatch.plans.inputs_sql import (
    AS_OF,
    CHILLERS,
    SHOT_KEY_SQL,
    MEASUREMENTS,
    POLLS,
    SHOTS,
    TYPED_POLL,
    format_columns,
    qualify_first_row,
    in_last_days,
    recent_shots,
)
from presswatch.schemas import (
    CHILLER_FIELDS,
    OUTLIER_FILTER_SENSORS,
    SHOT_SUMMARY,
    UNWIRED_READINGS,
)

LANDED_SHOTS = f"""
SELECT {format_columns("{c}", SHOT_SUMMARY)} FROM {SHOTS}
WHERE shot_time > {AS_OF} - INTERVAL 4 DAY {qualify_first_row(SHOT_KEY_SQL, "row_id")}
"""

LANDED_POLLS = f"""
SELECT * FROM {POLLS} WHERE {in_last_days("point_time", 50, ">=")} AND all_mold_number IS DISTINCT FROM 'NaN'
"""

LANDED_CHILLER_READINGS = (
    f"SELECT * FROM {CHILLERS} WHERE {in_last_days('point_time', 7, '>=')}"
)

CLEAN_SHOTS = f"SELECT * EXCLUDE (arrived_at, {format_columns('{c}', UNWIRED_READINGS)}) FROM {recent_shots(3)}"

CLEAN_MEASUREMENTS = f"SELECT * FROM {MEASUREMENTS}"

# Tries every row against every midnight, where the job derives the two dates directly.
BACKFILLED_SHOTS = f"""
WITH runs AS (
    SELECT unnest(generate_series(date_trunc('day', min(arrived_at)), TIMESTAMPTZ '2024-07-16', INTERVAL 1 DAY)) AS t
    FROM raw_shots),
landed AS (
    SELECT row_id, factory, machine_name, shot_time, t AS landed_at
    FROM {SHOTS} JOIN runs ON arrived_at <= t AND shot_time > t - INTERVAL 4 DAY
    {qualify_first_row(SHOT_KEY_SQL, "t, row_id")})
SELECT row_id, factory, machine_name, shot_time, landed_at::DATE AS landed_on, min(t)::DATE AS cleaned_on
FROM landed LEFT JOIN runs ON t >= landed_at AND shot_time > t - INTERVAL 3 DAY AND shot_time < t
GROUP BY ALL
"""

SHOTS_WITH_CHILLER = f"""
SELECT row_id, s.factory, s.machine_name, shot_time, point_time AS reading_time, {format_columns("{c}", CHILLER_FIELDS)}
FROM {SHOTS} s LEFT JOIN {CHILLERS} c
  ON s.factory = c.factory AND s.machine_name IS NOT DISTINCT FROM c.machine_name
 AND point_time BETWEEN shot_time - INTERVAL 15 MINUTE AND shot_time
{qualify_first_row("row_id", "point_time DESC")}
"""

UNIONED_PRESS_TYPES = f"""
SELECT 'logged' AS press_type, factory, machine_name, shot_time, {format_columns("{c}", OUTLIER_FILTER_SENSORS)} FROM {SHOTS}
UNION ALL BY NAME
SELECT 'polled' AS press_type, factory, {TYPED_POLL} FROM {POLLS}
"""
