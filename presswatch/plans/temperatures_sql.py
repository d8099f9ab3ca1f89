"""DuckDB SQL for the temperature record store, alarm bounds and forecast slots."""

from presswatch.plans.inputs_sql import (
    AS_OF,
    RECORDS,
    SHOTS,
    format_columns,
    qualify_first_row,
)
from presswatch.schemas import BARRELS

_BARRELS = format_columns("{c}", BARRELS)

BARREL_READINGS = f"""(
    SELECT * FROM (SELECT factory, machine_name, record_time, record_time::DATE AS record_date,
                          unnest([{format_columns("{i}", BARRELS)}]) AS barrel, unnest([{_BARRELS}]) AS temperature
                   FROM {RECORDS})
    WHERE record_time IS NOT NULL AND temperature IS NOT NULL)"""

CACHED_TEMPERATURES = f"""
SELECT factory, machine_name, record_key, added, {_BARRELS}
FROM (SELECT *, false AS added FROM {RECORDS}
      UNION ALL BY NAME
      SELECT *, true AS added, strftime(shot_time, '%Y-%m-%d %H:%M:%S') AS record_key FROM {SHOTS}
      WHERE shot_time >= {AS_OF} - INTERVAL 15 DAY)
{qualify_first_row("factory, machine_name, record_key", "added, row_id")}
"""

ALARM_BOUNDS = f"""
SELECT factory, machine_name, record_date, barrel, len(readings) AS n_values, upper_bound,
       len([x FOR x IN readings IF x > upper_bound]) AS n_above,
       round_even(round(avg(mean) OVER (PARTITION BY factory, machine_name, record_date), 6), 0) AS machine_mean
FROM (SELECT *, round_even(round(q3 + 1.5 * (q3 - q1), 6), 0) AS upper_bound
      FROM (SELECT factory, machine_name, record_date, barrel, list(temperature) AS readings, avg(temperature) AS mean,
                   quantile_cont(temperature, 0.25) AS q1, quantile_cont(temperature, 0.75) AS q3
            FROM {BARREL_READINGS} GROUP BY ALL))
"""

# Barrel temperatures are left null in forecast slots.
FORECAST_SLOTS = f"""
WITH today AS (SELECT * FROM {RECORDS} WHERE record_time::DATE = {AS_OF}::DATE),
points AS (
    SELECT *, false AS is_forecast FROM today
    UNION ALL BY NAME
    SELECT factory, machine_name, max(record_time) + to_minutes(unnest(range(1, 1441))) AS record_time,
           true AS is_forecast
    FROM today GROUP BY factory, machine_name)
SELECT factory, machine_name,
       strftime(time_bucket(INTERVAL 15 MINUTE, record_time), '%Y-%m-%d_%H:%M:%S')
           || if(record_time::DATE = {AS_OF}::DATE, '_today', '_tommo') AS slot_key,
       is_forecast, {_BARRELS}
FROM points {qualify_first_row("factory, machine_name, slot_key", "record_time")}
"""
