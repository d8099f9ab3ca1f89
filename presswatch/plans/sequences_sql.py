"""DuckDB SQL for the cleansed series and their training windows."""

from presswatch.plans.features_sql import FACTORY_WINDOW, TAILS_MASKED, MINMAX_SCALED
from presswatch.plans.inputs_sql import DOCUMENTS, format_columns
from presswatch.plans.sequences import SERIES_SENSORS
from presswatch.schemas import SENSORS

_MASKED = f"""(
    SELECT factory, shot_time, {format_columns(TAILS_MASKED, SERIES_SENSORS)} FROM {DOCUMENTS}
    WHERE (machine_name IS NULL OR machine_name NOT IN ('7', '6i', ''))
      AND {format_columns("{c} IS NOT NULL", ("shot_time", *SENSORS), " AND ")}
    {FACTORY_WINDOW})"""

CLEANSED_SERIES = f"""
WITH scaled AS (
    SELECT factory, shot_time, {format_columns(MINMAX_SCALED + " AS {c}", SERIES_SENSORS)} FROM {_MASKED} {FACTORY_WINDOW}),
filled AS (
    SELECT factory, shot_time, {format_columns("coalesce({c}, avg({c}) OVER f) AS {c}", SERIES_SENSORS)}
    FROM scaled {FACTORY_WINDOW})
SELECT factory, shot_time, {format_columns("avg({c}) AS {c}", SERIES_SENSORS)} FROM filled GROUP BY ALL
"""

TRAINING_WINDOWS = f"""
WITH series AS (
    SELECT factory, shot_time, floor(epoch(shot_time))::BIGINT AS seconds, avg(v) AS v
    FROM (SELECT *, coalesce(plasticizing_time, avg(plasticizing_time) OVER f) AS v FROM {_MASKED} {FACTORY_WINDOW})
    GROUP BY ALL),
scaled AS (
    SELECT factory, shot_time, seconds, 2 * {format_columns(MINMAX_SCALED, ["v"])} - 1 AS v, row_number() OVER w - 1 AS pos,
           seconds - lag(seconds) OVER w AS gap
    FROM series {FACTORY_WINDOW}, w AS (PARTITION BY factory ORDER BY shot_time))
SELECT factory, pos AS window_start,
       if(min(gap) OVER f > 0 AND min(gap) OVER f = max(gap) OVER f, seconds, pos) AS start_index,
       shot_time AS start_time, list(v) OVER (f ORDER BY pos ROWS BETWEEN CURRENT ROW AND 99 FOLLOWING) AS readings
FROM scaled {FACTORY_WINDOW} QUALIFY pos <= count(*) OVER f - 101
"""
