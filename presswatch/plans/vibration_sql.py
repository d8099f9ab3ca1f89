"""DuckDB SQL for the vibration jobs."""

from presswatch.plans.inputs_sql import format_columns, parse_double, time
from presswatch.schemas import AXES

_READINGS = "(SELECT * REPLACE (CASE WHEN isfinite(reading) THEN reading END AS reading) FROM vibration_readings)"
_NUMBERED = f"""(
    SELECT *, row_number() OVER in_order - 1 AS pos, epoch_seconds - lag(epoch_seconds) OVER in_order AS gap,
           count(*) OVER (PARTITION BY probe_id, axis) AS n
    FROM {_READINGS} WINDOW in_order AS (PARTITION BY probe_id, axis ORDER BY epoch_seconds, reading_id))"""
_ISLAND_ID = (
    "pos - row_number() OVER (PARTITION BY probe_id, axis ORDER BY pos) AS stretch"
)
_WINDOW_COLUMNS = """probe_id, axis, pos AS window_start, epoch_seconds AS start_seconds,
    lead(epoch_seconds, 100) OVER w AS target_seconds,
    list(reading) OVER (w ROWS BETWEEN CURRENT ROW AND 99 FOLLOWING) AS readings, lead(reading, 100) OVER w AS target"""

UPLOADED_LEVELS = rf"""
WITH lines AS (
    SELECT upload_id,
           string_split(unnest(regexp_split_to_array(ltrim(file_text, chr(65279)), '\r?\n')), ',') AS cells
    FROM series_files),
levels AS (
    SELECT upload_id, epoch({time("cells[1]")})::BIGINT AS epoch_seconds, unnest(['x', 'y', 'z']) AS axis,
           unnest(cells[2:4]) AS cell
    FROM lines WHERE len(cells) = 4)
SELECT upload_id, epoch_seconds, axis, CASE WHEN isfinite(v) THEN v END AS level
FROM (SELECT *, regexp_replace(cell, '[Kk]', '', 'g') AS digits, {parse_double("digits")} * if(digits = cell, 1, 1000) AS v
      FROM levels)
WHERE epoch_seconds IS NOT NULL
"""

REGULAR_INDEX = f"""
SELECT reading_id, probe_id, axis, evenly_spaced, if(evenly_spaced, epoch_seconds, pos) AS series_index,
       if(evenly_spaced, step, 1) AS index_step, reading
FROM (SELECT *, min(gap) OVER s AS step, step > 0 AND step = max(gap) OVER s AS evenly_spaced
      FROM {_NUMBERED} WHERE n > 100 WINDOW s AS (PARTITION BY probe_id, axis))
"""

TIME_BUCKETS = f"""
WITH buckets AS (
    SELECT probe_id, axis, unnest(generate_series(min(epoch_seconds), max(epoch_seconds), 60)) AS bucket_start
    FROM vibration_readings GROUP BY probe_id, axis),
placed AS (
    SELECT *, epoch_seconds - (epoch_seconds - min(epoch_seconds) OVER (PARTITION BY probe_id, axis)) % 60
              AS bucket_start
    FROM {_READINGS})
SELECT probe_id, axis, bucket_start, count(reading) AS n_values, avg(reading) AS mean_value,
       median(reading) AS median_value, min(reading) AS min_value, max(reading) AS max_value
FROM buckets LEFT JOIN placed USING (probe_id, axis, bucket_start) GROUP BY ALL
"""

ALIGNED_SERIES = f"""
SELECT probe_id, epoch_seconds, {format_columns("avg(reading) FILTER (WHERE axis = '{c}') AS reading_{c}", AXES)}
FROM {_READINGS} WHERE axis IN ('x', 'y', 'z') GROUP BY ALL
"""

ROLLING_SEQUENCES = f"""
SELECT {_WINDOW_COLUMNS} FROM {_NUMBERED} WINDOW w AS (PARTITION BY probe_id, axis ORDER BY pos)
QUALIFY target_seconds IS NOT NULL
"""

COMPLETE_SEQUENCES = f"""
SELECT {_WINDOW_COLUMNS} FROM (SELECT *, {_ISLAND_ID} FROM {_NUMBERED} WHERE reading IS NOT NULL)
WINDOW w AS (PARTITION BY probe_id, axis, stretch ORDER BY pos)
QUALIFY target_seconds IS NOT NULL AND row_number() OVER w % 10 = 1
"""

ACTIVE_INTERVALS = f"""
WITH numbered AS MATERIALIZED {_NUMBERED},
low AS (
    SELECT * FROM numbered QUALIFY abs(reading) <= median(abs(reading)) OVER (PARTITION BY probe_id, axis) + 1e-9),
spells AS (
    SELECT probe_id, axis, min(pos) AS first_pos, max(pos) AS last_pos, n FROM (SELECT *, {_ISLAND_ID} FROM low)
    GROUP BY probe_id, axis, stretch, n HAVING count(*) >= 30),
starts AS (
    SELECT probe_id, axis, pos AS start_pos, n FROM numbered WHERE pos = 0
    UNION ALL SELECT probe_id, axis, last_pos + 1, n FROM spells),
intervals AS MATERIALIZED (
    SELECT c.probe_id, c.axis, start_pos, coalesce(first_pos, c.n - 1) AS end_pos
    FROM starts c ASOF LEFT JOIN spells s ON s.probe_id = c.probe_id AND s.axis = c.axis AND start_pos <= first_pos
    WHERE end_pos - start_pos > 50),
started AS MATERIALIZED (
    SELECT i.*, epoch_seconds AS start_seconds FROM intervals i
    JOIN numbered a ON a.probe_id = i.probe_id AND a.axis = i.axis AND a.pos = start_pos)
SELECT i.*, epoch_seconds AS end_seconds FROM started i
JOIN numbered b ON b.probe_id = i.probe_id AND b.axis = i.axis AND b.pos = end_pos
"""
