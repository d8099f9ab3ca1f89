"""DuckDB reference queries for the data quality profiles."""

from presswatch.plans.inputs_sql import (
    ALL_ROWS,
    SHOT_KEY_SQL,
    POINTS,
    SHOTS,
    format_columns,
    parse_double,
)
from presswatch.schemas import READINGS, SENSORS

_LOGGED_COLUMNS = (
    "idx",
    "machine_name",
    "additional_info_1",
    "additional_info_2",
    "shot_number",
    "shot_time",
    *READINGS,
)
_NON_HEADER_FILTER = "FILTER (WHERE idx IS DISTINCT FROM 'idx')"

SENSOR_VALUES = f"(SELECT * FROM {SHOTS} UNPIVOT INCLUDE NULLS (v FOR sensor IN ({format_columns('{c}', SENSORS)})))"

NULL_PROFILE = f"""
SELECT *, (count(*) FILTER (WHERE n_missing > 0) OVER (PARTITION BY factory))::INTEGER AS columns_with_missing
FROM (SELECT factory, unnest([{format_columns("'{c}'", _LOGGED_COLUMNS)}]) AS column_name, count(*) AS n_rows,
             unnest([{format_columns("count(*) - count({c})", _LOGGED_COLUMNS)}]) AS n_missing
      FROM {ALL_ROWS} GROUP BY factory)
"""

DUPLICATE_PROFILE = f"""
SELECT factory, machine_name, count(*) FILTER (WHERE idx = 'idx') AS header_lines, count(*) {_NON_HEADER_FILTER} AS n_rows,
       n_rows - count(DISTINCT ({format_columns("{c}", _LOGGED_COLUMNS)})) {_NON_HEADER_FILTER} AS repeated_rows,
       n_rows - count(DISTINCT ({SHOT_KEY_SQL})) {_NON_HEADER_FILTER} AS repeated_keys,
       count(DISTINCT shot_time) {_NON_HEADER_FILTER} AS distinct_times
FROM {ALL_ROWS} GROUP BY factory, machine_name
"""

SENSOR_SKEWNESS = f"""
SELECT factory, sensor, count(v) AS n_values,
       CASE WHEN n_values < 3 THEN NULL WHEN min(v) = max(v) THEN 0
            ELSE avg(d ** 3) / avg(d ** 2) ** 1.5 * sqrt(n_values * (n_values - 1)) / (n_values - 2) END AS skewness
FROM (SELECT factory, sensor, v, v - avg(v) OVER (PARTITION BY factory, sensor) AS d FROM {SENSOR_VALUES})
GROUP BY factory, sensor
"""

CONTROL_LIMITS = f"""
SELECT factory, machine_name, sensor, count(v) AS n_values,
       min(m - 2 * s) AS lower_limit, min(m + 2 * s) AS upper_limit,
       count(*) FILTER (WHERE v < m - 2 * s - 1e-9) AS n_below, count(*) FILTER (WHERE v > m + 2 * s + 1e-9) AS n_above
FROM (SELECT factory, machine_name, sensor, v, avg(v) OVER g AS m, stddev_samp(v) OVER g AS s FROM {SENSOR_VALUES}
      WINDOW g AS (PARTITION BY factory, machine_name, sensor))
GROUP BY factory, machine_name, sensor HAVING count(v) >= 2
"""

_FIELD_VALUES = f"""(
    SELECT * FROM (SELECT factory, field_name, {parse_double("field_value")} AS v,
                          dense_rank() OVER (PARTITION BY factory ORDER BY point_time) AS poll FROM {POINTS})
    WHERE field_name <> 'idx' AND v IS NOT NULL)"""

CORRELATED_FIELDS = f"""
SELECT factory, a.field_name AS field_a, b.field_name AS field_b, count(*) AS n_polls, corr(a.v, b.v) AS correlation
FROM {_FIELD_VALUES} a JOIN {_FIELD_VALUES} b USING (factory, poll)
WHERE a.field_name < b.field_name
GROUP BY ALL HAVING min(a.v) < max(a.v) AND min(b.v) < max(b.v) AND abs(correlation) > 0.5
"""

INFORMATIVE_FIELDS = f"""
WITH pairs AS ({CORRELATED_FIELDS}),
low AS (
    SELECT * FROM {_FIELD_VALUES}
    QUALIFY abs(v) <= quantile_cont(abs(v), 0.25) OVER (PARTITION BY factory, field_name) + 1e-9),
spells AS (
    SELECT factory, field_name
    FROM (SELECT *, poll - row_number() OVER (PARTITION BY factory, field_name ORDER BY poll) AS spell FROM low)
    GROUP BY factory, field_name, spell HAVING count(*) >= 10)
SELECT *, correlated AND n_distinct >= 40 AND idle_spells >= 2 AS selected
FROM (SELECT factory, field_name,
             EXISTS (FROM pairs p WHERE p.factory = f.factory AND f.field_name IN (field_a, field_b)) AS correlated,
             n_distinct,
             (SELECT count(*) FROM spells s WHERE s.factory = f.factory AND s.field_name = f.field_name) AS idle_spells
      FROM (SELECT factory, field_name, count(DISTINCT v) AS n_distinct FROM {_FIELD_VALUES} GROUP BY ALL) f)
"""
