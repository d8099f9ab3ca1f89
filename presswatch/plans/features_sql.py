"""DuckDB SQL for the feature transforms."""

from collections.abc import Sequence

from presswatch.plans.inputs_sql import AS_OF, SHOTS, format_columns, z_score
from presswatch.plans.quality_sql import SENSOR_SKEWNESS
from presswatch.schemas import (
    BARRELS,
    DETECTOR_SENSORS,
    OUTLIER_FILTER_SENSORS,
    SENSORS,
)

FACTORY_WINDOW = "WINDOW f AS (PARTITION BY factory)"
TAILS_MASKED = (
    "CASE WHEN {c} BETWEEN quantile_cont({c}, 0.05) OVER f - 1e-9 AND quantile_cont({c}, 0.95) OVER f + 1e-9 "
    "THEN {c} END AS {c}"
)
MINMAX_SCALED = "({c} - min({c}) OVER f) / coalesce(nullif(max({c}) OVER f - min({c}) OVER f, 0), 1)"


def outlier_filter_ctes(input_sql: str, columns: Sequence[str]) -> str:
    """Build the `bounds_<step>` and `kept_<step>` CTEs of the outlier filter; `kept_0` is the input."""
    step_template = """
    bounds_{step} AS MATERIALIZED (
        SELECT factory, lo - 1.5 * (hi - lo) AS lower_bound, hi + 1.5 * (hi - lo) AS upper_bound
        FROM (SELECT factory, quantile_cont({column}, 0.025) AS lo, quantile_cont({column}, 0.975) AS hi
              FROM kept_{before} GROUP BY factory)),
    kept_{step} AS MATERIALIZED (
        SELECT k.* FROM kept_{before} k JOIN bounds_{step} USING (factory)
        WHERE {column} BETWEEN lower_bound - 1e-9 AND upper_bound + 1e-9)"""
    step_ctes = (
        step_template.format(step=i + 1, before=i, column=column)
        for i, column in enumerate(columns)
    )
    return ",".join([f"kept_0 AS MATERIALIZED {input_sql}", *step_ctes])


_OUTLIER_FILTER_STEP = """
SELECT factory, {i} AS step, '{c}' AS sensor, lower_bound, upper_bound,
       (SELECT count(*) FROM kept_{i} k WHERE k.factory = f.factory) AS rows_kept, n_rows
FROM factories f LEFT JOIN bounds_{i} USING (factory)"""

OUTLIER_BOUNDS = f"""
WITH {outlier_filter_ctes(f"(SELECT factory, {format_columns('{c}', OUTLIER_FILTER_SENSORS)} FROM {SHOTS})", OUTLIER_FILTER_SENSORS)},
factories AS (SELECT factory, count(*) AS n_rows FROM kept_0 GROUP BY factory)
SELECT factory, step, sensor, lower_bound, upper_bound,
       coalesce(lag(rows_kept) OVER (PARTITION BY factory ORDER BY step), n_rows) AS rows_in, rows_kept
FROM ({format_columns(_OUTLIER_FILTER_STEP, OUTLIER_FILTER_SENSORS, " UNION ALL ")})
"""

MASKED_SENSORS = f"""
SELECT row_id, factory, {format_columns(MINMAX_SCALED + " AS {c}", SENSORS)}
FROM (SELECT row_id, factory, {format_columns(TAILS_MASKED, SENSORS)} FROM {SHOTS} {FACTORY_WINDOW}) {FACTORY_WINDOW}
"""

_FILL_VALUE = """CASE strategy WHEN 'zero' THEN 0 WHEN 'row_mean' THEN list_avg(barrels)
    ELSE avg({c}) OVER (PARTITION BY factory, strategy) END AS fill_{i}"""

IMPUTED_BARRELS = f"""
SELECT row_id, strategy, {format_columns("({c} IS NULL AND fill_{i} IS NOT NULL)::INTEGER", BARRELS, " + ")} AS n_filled,
       {format_columns("coalesce({c}, fill_{i}) AS {c}", BARRELS)}
FROM (SELECT *, {format_columns(_FILL_VALUE, BARRELS)}
      FROM (SELECT *, [{format_columns("{c}", BARRELS)}] AS barrels, unnest(['column_mean', 'row_mean', 'zero']) AS strategy
            FROM {SHOTS}))
"""

STANDARDISED_SENSORS = f"""
SELECT row_id, factory, {format_columns(z_score("{c}", "factory") + " AS {c}", OUTLIER_FILTER_SENSORS)} FROM {SHOTS}
"""

RECENT_SHOTS_SCALED = f"""
WITH history AS (
    SELECT factory, {format_columns("min({c}) AS lo_{i}, max({c}) AS hi_{i}", DETECTOR_SENSORS)} FROM {SHOTS}
    WHERE shot_time <= {AS_OF} - INTERVAL 4 DAY GROUP BY factory)
SELECT row_id, factory, {format_columns("({c} - lo_{i}) / if(hi_{i} = lo_{i}, 1, hi_{i} - lo_{i}) AS {c}", DETECTOR_SENSORS)}
FROM {SHOTS} LEFT JOIN history USING (factory) WHERE shot_time > {AS_OF} - INTERVAL 4 DAY
"""

_LOG_TRANSFORM = "if(list_contains(skewed, '{c}'), log10({c} + abs(min({c}) OVER f) + 1), {c}) AS {c}"

LOG_TRANSFORMED_SENSORS = f"""
WITH chosen AS (
    SELECT factory, coalesce(list(sensor) FILTER (WHERE skewness > 2), []) AS skewed FROM ({SENSOR_SKEWNESS})
    WHERE sensor IN ({format_columns("'{c}'", OUTLIER_FILTER_SENSORS)}) GROUP BY factory)
SELECT row_id, factory, len(skewed)::INTEGER AS n_logged, {format_columns(_LOG_TRANSFORM, OUTLIER_FILTER_SENSORS)}
FROM {SHOTS} JOIN chosen USING (factory) {FACTORY_WINDOW}
"""
