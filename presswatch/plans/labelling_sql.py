"""DuckDB reference queries for production runs and the shots that labelling must cover."""

from presswatch.plans.features_sql import outlier_filter_ctes
from presswatch.plans.inputs_sql import (
    MEASUREMENTS,
    SHOTS,
    in_last_days,
    recent_shots,
    with_runs,
)
from presswatch.schemas import OUTLIER_FILTER_SENSORS, POLL_FEATURES

PRODUCTION_RUNS = f"""
SELECT row_id, factory, machine_name, shot_time, run_no,
       row_number() OVER (PARTITION BY factory, machine_name, run_no ORDER BY shot_time, row_id) - 1 AS shot_no,
       run_start, run_size
FROM {with_runs(SHOTS, "factory, machine_name")}
"""

FILTERED_SHOTS_IN_RUNS = f"""
WITH {outlier_filter_ctes(recent_shots(7), OUTLIER_FILTER_SENSORS)}
SELECT row_id, factory, machine_name, shot_time, run_start, run_size
FROM {with_runs(f"kept_{len(OUTLIER_FILTER_SENSORS)}", "factory, machine_name")}
"""

FILTERED_MEASUREMENTS_IN_RUNS = f"""
WITH {outlier_filter_ctes(f"(SELECT * FROM {MEASUREMENTS} WHERE {in_last_days('shot_time', 7)})", POLL_FEATURES)}
SELECT factory, shot_time, run_start, run_size FROM {with_runs(f"kept_{len(POLL_FEATURES)}", "factory")}
"""
