"""DuckDB reference queries for the production reports."""

from presswatch.plans.inputs_sql import (
    AS_OF,
    POINTS,
    POLLS,
    SHOTS,
    format_columns,
    qualify_first_row,
    in_last_days,
    parse_double,
    time,
)
from presswatch.schemas import DETECTOR_SENSORS, READINGS

_PRODUCT = (
    r"regexp_replace(additional_info_1, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')"
)
_PRODUCT_SHOTS = f"(SELECT *, {_PRODUCT} AS product FROM {SHOTS} WHERE additional_info_1 IS NOT NULL)"
_LOOKBACK_JOIN = f"JOIN (VALUES (1), (6)) horizons(months) ON shot_time > {AS_OF} - to_months(months)"
_REPORT_SHOTS = f"""(
    SELECT *, CASE WHEN machine_name = '' THEN 25 ELSE 6 END AS machine_no FROM {_PRODUCT_SHOTS} {_LOOKBACK_JOIN}
    WHERE machine_name IS NULL OR machine_name NOT IN ('7', '6i'))"""
_SUMMARY_STATISTICS = """count(v) AS n_values, avg(v) AS mean_value, stddev_samp(v) AS std_value, min(v) AS min_value,
    quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max_value"""

PRODUCT_RANKS = f"""
SELECT *, (rank() OVER (PARTITION BY factory, machine_no, months ORDER BY shot_count DESC))::INTEGER AS product_rank,
       {AS_OF}::DATE AS run_date
FROM (SELECT factory, machine_no, months, product, count(*) AS shot_count FROM {_REPORT_SHOTS} GROUP BY ALL)
"""

MAIN_PRODUCT_STATISTICS = f"""
WITH main AS (
    SELECT factory, machine_no, product FROM ({PRODUCT_RANKS}) WHERE months = 1
    {qualify_first_row("factory, machine_no", "shot_count DESC, product")})
SELECT factory, machine_no, months, feature, product, {_SUMMARY_STATISTICS}
FROM (SELECT * FROM {_REPORT_SHOTS} JOIN main USING (factory, machine_no, product))
UNPIVOT INCLUDE NULLS (v FOR feature IN ({format_columns("{c}", READINGS)}))
GROUP BY ALL
"""

MEASUREMENT_STATISTICS = f"""
WITH polls AS (
    SELECT factory, point_time, {time("idx")} AS shot_time FROM {POLLS}
    WHERE {in_last_days("point_time", 183)} AND all_mold_number IS DISTINCT FROM 'NaN')
SELECT factory, months, field_name AS feature, {_SUMMARY_STATISTICS}
FROM polls {_LOOKBACK_JOIN} JOIN (SELECT *, {parse_double("field_value")} AS v FROM {POINTS}) USING (factory, point_time)
WHERE field_name <> 'idx' AND v IS NOT NULL
GROUP BY ALL
"""

WEEKLY_MAIN_PRODUCT = f"""
SELECT *, (sum(shot_count) OVER (PARTITION BY factory))::BIGINT AS total_shots
FROM (SELECT factory, product, count(*) AS shot_count FROM {_PRODUCT_SHOTS}
      WHERE shot_time > {AS_OF} - INTERVAL 7 DAY GROUP BY ALL)
{qualify_first_row("factory", "shot_count DESC, product")}
"""

PRODUCT_FAMILY_SHOTS = f"""
SELECT row_id, factory, machine_name, shot_time, product, product = 'BD-310 lid' AS exact_match,
       {format_columns("{c}", DETECTOR_SENSORS)}
FROM {_PRODUCT_SHOTS} WHERE contains(additional_info_1, 'lid')
"""
