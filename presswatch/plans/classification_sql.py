"""DuckDB SQL for the standardised examples and naive Bayes predictions."""

from presswatch.plans.inputs_sql import format_columns, z_score
from presswatch.schemas import OUTLIER_FILTER_SENSORS

EXAMPLES = f"""
SELECT label_id, factory, shot_class,
       ((row_number() OVER (PARTITION BY factory, shot_class ORDER BY label_id) - 1) % 5)::INTEGER AS fold,
       [{format_columns(z_score("{c}", "factory"), OUTLIER_FILTER_SENSORS)}] AS x
FROM labelled_shots
"""

NAIVE_BAYES_PREDICTIONS = f"""
WITH cells AS MATERIALIZED (
    SELECT label_id, fold, shot_class, unnest(x) AS v, generate_subscripts(x, 1) AS sensor FROM ({EXAMPLES})),
training AS (SELECT * FROM cells JOIN range(5) folds(held_out) ON fold <> held_out),
largest AS (
    SELECT held_out, max(variance) AS largest, unnest([-2, -5, -10, -15]) AS smoothing_exponent
    FROM (SELECT held_out, sensor, var_pop(v) AS variance FROM training GROUP BY ALL) GROUP BY held_out),
classes AS (
    SELECT held_out AS fold, sensor, smoothing_exponent, class, n, mean,
           variance + 10 ** smoothing_exponent * nullif(largest, 0) AS variance
    FROM (SELECT held_out, sensor, shot_class AS class, count(*) AS n, avg(v) AS mean, var_pop(v) AS variance
          FROM training GROUP BY ALL)
    JOIN largest USING (held_out)),
evidence AS (
    SELECT label_id, smoothing_exponent, class,
           ln(min(n)) - sum(ln(variance) + (v - mean) ** 2 / variance) / 2 AS weight
    FROM cells JOIN classes USING (fold, sensor) GROUP BY ALL)
SELECT label_id, smoothing_exponent, fold, shot_class,
       max(weight) FILTER (WHERE class = 1) - max(weight) FILTER (WHERE class = 0) AS log_odds,
       (log_odds > 0)::INTEGER AS predicted_class
FROM (SELECT label_id, fold, shot_class, unnest([-2, -5, -10, -15]) AS smoothing_exponent FROM ({EXAMPLES}))
LEFT JOIN evidence USING (label_id, smoothing_exponent)
GROUP BY label_id, smoothing_exponent, fold, shot_class
"""
