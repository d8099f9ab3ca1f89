"""DuckDB reference queries for one-class scores and the replicated score log."""

from presswatch.plans.inputs_sql import (
    LATEST_MODEL_VERSIONS,
    qualify_first_row,
    in_last_days,
    recent_shots,
)

ONE_CLASS_SCORES = f"""
WITH support AS (
    SELECT factory, version_id, layers[1].bias[1] AS gamma, layers[2].bias[1] AS bias,
           unnest(layers[1].weights) AS centre, unnest(layers[2].weights[1]) AS weight
    FROM {LATEST_MODEL_VERSIONS} JOIN model_files USING (file_id) WHERE model_name = 'one_class')
SELECT row_id, factory, machine_name, shot_time, version_id,
       min(bias) + sum(weight * exp(-gamma * ((cycle_time - centre[1]) ** 2 + (cushion_position - centre[2]) ** 2)))
           AS decision,
       decision < 0 AS anomaly
FROM {recent_shots(4)} JOIN support USING (factory)
WHERE cycle_time IS NOT NULL AND cushion_position IS NOT NULL
GROUP BY row_id, factory, machine_name, shot_time, version_id
"""

REPLICATED_SCORES = f"""
SELECT factory, model_name, machine_name, shot_time, CASE WHEN isfinite(loss_mae) THEN loss_mae END AS loss_mae, anomaly
FROM score_log WHERE model_name IN ('autoencoder', 'one_class') AND {in_last_days("shot_time", 50)}
{qualify_first_row("factory, model_name, machine_name, shot_time", "log_id")}
"""
