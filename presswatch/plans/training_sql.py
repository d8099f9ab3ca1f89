"""DuckDB SQL for the contents of the model stores."""

from presswatch.plans.inputs_sql import AS_OF, LATEST_MODEL_VERSIONS

LATEST_VERSIONS = f"""
SELECT factory, model_name, version_id, file_id, inserted_time, n_versions
FROM {LATEST_MODEL_VERSIONS}
JOIN (SELECT factory, model_name, count(*) AS n_versions FROM model_versions GROUP BY ALL) USING (factory, model_name)
"""

PUBLISHED_STUDENTS = f"""
WITH files AS (
    SELECT file_id, n_layers, len(numbers) AS n_parameters, list_sum([abs(x) FOR x IN numbers]) AS absolute_sum
    FROM (SELECT file_id, len(layers)::INTEGER AS n_layers,
                 flatten([flatten(layer.weights) || layer.bias FOR layer IN layers]) AS numbers
          FROM model_files))
SELECT factory, version_id AS source_version_id, file_id AS source_file_id, {AS_OF} AS inserted_time,
       n_layers, n_parameters, absolute_sum
FROM {LATEST_MODEL_VERSIONS} JOIN files USING (file_id) WHERE model_name = 'student'
"""
