SELECT
    model_name, stage, count(*) OVER (PARTITION BY model_name, stage) AS versions, model_version, run_id,
    created_at AT TIME ZONE 'UTC' AS created_at, description, coalesce(threshold, 0.5) AS threshold
FROM model_versions
QUALIFY model_version = max(model_version) OVER (PARTITION BY model_name, stage)
