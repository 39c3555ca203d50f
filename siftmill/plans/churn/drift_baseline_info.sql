WITH newest AS (
    SELECT
        run_id, created_at AT TIME ZONE 'UTC' AS trained_at,
        floor((epoch(TIMESTAMP '2025-04-07') - epoch(trained_at)) / 86400)::INT AS age_days
    FROM model_versions
    WHERE model_name = 'churn_model'
    ORDER BY created_at DESC, model_version DESC
    LIMIT 1
), population AS (
    SELECT
        count(*) AS n_samples, count(label) AS n_labelled, avg(label) AS positive_rate,
        (SELECT count(*) FROM {{baseline_numeric}})::INT AS n_numeric_features, 15 AS n_categorical_features
    FROM {{prepare_subscribers}}
)
SELECT * FROM population POSITIONAL JOIN newest
