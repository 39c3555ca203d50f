WITH checks AS (
    SELECT
        *, coalesce(drift.numeric_features, 0)::BIGINT AS numbers,
        coalesce(drift.categorical_features, 0) AS categories
    FROM {{distinct_calls}}
    WHERE drift IS NOT NULL
)
SELECT
    date_trunc('week', day)::DATE AS week_start, model_name, count(*) AS checks,
    count(*) FILTER (detected) AS detections,
    sum(if(detected, numbers, 0))::BIGINT AS numeric_drifts,
    sum(if(detected, categories, 0))::BIGINT AS categorical_drifts,
    count(*) FILTER (drift.prediction) AS prediction_drifts,
    coalesce(max(numbers + categories) FILTER (detected), 0)::BIGINT AS max_features_drifted,
    detections < 2 AS objective_met
FROM checks
GROUP BY week_start, model_name
