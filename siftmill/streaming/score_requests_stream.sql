SELECT
    record_id, posted_at AT TIME ZONE 'UTC' AS posted_at,
    CASE WHEN NOT valid THEN 'rejected' WHEN model_version IS NULL THEN 'no_model' ELSE 'scored' END AS status,
    reasons, probability, prediction, risk_level, model_version
FROM {{validate_requests}} JOIN {{distinct_records}} USING (record_id) LEFT JOIN {{score_requests}} USING (record_id)
