SELECT
    * REPLACE (coalesce(model_name, 'unknown') AS model_name), ts::DATE AS day,
    time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, status_code NOT BETWEEN 200 AND 399 AS failed,
    if(isfinite(duration_s) AND duration_s >= 0, duration_s, NULL) AS seconds,
    coalesce(drift.numeric_features > 0 OR drift.categorical_features > 0 OR drift.prediction, false) AS detected
FROM (SELECT DISTINCT * REPLACE (ts AT TIME ZONE 'UTC' AS ts) FROM service_log)
