WITH batches AS (
    SELECT batch_id, min(posted_at) AT TIME ZONE 'UTC' AS posted_at, count(*) AS records
    FROM {{distinct_records}}
    WHERE endpoint = '/drift' AND object IS NOT NULL
    GROUP BY batch_id
), features AS (
    SELECT batch_id, count(*)::INT AS how_many, string_agg(feature, ',' ORDER BY feature) AS which
    FROM (SELECT * FROM {{drift_numeric}} UNION ALL BY NAME SELECT * FROM {{drift_categorical}})
    WHERE drifted
    GROUP BY batch_id
)
SELECT
    batches.*, CASE WHEN records < 100 THEN 'too_small' WHEN records > 1000 THEN 'too_large' ELSE 'ok' END
        AS size_status,
    coalesce(how_many, 0) AS n_features_drifted, coalesce(which, '') AS drifted_features,
    coalesce(drifted, false) AS prediction_drift, prediction_drift OR n_features_drifted > 0 AS overall_drift
FROM batches LEFT JOIN features USING (batch_id) LEFT JOIN {{drift_prediction}} USING (batch_id)
