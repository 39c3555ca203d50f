WITH inputs AS (SELECT * FROM {{record_cells}} WHERE endpoint = '/drift'), rates AS (
    SELECT
        batch_id, count(*) AS n, avg((probability > 0.5)::INT) AS positive_rate,
        (SELECT avg(label) FROM {{prepare_subscribers}}) AS baseline_rate
    FROM {{production_scores}} JOIN {{distinct_records}} ON id = record_id
    GROUP BY batch_id
)
SELECT
    *, abs(positive_rate - baseline_rate) AS absolute_change,
    coalesce(round(absolute_change, 9) > 0.1, false) AS drifted
FROM rates
