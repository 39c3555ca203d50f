WITH compared AS (
    SELECT
        *, probability <= bucket_no / 10 AS within,
        within AND (bucket_no = 1 OR probability > (bucket_no - 1) / 10) AS own
    FROM (SELECT *, unnest(range(1, 11))::INT AS bucket_no FROM {{distinct_calls}} WHERE probability BETWEEN 0 AND 1)
)
SELECT
    day, model_name, bucket_no, count(*) FILTER (own) AS predictions,
    count(*) FILTER (own AND predicted_class = 'Yes') AS predicted_yes,
    count(*) FILTER (own AND predicted_class = 'No') AS predicted_no, count(*) FILTER (within) AS cumulative_count
FROM compared
GROUP BY ALL
