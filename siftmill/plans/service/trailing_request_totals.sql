WITH hours AS (
    SELECT
        endpoint, date_trunc('hour', ts) + INTERVAL 1 HOUR AS hour_end, count(*) AS calls,
        count(*) FILTER (failed) AS errors, count(predicted_class) AS predictions
    FROM {{distinct_calls}}
    GROUP BY ALL
)
SELECT
    endpoint, hour_end, calls AS calls_1h, sum(calls) OVER last_day::BIGINT AS calls_24h,
    sum(calls) OVER last_week::BIGINT AS calls_7d, sum(errors) OVER last_day::BIGINT AS errors_24h,
    sum(predictions) OVER last_day::BIGINT AS predictions_24h
FROM hours
WINDOW
    last_day AS (PARTITION BY endpoint ORDER BY hour_end RANGE INTERVAL 23 HOUR PRECEDING),
    last_week AS (PARTITION BY endpoint ORDER BY hour_end RANGE INTERVAL 167 HOUR PRECEDING)
