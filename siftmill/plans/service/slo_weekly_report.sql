WITH targets (measure, percent, target) AS (VALUES
    ('request', 50, 0.05), ('request', 95, 0.2), ('request', 99, 0.5),
    ('inference', 50, 0.01), ('inference', 95, 0.05), ('inference', 99, 0.1),
    ('preprocess', 50, 0.005), ('preprocess', 95, 0.025)
), checks AS (
    SELECT
        window_start, measure || '_p' || percent AS objective,
        round(CASE percent WHEN 50 THEN p50 WHEN 95 THEN p95 ELSE p99 END, 9) < target AS met
    FROM {{latency_bucket_quantiles}} JOIN targets USING (measure)
    UNION ALL
    SELECT window_start, 'error_rate', count(*) FILTER (status_code >= 500) < 0.001 * count(*)
    FROM {{distinct_calls}}
    WHERE endpoint = '/predict'
    GROUP BY window_start
    UNION ALL
    SELECT window_start, 'availability', status_code = 200 FROM {{distinct_calls}} WHERE endpoint = '/health'
)
SELECT
    date_trunc('week', window_start)::DATE AS week_start, objective, count(*) AS checks,
    count(*) FILTER (met) AS checks_met,
    avg(met::INT) AS share_met
FROM checks
GROUP BY ALL
