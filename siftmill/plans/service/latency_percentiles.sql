SELECT
    day, endpoint, count(*) AS calls, avg((status_code >= 400)::INT) AS failure_rate, avg(seconds) AS mean_s,
    quantile_cont(seconds, 0.5) AS p50, quantile_cont(seconds, 0.95) AS p95, quantile_cont(seconds, 0.99) AS p99,
    max(seconds) AS max_s, round(p95, 9) < 0.5 AND round(p99, 9) < 1 AND round(failure_rate, 9) < 0.01 AS gate_passed
FROM {{distinct_calls}}
WHERE seconds IS NOT NULL
GROUP BY day, endpoint
