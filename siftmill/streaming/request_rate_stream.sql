SELECT
    window_start, endpoint, if(failed, 'error', 'success') AS status, count(*) AS calls, count(*) / 300 AS rate_per_s,
    avg(seconds) AS mean_duration_s
FROM {{distinct_calls}}
GROUP BY ALL
