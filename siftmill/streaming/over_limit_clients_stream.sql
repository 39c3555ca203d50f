SELECT
    date_trunc('minute', ts) AS minute_start, client_ip, endpoint, count(*) AS calls,
    CASE endpoint WHEN '/predict' THEN 100 WHEN '/drift' THEN 20 ELSE 200 END AS call_limit,
    calls - call_limit AS excess
FROM {{distinct_calls}}
WHERE client_ip IS NOT NULL
GROUP BY minute_start, client_ip, endpoint
HAVING calls > call_limit
