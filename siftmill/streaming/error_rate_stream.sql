SELECT
    date_trunc('minute', ts) - to_minutes(age) AS window_start, count(*) AS calls,
    count(*) FILTER (status_code BETWEEN 400 AND 499) AS client_errors,
    count(*) FILTER (status_code >= 500) AS server_errors,
    server_errors / calls AS error_rate, 1000 * server_errors < calls AS objective_met
FROM (SELECT ts, status_code, unnest(range(5)) AS age FROM {{distinct_calls}} WHERE endpoint = '/predict')
GROUP BY 1
