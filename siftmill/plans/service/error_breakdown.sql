SELECT
    day, endpoint, coalesce(error_type, if(status_code = 504, 'timeout', 'other')) AS error_kind, count(*) AS errors,
    count(*) FILTER (status_code >= 500) AS server_errors, count(DISTINCT client_ip) AS clients,
    count(*) / total AS share
FROM (SELECT *, count(*) OVER (PARTITION BY day, endpoint) AS total FROM {{distinct_calls}})
WHERE failed
GROUP BY day, endpoint, error_kind, total
