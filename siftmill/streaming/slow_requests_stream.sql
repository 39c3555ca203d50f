SELECT log_id, ts, endpoint, client_ip, status_code, duration_s FROM {{distinct_calls}}
WHERE seconds > 1 AND endpoint <> '/metrics'
