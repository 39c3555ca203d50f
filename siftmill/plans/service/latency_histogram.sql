SELECT
    day, endpoint, measure, bucket_no, upper_edge,
    count(*) FILTER (value <= upper_edge OR upper_edge IS NULL) AS cumulative_count
FROM {{values_by_edge}}
GROUP BY ALL
