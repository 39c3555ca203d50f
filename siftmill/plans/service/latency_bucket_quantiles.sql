WITH buckets AS (
    SELECT
        {'window_start': window_start, 'measure': measure} AS series, upper_edge, count(*) AS n,
        count(*) FILTER (value <= upper_edge) AS reached
    FROM {{values_by_edge}}
    WHERE endpoint = '/predict'
    GROUP BY ALL
)
SELECT series.*, n, p50, p95, p99 FROM {{bucket_quantiles}}
