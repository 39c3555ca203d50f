WITH calls AS (
    SELECT *, time_bucket(INTERVAL 15 SECOND, ts - INTERVAL 1 MICROSECOND) AS previous FROM {{distinct_calls}}
), seen AS (
    SELECT endpoint, error_type, seconds, previous + to_seconds(15 * unnest(range(1, 21))) AS t FROM calls
), buckets AS (
    SELECT
        {'endpoint': endpoint, 't': t} AS series, upper_edge, count(*) AS n,
        count(*) FILTER (seconds <= upper_edge) AS reached
    FROM (
        SELECT *, unnest([0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 1, 2.5, 5, 10])::DOUBLE AS upper_edge
        FROM seen SEMI JOIN (SELECT * FROM seen WHERE seconds > 0.25) USING (endpoint, t)
        WHERE seconds IS NOT NULL
    )
    GROUP BY ALL
), latencies AS {{bucket_quantiles}}, holding AS (
    SELECT 'high_p99' AS alert, series.*, 5 AS wait, 'critical' AS severity FROM latencies WHERE round(p99, 9) > 1
    UNION SELECT 'elevated_p95', series.*, 10, 'warning' FROM latencies WHERE round(p95, 9) > 0.3
    UNION SELECT 'high_error_rate', endpoint, t, 5, 'critical'
    FROM seen GROUP BY ALL HAVING count(error_type) > 0.01 * count(*)
    UNION SELECT 'drift_detected', endpoint, previous + to_seconds(15 * unnest(range(1, 241))), 0, 'warning' FROM calls
    WHERE detected
), runs AS (
    SELECT *, t - to_seconds(15 * row_number() OVER (PARTITION BY alert, endpoint ORDER BY t)) AS run FROM holding
)
SELECT alert, endpoint, min(t) AS started_at, min(t) + to_minutes(wait) AS fired_at, max(t) AS last_true_at, severity
FROM runs
GROUP BY alert, endpoint, run, wait, severity
HAVING fired_at <= last_true_at
