-- p50, p95 and p99 for each `series` in `buckets` (series, upper_edge, n, reached).
WITH spans AS (
    SELECT *, lag(upper_edge, 1, 0) OVER upwards AS lower_edge, lag(reached, 1, 0) OVER upwards AS below
    FROM buckets
    WHERE upper_edge IS NOT NULL
    WINDOW upwards AS (PARTITION BY series ORDER BY upper_edge)
), quantiles AS (
    SELECT series, n, q, coalesce(
        first(lower_edge + (upper_edge - lower_edge) * (q * n - below) / (reached - below) ORDER BY upper_edge)
            FILTER (reached >= q * n),
        max(upper_edge)
    ) AS value
    FROM (SELECT *, unnest([0.50, 0.95, 0.99]) AS q FROM spans)
    GROUP BY series, n, q
)
SELECT
    series, n, max(value) FILTER (q = 0.5) AS p50, max(value) FILTER (q = 0.95) AS p95,
    max(value) FILTER (q = 0.99) AS p99
FROM quantiles
GROUP BY series, n
