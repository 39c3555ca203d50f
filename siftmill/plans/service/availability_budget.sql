WITH totals AS (
    SELECT
        DISTINCT day, count(*) OVER last_month AS probes,
        count(*) FILTER (status_code = 200) OVER last_month AS probes_up
    FROM {{distinct_calls}}
    WHERE endpoint = '/health'
    WINDOW last_month AS (ORDER BY day RANGE INTERVAL 29 DAY PRECEDING)
)
SELECT
    *, 100 * probes_up / probes AS availability_pct, probes_up >= 0.995 * probes AS target_met,
    720 * (probes - probes_up) / probes AS downtime_hours, round(3.6 - downtime_hours, 6) AS budget_left_hours
FROM totals
