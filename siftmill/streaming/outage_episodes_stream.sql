WITH calls AS {{distinct_calls}},
probes AS (SELECT ts, status_code = 200 AS good FROM calls WHERE endpoint = '/health'),
cuts AS (
    SELECT ts, bool_or(good) AS good
    FROM (FROM probes WHERE good UNION ALL SELECT unnest([min(ts), max(ts)]), false FROM calls)
    GROUP BY ts
),
stretches AS (SELECT lag(ts) OVER (ORDER BY ts) AS started_at, ts AS ended_at, NOT good AS ongoing FROM cuts),
outages AS (FROM stretches WHERE ended_at > started_at + INTERVAL 90 SECOND),
measured AS (
    SELECT
        *,
        (SELECT count(*) FROM probes WHERE NOT good AND ts BETWEEN own.started_at AND own.ended_at) AS failed_probes,
        (
            SELECT sum(epoch_us(ended_at) - epoch_us(greatest(started_at, own.ended_at - INTERVAL 720 HOUR)))
            FROM outages
            WHERE ended_at BETWEEN own.ended_at - INTERVAL 720 HOUR AND own.ended_at
        ) / 3.6e9 AS downtime_hours
    FROM outages AS own
)
SELECT
    started_at, ended_at, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_s, ongoing, failed_probes,
    if(failed_probes > 0, 'failing', 'silent') AS kind, downtime_hours, downtime_hours <= 3.6 AS budget_met
FROM measured
