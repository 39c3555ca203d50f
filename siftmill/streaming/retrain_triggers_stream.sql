WITH RECURSIVE detections AS (
    SELECT model_name, ts, min(log_id) AS log_id, count(*) AS n FROM {{distinct_calls}} WHERE detected GROUP BY ALL
), triggers AS (
    SELECT model_name, 1 AS trigger_no, min(ts) AS ts FROM detections GROUP BY model_name
    UNION ALL
    SELECT model_name, trigger_no + 1, min(detections.ts)
    FROM triggers JOIN detections USING (model_name)
    WHERE detections.ts > triggers.ts + INTERVAL 24 HOUR
    GROUP BY model_name, trigger_no
)
SELECT
    model_name, trigger_no, first(log_id ORDER BY detections.ts) AS log_id, triggers.ts,
    (sum(n) - 1)::BIGINT AS suppressed
FROM detections ASOF JOIN triggers USING (model_name, ts)
GROUP BY model_name, trigger_no, triggers.ts
