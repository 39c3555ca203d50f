-- Numeric drift of each batch_id in `batch_cells`.
WITH moments AS (
    SELECT batch_id, feature, count(number) AS n, avg(number) AS current_mean, stddev_samp(number) AS current_std
    FROM batch_cells
    GROUP BY ALL
    HAVING count(kind) > 0
)
SELECT
    moments.*, abs(current_mean - mean) / (mean + 1e-10) AS mean_change,
    abs(current_std - std) / (std + 1e-10) AS std_change,
    coalesce(mean_change > 0.2 OR std_change > 0.2, false) AS drifted,
    CASE WHEN moments.n = 0 THEN 'insufficient_data' WHEN drifted THEN 'drift_detected_by_relative_change'
        ELSE 'stable' END
        AS reason
FROM moments JOIN {{baseline_numeric}} USING (feature)
