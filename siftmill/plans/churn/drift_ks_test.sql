WITH checked AS (
    SELECT * FROM {{drift_numeric}} WHERE n > 0
), pooled AS (
    SELECT batch_id, feature, number, 1 AS own, 0 AS known FROM {{record_cells}} WHERE endpoint = '/drift'
    UNION ALL
    SELECT batch_id, feature, number, 0, known
    FROM checked JOIN (SELECT feature, number, count(*) AS known FROM {{subscriber_cells}} GROUP BY ALL) USING (feature)
), gaps AS (
    SELECT
        batch_id, feature, sum(known) OVER whole AS m,
        abs(sum(own) OVER up_to / sum(own) OVER whole - sum(known) OVER up_to / m) AS gap
    FROM pooled
    WHERE number IS NOT NULL
    WINDOW whole AS (PARTITION BY batch_id, feature), up_to AS (PARTITION BY batch_id, feature ORDER BY number)
), distances AS (
    SELECT batch_id, feature, n, drifted, max(gap) AS ks_statistic, max(gap) * sqrt(n * m / (n + m)) AS l
    FROM gaps JOIN checked USING (batch_id, feature)
    GROUP BY batch_id, feature, n, m, drifted
)
SELECT
    batch_id, feature, n, ks_statistic,
    if(l < 0.1, 1, least(1,
        greatest(1e-12, 2 * list_sum([(-1) ** (k - 1) * exp(-2 * (k * l) ** 2) FOR k IN range(1, 200)]))))
        AS p_value,
    p_value < 0.05 AS ks_drift, drifted AS relative_drift,
    CASE
        WHEN ks_drift AND drifted THEN 'drift_detected_by_both_methods'
        WHEN ks_drift THEN 'drift_detected_by_ks_test'
        WHEN drifted THEN 'drift_detected_by_relative_change'
        ELSE 'stable'
    END AS reason
FROM distances
