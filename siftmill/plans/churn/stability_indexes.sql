-- Categorical drift of each batch_id in `batch_cells`.
WITH checked AS (
    SELECT batch_id, feature, count(*) AS n FROM batch_cells WHERE NOT is_numeric GROUP BY ALL HAVING count(kind) > 0
), sides AS (
    SELECT batch_id, feature, n, text AS category, count(*) / n AS a, NULL AS e
    FROM batch_cells JOIN checked USING (batch_id, feature)
    GROUP BY batch_id, feature, n, text
    UNION ALL
    SELECT batch_id, feature, checked.n, category, NULL, share FROM checked JOIN {{baseline_categorical}}
    USING (feature)
), shares AS (
    SELECT batch_id, feature, n, category, coalesce(max(a), 0.0001) AS a, coalesce(max(e), 0.0001) AS e
    FROM sides GROUP BY ALL
)
SELECT
    batch_id, feature, n, sum((a - e) * ln(a / e)) AS psi, psi >= 0.25 AS drifted,
    CASE WHEN psi < 0.1 THEN 'stable' WHEN psi < 0.25 THEN 'moderate_drift' ELSE 'significant_drift' END AS reason
FROM shares
GROUP BY batch_id, feature, n
