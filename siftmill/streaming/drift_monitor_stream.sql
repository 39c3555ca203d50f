WITH batch_cells AS (
    SELECT * REPLACE ((posted_at AT TIME ZONE 'UTC')::DATE AS batch_id) FROM {{record_cells}}
), checks AS (
    SELECT batch_id, feature, greatest(mean_change, std_change) AS statistic, drifted, reason FROM {{relative_changes}}
    UNION ALL SELECT batch_id, feature, psi, drifted, reason FROM {{stability_indexes}}
)
SELECT batch_id AS day, feature, records, statistic, drifted, reason
FROM checks JOIN (SELECT batch_id, count(DISTINCT id) AS records FROM batch_cells GROUP BY ALL) USING (batch_id)
