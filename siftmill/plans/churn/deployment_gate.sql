WITH judged AS (
    SELECT * FROM model_versions LEFT JOIN (SELECT * FROM {{diagnostics_report}} WHERE split_name = 'validation')
    USING (run_id)
), production AS (
    SELECT
        model_name, max(model_version) AS production_version,
        first(roc_auc ORDER BY model_version DESC) AS production_auc
    FROM judged
    WHERE stage = 'Production'
    GROUP BY model_name
)
SELECT
    model_name, model_version, stage, n, roc_auc, coalesce(roc_auc > 0.8, false) AS deployable, production_version,
    production_auc, roc_auc > production_auc AS beats_production
FROM judged LEFT JOIN production USING (model_name)
WHERE n IS NOT NULL
