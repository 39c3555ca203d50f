WITH cuts AS (
    SELECT run_id, split_name, coalesce(threshold, 0.5) AS threshold, tested.f1 AS f1_default, roc_auc
    FROM {{diagnostics_report}} AS tested
    LEFT JOIN (SELECT * FROM {{threshold_report}} WHERE strategy = 'f1_maximization') USING (run_id)
    WHERE split_name = 'test'
)
SELECT run_id, threshold, n, tp, fp, fn, tn, accuracy, precision, recall, f1, f1_default, roc_auc
FROM {{confusion_rates}}
