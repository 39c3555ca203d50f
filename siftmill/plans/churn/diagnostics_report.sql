WITH ranked AS (
    SELECT
        *, rank() OVER (PARTITION BY run_id,
            split_name ORDER BY p) + (count(*) OVER (PARTITION BY run_id, split_name, p) - 1) / 2
            AS mid_rank,
        avg(y) OVER (PARTITION BY run_id, split_name ORDER BY p DESC) AS precision_here
    FROM {{countable_scores}}
), cuts AS (
    SELECT
        run_id, split_name, 0.5 AS threshold, avg(y) AS churn_rate, avg(precision_here) FILTER (y = 1) AS avg_precision,
        (sum(y * mid_rank) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS roc_auc
    FROM ranked
    GROUP BY run_id, split_name
)
SELECT
    run_id, split_name, n, tp, fp, fn, tn, accuracy, precision, recall, f1, churn_rate, roc_auc, avg_precision,
    CASE WHEN roc_auc > 0.8 THEN 'good' WHEN roc_auc > 0.7 THEN 'fair' WHEN roc_auc >= 0 THEN 'needs improvement' END
        AS quality
FROM {{confusion_rates}}
