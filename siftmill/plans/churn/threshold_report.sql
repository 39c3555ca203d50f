WITH steps AS (
    SELECT *, max(flagged) OVER (PARTITION BY run_id) // 5 AS k FROM {{score_curves}} WHERE split_name = 'validation'
), cuts AS (
    SELECT
        run_id, split_name, max(precision) AS max_precision,
        unnest(['default', 'f1_maximization', 'precision_constrained_recall', 'cost_sensitive', 'top_k']) AS strategy,
        unnest([
            0.5,
            first(threshold ORDER BY f1 DESC, threshold),
            first(threshold ORDER BY recall DESC, threshold) FILTER (precision >= 0.7),
            first(threshold ORDER BY 10 * fp - 100 * tp, threshold),
            max(threshold) FILTER (k > 0 AND flagged >= k) - 1e-10
        ]) AS threshold
    FROM steps
    GROUP BY run_id, split_name
)
SELECT
    run_id, strategy, cuts.threshold, tp + fp AS flagged, precision, recall, f1, accuracy, 100 * fn + 10 * fp AS cost,
    cuts.max_precision
FROM cuts LEFT JOIN {{confusion_rates}} USING (run_id, strategy)
