-- The confusion matrix and its rates for each row of `cuts` (run_id, split_name, threshold).
WITH cells AS (
    SELECT
        cuts.*, count(*) AS n,
        count(*) FILTER (p >= threshold AND y = 1) AS tp, count(*) FILTER (p >= threshold AND y = 0) AS fp,
        count(*) FILTER (p < threshold AND y = 1) AS fn, count(*) FILTER (p < threshold AND y = 0) AS tn
    FROM cuts JOIN {{countable_scores}} USING (run_id, split_name)
    WHERE threshold IS NOT NULL
    GROUP BY ALL
)
SELECT
    *, (tp + tn) / n AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM cells
