WITH steps AS (
    SELECT DISTINCT
        run_id, split_name, p AS threshold,
        sum(y) OVER at_or_above::BIGINT AS tp, sum(1 - y) OVER at_or_above::BIGINT AS fp,
        sum(y) OVER whole AS positives, sum(1 - y) OVER whole AS negatives
    FROM {{countable_scores}}
    WINDOW whole AS (PARTITION BY run_id, split_name), at_or_above AS (PARTITION BY run_id, split_name ORDER BY p DESC)
)
SELECT
    run_id, split_name, threshold, tp, fp, tp + fp AS flagged, tp / flagged AS precision,
    coalesce(tp / nullif(positives, 0), 0) AS recall, coalesce(fp / nullif(negatives, 0), 0) AS fpr,
    2 * tp / (flagged + positives) AS f1
FROM steps
