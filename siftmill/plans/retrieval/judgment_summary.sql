WITH judged AS (
    SELECT answer_id, map(list(criterion), list(score)) AS scores, avg(score) AS average
    FROM {{parse_judgments}} GROUP BY ALL
), spread AS (
    SELECT *, unnest(['faithfulness', 'relevance', 'completeness', 'overall', 'average']) AS criterion FROM judged
), valued AS (
    SELECT *, if(criterion = 'average', average, coalesce(scores[criterion], 0)) AS score FROM spread
)
SELECT
    strategy, criterion, count(*) AS answers, avg(score) AS mean_score, min(score) AS min_score, max(score) AS max_score
FROM valued JOIN answer_log USING (answer_id)
GROUP BY ALL
