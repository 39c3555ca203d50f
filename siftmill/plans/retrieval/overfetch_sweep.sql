WITH searches AS (
    SELECT *, 'fixed' AS strategy, depth || '/' || question_no AS query_id
    FROM (SELECT *, unnest([30, 50, 60]) AS depth FROM {{complete_questions}} WHERE success)
), candidates AS (
    SELECT fused.* FROM {{fused_ranking}} AS fused JOIN searches USING (query_id) WHERE rank <= depth
), judged AS (
    SELECT * FROM searches
), ranked AS {{overlap_ranking}}, means AS (
    SELECT
        depth AS overfetch_k, unnest(['mrr', 'recall_10', 'ndcg_10', 'topic_coverage']) AS metric,
        count(query_id) AS questions,
        unnest([avg(mrr), avg(recall_10), avg(ndcg_10), avg(topic_coverage)]) AS mean_value
    FROM (SELECT unnest([30, 50, 60]) AS depth) LEFT JOIN searches USING (depth) LEFT JOIN {{list_metrics}}
    USING (query_id)
    GROUP BY depth
)
SELECT *, row_number() OVER (PARTITION BY metric ORDER BY round(mean_value, 4) DESC, overfetch_k) = 1 AS is_best
FROM means
