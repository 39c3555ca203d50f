-- What a fitted reranker is measured against: the best ten of 50 hybrid candidates, in fused order and by word overlap.
WITH searches AS (
    SELECT *, strategy || question_no AS query_id, 50 AS depth
    FROM (SELECT *, unnest(['fixed', 'semantic', 'hierarchical']) AS strategy FROM {{complete_questions}} WHERE success)
), candidates AS (
    SELECT * FROM {{fused_ranking}} WHERE rank <= 50
), judged AS (
    SELECT * REPLACE (ranker || query_id AS query_id)
    FROM (SELECT *, unnest(['fused', 'overlap']) AS ranker FROM searches)
), ranked AS (
    SELECT 'fused' || query_id AS query_id, strategy, rank, chunk_id, doc_id FROM candidates WHERE rank <= 10
    UNION ALL SELECT 'overlap' || query_id, strategy, rank, chunk_id, doc_id FROM {{overlap_ranking}}
), listed AS (
    SELECT query_id, list(chunk_id ORDER BY rank) AS chunk_ids FROM ranked GROUP BY query_id
)
SELECT ranker, strategy, question_no, coalesce(chunk_ids, []) AS chunk_ids, recall_10, mrr, ndcg_10
FROM judged JOIN {{list_metrics}} USING (query_id) LEFT JOIN listed USING (query_id)
