WITH cases AS (
    SELECT *, unnest(['keyword', 'semantic', 'hybrid']) AS search_mode
    FROM (SELECT unnest(['fixed', 'semantic', 'hierarchical']) AS strategy)
), searches AS (
    SELECT *, strategy || question_no AS query_id, 60 AS depth
    FROM (SELECT *, unnest(['fixed', 'semantic', 'hierarchical']) AS strategy FROM {{complete_questions}} WHERE success)
), judged AS (
    SELECT * REPLACE (search_mode || query_id AS query_id) FROM searches JOIN cases USING (strategy)
), ranked AS (
    SELECT * FROM (
        SELECT 'keyword' || query_id AS query_id, strategy, rank, chunk_id, doc_id FROM {{keyword_ranking}}
        UNION ALL SELECT 'semantic' || query_id, strategy, rank, chunk_id, doc_id FROM {{vector_ranking}}
        UNION ALL SELECT 'hybrid' || query_id, strategy, rank, chunk_id, doc_id FROM {{fused_ranking}}
    ) WHERE rank <= 20
)
SELECT
    strategy, search_mode, count(query_id) AS questions, count(*) FILTER (retrieved_count = 0) AS unanswered,
    avg(recall_10) AS recall_10, avg(ndcg_10) AS ndcg_10, avg(mrr) AS mrr
FROM cases LEFT JOIN judged USING (strategy, search_mode) LEFT JOIN {{list_metrics}} USING (query_id)
GROUP BY ALL
