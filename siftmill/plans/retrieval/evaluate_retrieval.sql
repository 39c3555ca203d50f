WITH searches AS (
    SELECT *, strategy || question_no AS query_id
    FROM (SELECT *, unnest(['fixed', 'semantic', 'hierarchical']) AS strategy FROM {{complete_questions}})
), judged AS (
    SELECT * FROM searches WHERE success
), ranked AS (
    SELECT * FROM {{vector_ranking}} WHERE rank <= 20
)
SELECT
    strategy, question_no, category, difficulty, success,
    measured.* EXCLUDE (query_id, retrieved_docs, topics, topics_found)
FROM searches LEFT JOIN {{list_metrics}} AS measured USING (query_id)
