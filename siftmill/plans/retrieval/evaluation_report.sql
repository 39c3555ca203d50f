SELECT
    strategy, dimension, group_value, count(*) AS questions, avg(success::INT) AS success_rate,
    avg(recall_5) AS recall_5, avg(recall_10) AS recall_10, avg(recall_20) AS recall_20, avg(mrr) AS mrr,
    avg(ndcg_10) AS ndcg_10, avg(topic_coverage) AS topic_coverage
FROM (
    SELECT
        *, unnest(['all', 'category', 'difficulty']) AS dimension, unnest(['all', category, difficulty]) AS group_value
    FROM {{evaluate_retrieval}}
)
GROUP BY ALL
