WITH means AS (
    SELECT
        metric, strategy, avg(value) AS mean,
        list_position(['fixed', 'semantic', 'hierarchical'], strategy) AS preference
    FROM (
        UNPIVOT (SELECT * FROM {{answer_metrics}})
        ON recall_5, recall_10, recall_20, mrr, ndcg_10, topic_coverage INTO NAME metric VALUE value
    ) JOIN answer_log USING (answer_id)
    WHERE strategy IN ('fixed', 'semantic', 'hierarchical')
    GROUP BY metric, strategy
), wide AS (
    SELECT
        metric,
        max(mean) FILTER (strategy = 'fixed') AS mean_fixed,
        max(mean) FILTER (strategy = 'semantic') AS mean_semantic,
        max(mean) FILTER (strategy = 'hierarchical') AS mean_hierarchical,
        CASE WHEN count(mean) > 1 AND metric NOT IN ('recall_5', 'recall_20')
            THEN first({'strategy': strategy, 'mean': mean} ORDER BY round(mean, 9) DESC, preference)
        END AS best
    FROM (SELECT unnest(['recall_5', 'recall_10', 'recall_20', 'mrr', 'ndcg_10', 'topic_coverage']) AS metric)
    LEFT JOIN means USING (metric)
    GROUP BY metric
)
SELECT
    * EXCLUDE (best), best.strategy AS best_strategy, best.mean AS best_value,
    count(DISTINCT best.strategy) OVER () = 1 AS clear_winner
FROM wide
