WITH searches AS (
    SELECT
        query_id, embedding, coalesce(strategy, 'fixed') AS strategy, coalesce(top_k, 10) AS top_k, 50 AS depth,
        trim(regexp_replace(rewritten, '[\t-\r\x{85}\pZ]+', ' ', 'g'), ' ')[:1000] AS text,
        if(search_mode IN ('keyword', 'semantic'), search_mode, 'hybrid') AS search_mode,
        if(alpha IS NULL OR isnan(alpha), 0.7, least(greatest(alpha, 0), 1)) AS alpha
    FROM search_log JOIN {{rewrite_queries}} USING (query_id)
), candidates AS (
    SELECT * FROM {{fused_ranking}} WHERE rank <= 50
), results AS (
    SELECT query_id, rank, 'keyword' AS search_mode, chunk_id, doc_id, score FROM {{keyword_ranking}}
    UNION ALL SELECT query_id, rank, 'semantic', chunk_id, doc_id, score FROM {{vector_ranking}}
    UNION ALL SELECT query_id, rank, 'hybrid', chunk_id, doc_id, score FROM {{overlap_ranking}}
)
SELECT results.* FROM results JOIN searches USING (query_id, search_mode) WHERE search_mode = 'hybrid' OR rank <= top_k
