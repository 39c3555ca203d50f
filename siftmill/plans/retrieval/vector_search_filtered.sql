WITH searches AS (
    SELECT * REPLACE (coalesce(strategy, 'fixed') AS strategy) FROM search_log WHERE doc_type IS NOT NULL
), of_type AS (
    SELECT
        query_id, row_number() OVER (PARTITION BY query_id ORDER BY r.rank)::INT AS rank,
        chunk_id, r.doc_id, score, top_k, min_similarity
    FROM {{vector_ranking}} AS r
    JOIN searches USING (query_id, strategy)
    JOIN passages USING (strategy, chunk_id)
    WHERE metadata.doc_type = searches.doc_type
)
SELECT query_id, rank, chunk_id, doc_id, score
FROM of_type
WHERE rank <= coalesce(top_k, 20)
    AND (min_similarity IS NULL OR isnan(min_similarity) OR round(score, 4) >= min_similarity)
