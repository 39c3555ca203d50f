-- The full cosine ranking for each row of `searches` (query_id, strategy, embedding).
WITH scored AS (
    SELECT
        query_id, strategy, chunk_id, doc_id,
        list_cosine_similarity(s.embedding::DOUBLE[], p.embedding::DOUBLE[]) AS cosine
    FROM searches AS s JOIN {{usable_passages}} AS p USING (strategy)
    WHERE len(s.embedding) = 64
        AND len([x FOR x IN s.embedding IF isfinite(x)]) = 64
        AND len([x FOR x IN s.embedding IF x <> 0]) > 0
)
SELECT
    query_id, strategy,
    row_number() OVER (PARTITION BY query_id, strategy ORDER BY round(cosine, 9) DESC, chunk_id)::INT AS rank,
    chunk_id, doc_id, greatest(cosine, 0) AS score
FROM scored
