-- The fusion of both rankings, each cut at `depth`, for each row of `searches` with its `alpha`.
WITH sides AS (
    SELECT query_id, strategy, chunk_id, doc_id, v.rank AS by_vector, k.rank AS by_keyword
    FROM {{vector_ranking}} AS v FULL JOIN {{keyword_ranking}} AS k USING (query_id, strategy, chunk_id, doc_id)
), scored AS (
    SELECT
        query_id, strategy, chunk_id, doc_id,
        if(by_vector <= depth, by_vector, NULL) AS semantic_rank,
        if(by_keyword <= depth, by_keyword, NULL) AS keyword_rank,
        coalesce(alpha / (60 + semantic_rank), 0) + coalesce((1 - alpha) / (60 + keyword_rank), 0) AS score
    FROM sides JOIN searches USING (query_id, strategy)
    WHERE by_vector <= depth OR by_keyword <= depth
)
SELECT
    query_id, strategy,
    row_number() OVER (PARTITION BY query_id, strategy ORDER BY round(score, 9) DESC, chunk_id)::INT AS rank,
    chunk_id, doc_id, semantic_rank, keyword_rank, score
FROM scored
