-- The rows of `candidates` (query_id, strategy, rank, chunk_id, doc_id) reranked against the text of `searches`.
WITH asked AS (
    WITH texts AS (SELECT query_id, text FROM searches) SELECT DISTINCT * FROM {{text_tokens}}
), scored AS (
    SELECT query_id, strategy, rank AS old_rank, chunk_id, doc_id, count(tf) / nullif(count(term), 0) AS score
    FROM candidates
    LEFT JOIN asked USING (query_id)
    LEFT JOIN {{keyword_postings}} USING (strategy, chunk_id, term)
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, old_rank)::INT AS rank
FROM scored
QUALIFY rank <= 10
