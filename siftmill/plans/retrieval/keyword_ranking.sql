-- The full BM25 ranking for each row of `searches` (query_id, strategy, text).
WITH asked AS (
    WITH texts AS (SELECT query_id, strategy, text FROM searches) SELECT * FROM {{text_tokens}}
), scored AS (
    SELECT
        query_id, strategy, chunk_id,
        sum(idf * tf * 2.5 / (tf + 1.5 * (0.25 + 0.75 * chunk_length / mean_length))) AS score
    FROM asked
    JOIN {{keyword_term_weights}} USING (strategy, term)
    JOIN {{keyword_postings}} USING (strategy, term)
    GROUP BY ALL
)
SELECT
    query_id, strategy,
    row_number() OVER (PARTITION BY query_id, strategy ORDER BY round(score, 9) DESC, chunk_id)::INT AS rank,
    chunk_id, doc_id, score
FROM scored JOIN passages USING (strategy, chunk_id)
WHERE score > 0
