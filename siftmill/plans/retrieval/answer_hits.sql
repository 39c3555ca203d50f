WITH hits AS (
    SELECT answer_id, strategy, generate_subscripts(hits, 1)::INT AS rank, unnest(hits) AS hit FROM answer_log
)
SELECT
    answer_id, answer_id AS query_id, hits.strategy, rank, hit.chunk_id, hit.doc_id, hit.score,
    coalesce(content, '') AS content
FROM hits LEFT JOIN passages ON passages.strategy = hits.strategy AND passages.chunk_id = hit.chunk_id
