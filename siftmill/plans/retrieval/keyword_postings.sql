WITH texts AS (SELECT strategy, chunk_id, content AS text FROM passages)
SELECT
    strategy, term, chunk_id, count(*)::INT AS tf,
    sum(count(*)) OVER (PARTITION BY strategy, chunk_id)::INT AS chunk_length
FROM {{text_tokens}}
GROUP BY strategy, term, chunk_id
