WITH chunks AS {{chunk_fixed}}, texts AS (SELECT chunk_id, content AS text FROM chunks)
SELECT
    doc_id, chunk_index, chunk_id, chunks.content, saved_at AT TIME ZONE 'UTC' AS saved_at,
    count(DISTINCT term)::INT AS term_count, count(term)::INT AS token_count
FROM chunks JOIN {{current_documents}} USING (doc_id) LEFT JOIN {{text_tokens}} USING (chunk_id)
GROUP BY ALL
