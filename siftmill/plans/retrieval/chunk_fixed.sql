WITH starts AS (
    SELECT *, unnest(range(0, len(words), 347)) AS skipped FROM {{current_documents}}
), chunks AS (
    SELECT *, (skipped // 347)::INT AS chunk_index, words[skipped + 1:skipped + 384] AS own
    FROM starts
    WHERE skipped = 0 OR skipped - 347 + 384 < len(words)
)
SELECT
    doc_id, chunk_index, doc_id || '__chunk_' || chunk_index AS chunk_id, array_to_string(own, ' ') AS content,
    len(own)::INT AS word_count, length(array_to_string(own, ' '))::INT AS char_count, source_path, doc_type, title
FROM chunks
