WITH earlier_revisions AS (
    SELECT * FROM parsed_docs WHERE saved_at < TIMESTAMPTZ '2025-03-24 00:00:00+00'
), earlier AS (
    WITH parsed_docs AS (SELECT * FROM earlier_revisions) SELECT * FROM {{chunk_fixed}}
)
SELECT
    chunk_id, doc_id,
    CASE
        WHEN earlier.content IS NULL THEN 'inserted'
        WHEN later.content IS NULL THEN 'deleted'
        WHEN earlier.content <> later.content THEN 'updated'
        ELSE 'unchanged'
    END AS action,
    sha256(later.content) AS content_sha256
FROM earlier FULL JOIN {{chunk_fixed}} AS later USING (chunk_id, doc_id)
