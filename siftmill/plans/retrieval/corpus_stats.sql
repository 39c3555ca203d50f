SELECT
    coalesce(doc_type, 'other') AS doc_type,
    count(*) AS documents,
    count(*) FILTER (len(words) = 0) AS blank_documents,
    sum(len(words))::BIGINT AS words,
    max(len(words))::INT AS max_words,
    max(saved_at) AT TIME ZONE 'UTC' AS last_saved_at
FROM {{current_documents}}
GROUP BY 1
