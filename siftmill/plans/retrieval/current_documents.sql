SELECT *, regexp_extract_all(coalesce(content, ''), '[^\t-\r\x{85}\pZ]+') AS words
FROM parsed_docs
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY saved_at DESC) = 1
