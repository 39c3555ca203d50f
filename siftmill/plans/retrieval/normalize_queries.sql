SELECT
    query_id, squeezed IS NOT NULL AS accepted, squeezed[:1000] AS normalized, length(squeezed) > 1000 AS truncated,
    cache_key
FROM (SELECT *, regexp_replace(bare_text, '[\t-\r\x{85}\pZ]+', ' ', 'g') AS squeezed FROM {{cleaned_searches}})
