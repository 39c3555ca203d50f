WITH trimmed AS (
    SELECT
        *,
        nullif(regexp_replace(query_text, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'), '') AS bare_text,
        trim(regexp_replace(rewrite_reply, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'), '''"') AS unquoted,
        regexp_replace(unquoted, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS bare_reply
    FROM search_log
)
SELECT *, md5(lower(bare_text)) AS cache_key, if(length(bare_reply) BETWEEN 1 AND 512, bare_reply, NULL) AS good_reply
FROM trimmed
