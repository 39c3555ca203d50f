WITH last_writes AS (
    SELECT * FROM {{cleaned_searches}}
    WHERE bare_text IS NOT NULL AND good_reply IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cache_key ORDER BY asked_at DESC, query_id DESC) = 1
)
SELECT
    cache_key, good_reply AS rewritten, query_id, asked_at AT TIME ZONE 'UTC' AS written_at,
    row_number() OVER (ORDER BY asked_at DESC, query_id DESC)::INT AS recency
FROM last_writes
QUALIFY recency <= 128
