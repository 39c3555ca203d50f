WITH in_turn AS (
    SELECT *, first_value(good_reply IGNORE NULLS) OVER (
        PARTITION BY cache_key ORDER BY asked_at, query_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS cached
    FROM {{cleaned_searches}}
    WHERE bare_text IS NOT NULL
)
SELECT
    query_id, coalesce(cached, good_reply, query_text) AS rewritten, cached IS NOT NULL AS from_cache,
    cached IS NULL AND good_reply IS NULL AS rewrite_failed
FROM in_turn
