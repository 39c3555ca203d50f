WITH lists AS (
    SELECT answer_id, count(*) FILTER (known)::INT AS sources, string_agg(
        chr(10) || printf(
            '[%d] %s (strategy: %s, relevance: %.2f)', citation_no, coalesce(doc_id, 'unknown'), strategy,
            coalesce(score, 0)
        ), '' ORDER BY first_seen
    ) FILTER (known) AS lines
    FROM {{resolve_citations}} JOIN answer_log USING (answer_id)
    GROUP BY answer_id
)
SELECT
    answer_id, error_text IS NOT NULL AS failed,
    CASE
        WHEN failed THEN 'Error: Failed to generate answer. ' || error_text
        WHEN chunks_used > 0 AND lists.sources IS NOT NULL THEN concat(reply, chr(10), chr(10), 'Sources:', lines)
        ELSE coalesce(reply, '')
    END AS answer,
    coalesce(sources, 0) AS sources
FROM answer_log JOIN {{prompt_contexts}} USING (answer_id) LEFT JOIN lists USING (answer_id)
