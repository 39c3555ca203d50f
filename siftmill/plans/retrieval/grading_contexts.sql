SELECT
    answer_id, unnest(['faithfulness', 'relevance', 'completeness', 'overall']) AS criterion, context[:1500] AS context
FROM (
    SELECT answer_id, string_agg(content, chr(10) || chr(10) ORDER BY rank) AS context
    FROM answer_log JOIN {{answer_hits}} USING (answer_id)
    WHERE error_text IS NULL AND reply <> '' AND rank <= 10
    GROUP BY answer_id
)
