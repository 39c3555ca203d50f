SELECT
    answer_id, count(entry)::INT AS chunks_used, coalesce(sum(length(entry)), 0)::INT AS context_length,
    coalesce(string_agg(entry, chr(10) || chr(10) ORDER BY rank), '') AS context
FROM answer_log LEFT JOIN {{prompt_sources}} USING (answer_id)
GROUP BY answer_id
