SELECT *, '[' || rank || '] (Source: ' || coalesce(doc_id, 'unknown') || ')' || chr(10) || content AS entry
FROM {{answer_hits}}
QUALIFY sum(length(entry)) OVER (PARTITION BY answer_id ORDER BY rank) <= 2000
