WITH judged AS {{answer_searches}}, ranked AS {{answer_hits}}
SELECT * RENAME (query_id AS answer_id) FROM {{list_metrics}}
