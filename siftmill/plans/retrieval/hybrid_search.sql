WITH searches AS {{question_searches}}
SELECT * RENAME (query_id AS question_no) FROM {{fused_ranking}} WHERE rank <= 20
