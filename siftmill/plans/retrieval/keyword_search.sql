WITH searches AS {{question_searches}}
SELECT * RENAME (query_id AS question_no) FROM {{keyword_ranking}} WHERE rank <= 50
