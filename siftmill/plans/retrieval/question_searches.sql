SELECT *, question_no AS query_id, question AS text, 60 AS depth, 0.7::DOUBLE AS alpha
FROM (SELECT *, unnest((SELECT list(DISTINCT strategy) FROM passages)) AS strategy FROM eval_questions)
