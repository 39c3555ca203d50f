SELECT *, answer_id AS query_id, question AS text FROM answer_log LEFT JOIN eval_questions USING (question_no)
