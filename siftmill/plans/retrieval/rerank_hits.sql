WITH searches AS {{answer_searches}}, candidates AS {{answer_hits}}
SELECT query_id AS answer_id, rank, old_rank, chunk_id, score, score IS NOT NULL AS reranked FROM {{overlap_ranking}}
