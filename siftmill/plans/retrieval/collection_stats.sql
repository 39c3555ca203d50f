SELECT
    strategy,
    count(*) AS passage_count,
    count(DISTINCT passages.doc_id) AS doc_count,
    count(usable.embedding) AS usable_vectors,
    avg(length(passages.content)) AS mean_length
FROM passages LEFT JOIN {{usable_passages}} AS usable USING (strategy, chunk_id)
GROUP BY strategy
