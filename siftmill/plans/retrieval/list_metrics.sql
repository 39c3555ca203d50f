-- All measures of the rows of `ranked` (query_id, strategy, rank, chunk_id, doc_id) for each row of `judged`.
WITH places AS (
    SELECT query_id, doc_id, row_number() OVER (PARTITION BY query_id ORDER BY min(rank)) AS place
    FROM ranked
    WHERE doc_id <> ''
    GROUP BY query_id, doc_id
), matches AS (
    SELECT
        query_id, count(place)::INT AS retrieved_docs,
        coalesce(list_unique(any_value(relevant_doc_ids)), 0)::INT AS wanted,
        coalesce(list(place) FILTER (list_contains(relevant_doc_ids, doc_id)), []) AS found
    FROM judged LEFT JOIN places USING (query_id)
    GROUP BY query_id
), at_cutoffs AS (
    SELECT *, [{
        'recall': coalesce(len([p FOR p IN found IF p <= k]) / nullif(wanted, 0), 0),
        'precision': coalesce(len([p FOR p IN found IF p <= k]) / nullif(least(k, retrieved_docs), 0), 0),
        'ndcg': coalesce(
            list_sum([1 / log2(p + 1) FOR p IN found IF p <= k])
                / list_sum([1 / log2(p + 2) FOR p IN range(least(k, wanted))]), 0
        )
    } FOR k IN [5, 10, 20]] AS m
    FROM matches
), joined_texts AS (
    SELECT
        query_id, count(*)::INT AS hit_count,
        lower(string_agg(coalesce(passages.content, ''), ' ' ORDER BY rank)) AS joined
    FROM ranked LEFT JOIN passages USING (strategy, chunk_id)
    GROUP BY query_id
)
SELECT
    query_id, coalesce(hit_count, 0) AS retrieved_count, retrieved_docs, coalesce(1 / list_min(found), 0) AS mrr,
    m[1].recall AS recall_5, m[2].recall AS recall_10, m[3].recall AS recall_20,
    m[1].precision AS precision_5, m[2].precision AS precision_10, m[3].precision AS precision_20,
    m[1].ndcg AS ndcg_5, m[2].ndcg AS ndcg_10, m[3].ndcg AS ndcg_20,
    coalesce(list_count(expected_topics), 0)::INT AS topics,
    coalesce(len([t FOR t IN expected_topics IF contains(coalesce(joined, ''), lower(t))]), 0)::INT AS topics_found,
    coalesce(topics_found / nullif(topics, 0), 0) AS topic_coverage
FROM at_cutoffs JOIN judged USING (query_id) LEFT JOIN joined_texts USING (query_id)
