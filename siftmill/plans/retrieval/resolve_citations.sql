WITH marks AS (
    SELECT answer_id, generate_subscripts(numbers, 1) AS place, unnest(numbers)::INT AS rank
    FROM (SELECT *, regexp_extract_all(reply, '\[([0-9]{1,9})\]', 1) AS numbers FROM answer_log
        WHERE error_text IS NULL)
), cited AS (
    SELECT answer_id, rank, min(place) AS place, count(*)::INT AS mentions FROM marks GROUP BY ALL
)
SELECT
    answer_id, rank AS citation_no, row_number() OVER (PARTITION BY answer_id ORDER BY place)::INT AS first_seen,
    mentions, entry IS NOT NULL AS known, chunk_id, doc_id, score
FROM cited LEFT JOIN {{prompt_sources}} USING (answer_id, rank)
