WITH heads AS (
    SELECT
        *,
        regexp_extract(content[:1000], '(?s)^(.*)\. ', 1) AS to_sentence,
        regexp_extract(content[:1000], '(?s)^(.*) ', 1) AS to_word,
        CASE
            WHEN content IS NULL OR length(content) <= 1000 THEN 'none'
            WHEN length(to_sentence) > 700 THEN 'sentence'
            WHEN length(to_word) > 0 THEN 'word'
            ELSE 'hard'
        END AS cut
    FROM passages
)
SELECT
    strategy, chunk_id,
    CASE cut
        WHEN 'none' THEN content
        WHEN 'sentence' THEN to_sentence || '...'
        WHEN 'word' THEN to_word || '...'
        ELSE content[:1000] || '...'
    END AS excerpt,
    cut
FROM heads
