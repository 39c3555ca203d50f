WITH terms AS (
    SELECT strategy, count(*) AS terms, sum(df) AS postings, avg(raw_idf) AS mean_idf
    FROM {{keyword_term_weights}}
    GROUP BY strategy
)
SELECT
    strategy, passage_count, coalesce(terms, 0) AS term_count, coalesce(postings, 0)::BIGINT AS posting_count,
    coalesce(tokens, 0)::BIGINT AS token_count, mean_idf
FROM (SELECT strategy, count(*) AS passage_count FROM passages GROUP BY strategy)
LEFT JOIN (SELECT strategy, sum(tf) AS tokens FROM {{keyword_postings}} GROUP BY strategy) USING (strategy)
LEFT JOIN terms USING (strategy)
