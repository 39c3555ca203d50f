WITH terms AS (
    SELECT strategy, term, count(*) AS df, sum(tf) AS tokens FROM {{keyword_postings}} GROUP BY ALL
), weighed AS (
    SELECT *, ln((passage_count - df + 0.5::DOUBLE) / (df + 0.5::DOUBLE)) AS raw_idf
    FROM terms JOIN (SELECT strategy, count(*) AS passage_count FROM passages GROUP BY ALL) USING (strategy)
)
SELECT
    strategy, term, df, raw_idf,
    if(raw_idf < 0, 0.25 * avg(raw_idf) OVER (PARTITION BY strategy), raw_idf) AS idf,
    passage_count,
    sum(tokens) OVER (PARTITION BY strategy) / passage_count AS mean_length
FROM weighed
