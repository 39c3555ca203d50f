SELECT
    feature, category, n, n / sum(n) OVER whole AS share, count(category) OVER whole AS n_unique,
    sum(if(category IS NULL, n, 0)) OVER whole / sum(n) OVER whole AS missing_rate
FROM (SELECT feature, text AS category, count(*) AS n FROM {{subscriber_cells}} WHERE NOT is_numeric GROUP BY ALL)
WINDOW whole AS (PARTITION BY feature)
