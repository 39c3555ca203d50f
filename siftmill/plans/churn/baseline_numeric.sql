SELECT
    feature, count(number) AS n, avg(number) AS mean, stddev_samp(number) AS std, min(number) AS min_value,
    max(number) AS max_value, quantile_cont(number, 0.25) AS q25, median(number) AS median,
    quantile_cont(number, 0.75) AS q75, avg((number IS NULL)::INT) AS missing_rate
FROM {{subscriber_cells}}
GROUP BY feature
HAVING n > 0
