WITH all_cells AS (
    SELECT *, churn IN ('Yes', 'No') AS fitted FROM {{subscriber_cells}} JOIN subscribers ON id = row_id
), levels AS (
    SELECT feature, text, count(*) AS n, 3 + row_number() OVER (ORDER BY place, text) AS slot
    FROM all_cells
    WHERE fitted AND text IS NOT NULL
    GROUP BY place, feature, text
), filled AS (
    SELECT id, feature, fitted, coalesce(number, middle) AS number, coalesce(text, commonest) AS text
    FROM all_cells
    LEFT JOIN (SELECT feature, median(number) AS middle FROM all_cells WHERE fitted GROUP BY ALL) USING (feature)
    LEFT JOIN (SELECT feature, first(text ORDER BY n DESC, text) AS commonest FROM levels GROUP BY ALL) USING (feature)
), scaled AS (
    SELECT id, feature, slot, coalesce((number - mean) / if(deviation = 0, 1, deviation), 0) AS z
    FROM filled
    LEFT JOIN (SELECT feature, avg(number) AS mean, stddev_pop(number) AS deviation FROM filled
        WHERE fitted GROUP BY ALL)
        USING (feature)
    LEFT JOIN levels USING (feature, text)
)
SELECT
    id AS row_id,
    max(z) FILTER (feature = 'senior_citizen') AS senior_citizen,
    max(z) FILTER (feature = 'tenure') AS tenure,
    max(z) FILTER (feature = 'monthly_charges') AS monthly_charges,
    max(z) FILTER (feature = 'total_charges') AS total_charges,
    coalesce(string_agg(slot, ',' ORDER BY slot), '') AS active_slots,
    (SELECT 4 + count(*) FROM levels)::INT AS width
FROM scaled
GROUP BY id
