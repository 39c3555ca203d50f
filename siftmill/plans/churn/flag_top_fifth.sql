WITH scored AS (
    SELECT *, row_number() OVER (ORDER BY probability DESC) = count(*) OVER () // 5 AS is_last
    FROM {{score_subscribers}}
)
SELECT row_id, customer_id, probability, risk_level, max(probability) FILTER (is_last) OVER () - 1e-10 AS threshold
FROM scored JOIN subscribers USING (row_id)
QUALIFY probability >= threshold
