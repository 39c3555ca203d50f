WITH inputs AS {{subscriber_cells}}, doubts AS (
    SELECT id, count(*) FILTER (number IS NULL AND text IS NULL)::INT AS imputed, count(issue)::INT AS warnings
    FROM inputs
    GROUP BY id
)
SELECT id AS row_id, probability, prediction, risk_level, imputed, warnings, model_version
FROM {{production_scores}} JOIN doubts USING (id)
