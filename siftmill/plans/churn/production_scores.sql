-- The production model's prediction for each id in `inputs` (id, feature, number, text).
WITH model AS (
    SELECT * FROM model_versions
    WHERE model_name = 'churn_model' AND stage = 'Production' ORDER BY model_version DESC LIMIT 1
), terms AS (
    SELECT id, m, unnest(m.terms || [NULL]) AS term, generate_subscripts(m.terms || [NULL], 1) AS turn
    FROM (SELECT id, (SELECT model FROM model) AS m FROM inputs GROUP BY id)
    WHERE m IS NOT NULL
), logits AS (
    SELECT terms.id, m.model_version, coalesce(m.threshold, 0.5) AS threshold, m.intercept + sum(coalesce(
        term.weight * coalesce(if(term.category IS NULL, number, (text = term.category)::DOUBLE), term.fill), 0
    ) ORDER BY turn) AS z
    FROM terms LEFT JOIN inputs ON inputs.id = terms.id AND inputs.feature = term.feature
    GROUP BY terms.id, m.model_version, m.threshold, m.intercept
)
SELECT
    id, 1 / (1 + exp(-z)) AS probability, if(probability >= threshold, 'Yes', 'No') AS prediction,
    CASE WHEN probability >= 0.7 THEN 'High' WHEN probability >= 0.4 THEN 'Medium' ELSE 'Low' END AS risk_level,
    model_version
FROM logits
