WITH inputs AS (SELECT * FROM {{record_cells}} WHERE id IN (SELECT record_id FROM {{validate_requests}} WHERE valid))
SELECT * RENAME (id AS record_id) FROM {{production_scores}}
