SELECT id AS row_id, feature, issue, text AS bad_text, number AS bad_number FROM {{subscriber_cells}}
WHERE issue IS NOT NULL
