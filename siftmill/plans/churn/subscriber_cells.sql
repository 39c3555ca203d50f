WITH prepared AS {{prepare_subscribers}}, cells AS (
    SELECT row_id AS id, feature, number, NULL::VARCHAR AS text
    FROM prepared UNPIVOT INCLUDE NULLS (number FOR feature IN (senior_citizen, tenure, monthly_charges, total_charges))
    UNION ALL
    SELECT row_id, feature, NULL, text
    FROM prepared UNPIVOT INCLUDE NULLS (
        text FOR feature IN (COLUMNS(* EXCLUDE (row_id, label, senior_citizen, tenure, monthly_charges, total_charges)))
    )
)
SELECT * FROM {{checked_cells}}
