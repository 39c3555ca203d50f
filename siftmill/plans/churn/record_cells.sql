WITH keyed AS (
    SELECT *, unnest((SELECT list({'feature': feature, 'wants_number': is_numeric}) FROM {{feature_rules}}),
        recursive := true)
    FROM {{distinct_records}}
    WHERE object IS NOT NULL
), cells AS (
    SELECT
        record_id AS id, batch_id, endpoint, posted_at, feature, json_type(object, '$.' || feature) AS kind,
        if(wants_number AND kind IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(object ->> feature AS DOUBLE), NULL)
            AS number,
        if(NOT wants_number AND kind = 'VARCHAR', object ->> feature, NULL) AS text
    FROM keyed
)
SELECT * FROM {{checked_cells}}
