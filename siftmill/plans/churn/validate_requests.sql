WITH coded AS (
    SELECT id AS record_id, feature, number, CASE
        WHEN coalesce(kind, 'NULL') = 'NULL' THEN 'missing'
        WHEN number IS NULL AND text IS NULL OR feature = 'tenure' AND number <> floor(number) THEN 'type'
        WHEN issue IS NOT NULL OR NOT list_contains(allowed, text) THEN 'value'
    END AS code
    FROM {{record_cells}}
), faults AS (
    SELECT record_id, list_append(list(feature || ':' || code), CASE
        WHEN max(number) FILTER (feature = 'total_charges' AND code IS NULL)
            > max(number) FILTER (feature = 'tenure' AND code IS NULL)
            * max(number) FILTER (feature = 'monthly_charges' AND code IS NULL) * 1.2
        THEN 'total_charges:too_high'
    END) AS found
    FROM coded
    GROUP BY record_id
), joined AS (
    SELECT
        record_id, if(object IS NULL, 'body:malformed', coalesce(array_to_string(list_sort(found), ','), '')) AS reasons
    FROM {{distinct_records}} LEFT JOIN faults USING (record_id)
    WHERE endpoint = '/predict'
)
SELECT record_id, reasons = '' AS valid, reasons FROM joined
