WITH keyed AS (
    SELECT
        record_id, list_filter(json_keys(object), lambda key, i: list_position(json_keys(object), key) = i) AS keys,
        (SELECT list(feature ORDER BY place) FROM {{feature_rules}}) AS expected
    FROM {{distinct_records}}
    WHERE object IS NOT NULL
), compared AS (
    SELECT *, [k FOR k IN expected IF k NOT IN keys] AS missing, [k FOR k IN keys IF k NOT IN expected] AS extra
    FROM keyed
)
SELECT
    record_id,
    coalesce(array_to_string(list_sort(missing), ','), '') AS missing_columns,
    coalesce(array_to_string(list_sort(extra), ','), '') AS extra_columns,
    [k FOR k IN keys IF k IN expected] || missing <> expected AS reordered,
    len(missing) > 5 AS degraded,
    (len(missing) > 0)::INT + (len(extra) > 0)::INT + reordered::INT + degraded::INT AS warning_count
FROM compared
