WITH files AS (
    SELECT file_path[8:] AS source_path, string_split(file_path[8:], '/') AS parts, octet_length(content) AS size_bytes
    FROM data_files
    WHERE starts_with(file_path, 'corpus/')
), judged AS (
    SELECT *, CASE
        WHEN len(parts) > 1 AND parts[1] IN (
            '_images', '_static', '_sphinx_design_static', '_downloads', '_sources', 'lite', 'developers',
            'datasets', 'computing', 'notebooks', 'testimonials', 'tutorial', 'whats_new', 'binder'
        ) THEN 'top_level'
        WHEN len(parts) > 1 AND parts[1] = 'auto_examples'
            AND NOT (len(parts) > 2 AND parts[2] IN ('preprocessing', 'model_selection', 'linear_model', 'impute'))
            THEN 'examples'
        WHEN starts_with(source_path, 'modules/generated/') AND NOT (
            len(parts) = 3
            AND regexp_matches(parts[3], '^zorvik\.(preprocessing|model_selection|linear_model|impute|metrics)\.')
        ) THEN 'generated'
    END AS reason
    FROM files
)
SELECT source_path, reason IS NULL AS kept, reason, size_bytes FROM judged
