WITH records AS (
    SELECT *, (posted_at AT TIME ZONE 'UTC')::DATE AS day, count(*) OVER (PARTITION BY day, endpoint) AS total
    FROM {{distinct_records}}
), issues AS (
    SELECT record_id, 'malformed' AS issue FROM records WHERE object IS NULL
    UNION
    SELECT record_id, unnest([
        if(missing_columns <> '', 'missing_columns', NULL),
        if(extra_columns <> '', 'extra_columns', NULL),
        if(reordered, 'reordered_columns', NULL)
    ]) FROM {{record_alignment}}
    UNION
    SELECT
        id, CASE WHEN kind = 'NULL' THEN 'missing_value' WHEN number IS NULL AND text IS NULL THEN 'wrong_type'
            ELSE issue END
    FROM {{record_cells}}
    WHERE kind IS NOT NULL
)
SELECT day, endpoint, issue, count(*) AS records, count(*) / total AS share
FROM issues JOIN records USING (record_id)
WHERE issue IS NOT NULL
GROUP BY day, endpoint, issue, total
