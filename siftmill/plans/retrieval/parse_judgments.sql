WITH verdicts AS (
    UNPIVOT (SELECT answer_id, judge_replies.* FROM answer_log)
    ON faithfulness, relevance, completeness, overall INTO NAME criterion VALUE verdict
), matched AS (
    SELECT
        *,
        [found FOR found IN [
            {'rule': 'score', 'n': regexp_extract(verdict, '(?i)score[:\t-\r\x{85}\pZ]+(\d+(\.\d+)?)', 1)},
            {'rule': 'fraction', 'n': regexp_extract(verdict, '(?i)(\d+(\.\d+)?)[\s\pZ]*(/|out of)[\s\pZ]*5', 1)},
            {'rule': 'rating', 'n': regexp_extract(verdict, '(?i)rat(?:e|ing)[:\t-\r\x{85}\pZ]+(\d+(\.\d+)?)', 1)},
            {'rule': 'digit', 'n': regexp_extract(verdict, '(?:^|[^\pL\pN_])([1-5])(?:$|[^\pL\pN_])', 1)},
            {'rule': 'default', 'n': '3'}
        ] IF found.n <> ''][1] AS reading,
        coalesce(
            string_split(regexp_extract_all(verdict, '(?is)explanation[:\t-\r\x{85}\pZ]+(.*)', 1)[1],
                chr(10) || chr(10))[1],
            regexp_extract_all(verdict, '(?is)score[:\t-\r\x{85}\pZ]+\d+(.*)', 1)[1]
        ) AS stated,
        [regexp_replace(text, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') FOR text IN [stated, verdict]]
            AS trimmed
    FROM verdicts
)
SELECT
    answer_id, criterion, least(greatest(reading.n::DOUBLE, 1), 5) AS score, reading.rule AS rule,
    CASE WHEN trimmed[2] = '' THEN 'Empty LLM response' WHEN length(trimmed[1]) >= 10 THEN trimmed[1]
        ELSE trimmed[2] END
        AS explanation
FROM matched
