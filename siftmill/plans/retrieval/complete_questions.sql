SELECT *, question AS text, 0.7::DOUBLE AS alpha, coalesce(
    regexp_matches(question, '[^\t-\r\x{85}\pZ]') AND len(embedding) = 64
    AND len([x FOR x IN embedding IF isfinite(x)]) = 64 AND len([x FOR x IN embedding IF x <> 0]) > 0,
    false
) AS success
FROM eval_questions
WHERE COLUMNS(* EXCLUDE (embedding)) IS NOT NULL
