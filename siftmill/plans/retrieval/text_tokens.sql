-- One row per token of each row of `texts`.
SELECT * EXCLUDE (text)
FROM (SELECT *, unnest(regexp_extract_all(lower(text), '[\pL\pN_]+')) AS term FROM texts)
WHERE regexp_full_match(term, '[a-z0-9_]{2,}') AND term NOT IN (SELECT word FROM stop_words)
