SELECT * FROM passages
WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
    AND len([x FOR x IN embedding IF x <> 0]) > 0
