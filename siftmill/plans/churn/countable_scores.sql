SELECT * FROM holdout_scores WHERE y IN (0, 1) AND p BETWEEN 0 AND 1 AND NOT isnan(p)
