-- The rows of `cells` (feature, number, text) with the rule that each breaks.
SELECT *, CASE
    WHEN feature IN ('tenure', 'total_charges') AND number < 0 OR feature = 'monthly_charges' AND number <= 0
        THEN 'invalid_range'
    WHEN feature = 'senior_citizen' AND number NOT IN (0, 1) THEN 'invalid_category'
    WHEN feature <> 'payment_method' AND NOT list_contains(allowed, text) THEN 'invalid_category'
END AS issue
FROM cells JOIN {{feature_rules}} USING (feature)
