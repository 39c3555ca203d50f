SELECT *, place <= 4 AS is_numeric FROM (VALUES
    (1, 'senior_citizen', NULL),
    (2, 'tenure', NULL),
    (3, 'monthly_charges', NULL),
    (4, 'total_charges', NULL),
    (5, 'gender', ['Male', 'Female']),
    (6, 'partner', ['Yes', 'No']),
    (7, 'dependents', ['Yes', 'No']),
    (8, 'phone_service', ['Yes', 'No']),
    (9, 'multiple_lines', ['Yes', 'No', 'No phone service']),
    (10, 'internet_service', ['DSL', 'Fiber optic', 'No']),
    (11, 'online_security', ['Yes', 'No', 'No internet service']),
    (12, 'online_backup', ['Yes', 'No', 'No internet service']),
    (13, 'device_protection', ['Yes', 'No', 'No internet service']),
    (14, 'tech_support', ['Yes', 'No', 'No internet service']),
    (15, 'streaming_tv', ['Yes', 'No', 'No internet service']),
    (16, 'streaming_movies', ['Yes', 'No', 'No internet service']),
    (17, 'contract', ['Month-to-month', 'One year', 'Two year']),
    (18, 'paperless_billing', ['Yes', 'No']),
    (19, 'payment_method', ['Electronic check', 'Mailed check', 'Bank transfer (automatic)', 'Credit card (automatic)'])
) AS rules (place, feature, allowed)
