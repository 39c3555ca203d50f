WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(total_charges, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(total_charges AS DOUBLE)
    END AS total
    FROM subscribers
)
SELECT
    row_id, senior_citizen::DOUBLE AS senior_citizen, tenure::DOUBLE AS tenure,
    if(isfinite(monthly_charges), monthly_charges, NULL) AS monthly_charges,
    if(isfinite(total), total, NULL) AS total_charges,
    gender, partner, dependents, phone_service, multiple_lines, internet_service, online_security, online_backup,
    device_protection, tech_support, streaming_tv, streaming_movies, contract, paperless_billing, payment_method,
    CASE churn WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS label
FROM parsed
