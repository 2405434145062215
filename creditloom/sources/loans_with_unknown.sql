-- The loans with 'Unknown' for null categoricals.
SELECT * REPLACE (
    coalesce(education, 'Unknown') AS education,
    coalesce(employment_type, 'Unknown') AS employment_type,
    coalesce(marital_status, 'Unknown') AS marital_status,
    coalesce(has_mortgage, 'Unknown') AS has_mortgage,
    coalesce(has_dependents, 'Unknown') AS has_dependents,
    coalesce(loan_purpose, 'Unknown') AS loan_purpose,
    coalesce(has_cosigner, 'Unknown') AS has_cosigner
)
FROM loans
