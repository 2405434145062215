-- The seven categoricals of the relation `chosen`, one row per record and column.
SELECT
    record_id,
    unnest(range(1, 8)) AS column_no,
    unnest(['education', 'employment_type', 'marital_status', 'has_mortgage', 'has_dependents',
            'loan_purpose', 'has_cosigner']) AS column_name,
    unnest([education, employment_type, marital_status, has_mortgage, has_dependents,
            loan_purpose, has_cosigner]) AS category
FROM chosen
