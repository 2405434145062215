WITH chosen AS (
    FROM ${complete_loans}
    WHERE list_count([education, employment_type, marital_status, has_mortgage, has_dependents,
                      loan_purpose, has_cosigner]) = 7
)
SELECT record_id, loan_id, loan_purpose, defaulted, category_indexes, scaled_features
FROM chosen JOIN ${encoded_categories} USING (record_id) JOIN ${standardized} USING (record_id)
