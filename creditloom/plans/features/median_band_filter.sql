WITH chosen AS (FROM loans)
SELECT record_id, loan_id, age, income, loan_amount, credit_score, months_employed
FROM ${within_median_bands}
