WITH chosen AS ${loans_with_unknown}, borrowers AS (FROM loans)
SELECT
    record_id, defaulted,
    [dti, pti, credit_utilization, loan_term] || flatten(vectors) AS raw_features
FROM ${with_credit_features} JOIN ${encoded_categories} USING (record_id)
WHERE list_count([dti, pti, credit_utilization, loan_term]) = 4
