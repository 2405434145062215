WITH chosen AS ${clean_loans},
borrowers AS ${within_median_bands},
survivors AS ${with_credit_features},
vectors AS (SELECT [dti, pti, loan_term, credit_utilization] AS numbers FROM survivors),
redundant AS (SELECT DISTINCT a FROM ${correlations} WHERE b < a AND abs(correlation) > 0.85)
SELECT
    record_id, loan_id, defaulted, category_indexes, scaled_features,
    log_income, log_loan_amount, dti, pti, credit_utilization,
    (SELECT coalesce(list(['dti', 'pti', 'loan_term', 'credit_utilization'][a] ORDER BY a), [])
     FROM redundant) AS pruned
FROM survivors
    JOIN ${encoded_categories} USING (record_id)
    JOIN ${min_max_scaled} USING (record_id)
