WITH chosen AS (FROM loans WHERE list_count([age, loan_amount, credit_score]) = 3)
SELECT record_id, loan_id, scaled_features FROM chosen JOIN ${standardized} USING (record_id)
