WITH borrowers AS (FROM loans)
SELECT record_id, dti, pti, credit_utilization, log_income, log_loan_amount
FROM ${with_credit_features}
